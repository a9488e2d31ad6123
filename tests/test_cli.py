import json

import pytest

from bankloom.cli import main
from bankloom.schema import tables
from tests.support.clients import N_TRANSACTIONS
from tests.support.frames import make_raw_dataframe


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_lists_plans_and_accepts_only_known_settings(
    spark, command, data_dirs, tmp_path
):
    assert "top_merchants" in command("plans")
    command(
        "run",
        "top_merchants",
        data_dirs["sf0.001"],
        "--set",
        "n=2",
        "--save",
        tmp_path / "result",
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .selectExpr("max(spend_rank)")
        .first()[0]
        == 2
    )
    with pytest.raises(SystemExit, match="no setting m"):
        command("run", "top_merchants", data_dirs["sf0.001"], "--set", "m=2")


def test_refresh_with_custom_client(spark, command, warehouse, tmp_path):
    # The access tokens are dummy values.
    rows = [
        {"token_id": i, "access_token": "fine", "bank_name": name}
        for i, name in enumerate(["Crédit", "Other"])
    ]
    make_raw_dataframe(spark, "bank_logins", rows).write.parquet(
        str(tmp_path / "logins")
    )
    paths = (warehouse.root, tmp_path / "logins", tmp_path / "landing")
    kind_args = ("--kinds", "transactions", "investments_holdings")
    command(
        "refresh",
        *paths,
        "--client",
        "tests.support.clients:connect",
        "--bank",
        "CREDIT",
        "--concurrency",
        2,
        *kind_args
    )
    assert warehouse.read(tables.TRANSACTIONS).count() == N_TRANSACTIONS
    assert list(tmp_path.glob("landing/*/kind=investments_holdings"))
    assert "account 0" in command("positions", tmp_path / "landing")
