import json
import time
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from bankloom.jobs.enrichment import (
    ENRICHED,
    check_descriptions,
    enrich,
    batch_in_statement_order,
    build_requests_from_files,
    build_requests_from_table,
    retry_failed,
)
from bankloom.operators.enrichers import (
    EnricherClient,
    Label,
    NamedEnricher,
    RetryPolicy,
    EnricherUnavailableError,
    enricher_name,
)
from bankloom.operators.labelling import ByJoin, BatchLabeller, build_rule_enricher
from bankloom.schema import tables
from bankloom.sources.raw_tables import read_raw
from tests.support.crashes import CrashingWarehouse
from tests.support.data_sets import on_every_data_set
from tests.support.frames import (
    assert_same_rows,
    make_raw_dataframe,
    collect_sorted_tuples,
)


def statements(spark, n, *extra_rows):
    rows = [
        {"transaction_id": number, "payeee": "shop", "amount": Decimal(-number)}
        for number in range(n)
    ]
    return make_raw_dataframe(spark, "card_statements", [*rows, *extra_rows])


def test_failed_batch_is_isolated_and_can_be_retried(spark, warehouse, landing):
    def fail_on_id_150(requests, account_type):
        if any(request["id"] == "150" for request in requests):
            raise ValueError("no answer")
        return [Label(len(requests), account_type)] * len(requests)

    prepared = build_requests_from_table(
        statements(spark, 250, {"transaction_id": 999, "payeee": "shop"})
    )
    labelled_df = enrich(
        warehouse,
        prepared,
        batch_in_statement_order(BatchLabeller(fail_on_id_150)),
        landing,
    )

    assert collect_sorted_tuples(
        labelled_df.groupBy("batch_no", "rule_id", "merchant_name", "error").count()
    ) == [
        (0, 100, "credit", None, 100),
        (1, None, None, "ValueError: no answer", 100),
        (2, 50, "credit", None, 50),
    ]
    assert spark.read.json(landing.root).count() == 150
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_STATEMENTS), "reason"
    ) == [("amount is missing",)]

    unrelated_df = statements(
        spark, 0, {"transaction_id": 500, "payeee": "other", "amount": Decimal(1)}
    )
    enrich(
        warehouse,
        build_requests_from_table(unrelated_df),
        BatchLabeller(fail_on_id_150),
        landing,
    )
    assert warehouse.read(tables.FAILED_REQUESTS).count() == 100
    assert warehouse.read(tables.REJECTED_STATEMENTS).count() == 1

    with pytest.raises(RuntimeError, match="crashed on purpose"):
        retry_failed(
            CrashingWarehouse(warehouse, after_commit=False),
            BatchLabeller(fail_on_id_150),
            landing,
        )
    for _ in range(2):
        retry_failed(warehouse, BatchLabeller(fail_on_id_150), landing)
        failed_df = warehouse.read(tables.FAILED_REQUESTS)
        assert collect_sorted_tuples(
            failed_df, "transaction_id", "signed_amount", "error"
        ) == [(150, -150, "ValueError: no answer")]
        assert collect_sorted_tuples(landing.read(ENRICHED), "transaction_id") == [
            (n,) for n in (*range(250), 500) if n != 150
        ]


def test_duplicate_lines_land_once_per_occurrence_across_reruns(
    spark, warehouse, landing
):
    labeller = BatchLabeller(lambda requests, account_type: [Label()] * len(requests))
    for n_copies in (1, 2, 2, 1):
        statements_df = statements(
            spark,
            0,
            *[{"transaction_id": 1, "payeee": "shop", "amount": Decimal(1)}] * n_copies,
        )
        assert (
            enrich(
                warehouse, build_requests_from_table(statements_df), labeller, landing
            ).count()
            == n_copies
        )
    assert spark.read.json(landing.root).count() == 2


def test_full_response_is_written_to_landing(spark, warehouse, landing, tmp_path):
    response = {
        "merchant_name": "Shop",
        "unknown": {"list": [2, None, {"a": None}], "x": Decimal("1.5")},
    }
    labeller = BatchLabeller(
        lambda requests, account_type: [{**response, "since": date(2020, 2, 29)}]
    )
    enrich(
        warehouse, build_requests_from_table(statements(spark, 1)), labeller, landing
    )
    (part_file,) = tmp_path.rglob("part-*.json")
    record = json.loads(part_file.read_text())
    assert record["merchant_name"] == "Shop" and record["answer"] == {
        **response,
        "since": "2020-02-29",
    }


def test_mistyped_response_keeps_precision_and_does_not_fail_other_rows(
    spark, warehouse, landing, tmp_path
):
    mistyped = {
        "rule_id": "none",
        "merchant_name": ["A"],
        "category_id": 13005,
        "score": Decimal("1234567890.01234567891"),
    }
    responses = {"0": mistyped, "1": {"score": float("nan")}, "2": Label(7)}
    labeller = BatchLabeller(
        lambda requests, account_type: [
            responses[request["id"]] for request in requests
        ]
    )
    labelled_df = enrich(
        warehouse, build_requests_from_table(statements(spark, 3)), labeller, landing
    )
    actual = collect_sorted_tuples(
        labelled_df.selectExpr("id", "rule_id", "category_id", "error IS NULL")
    )
    assert actual == [
        ("0", None, "13005", True),
        ("1", None, None, False),
        ("2", 7, None, True),
    ]
    lines = (
        line
        for part_file in tmp_path.rglob("part-*.json")
        for line in part_file.read_text().splitlines()
    )
    assert mistyped in [
        json.loads(line, parse_float=Decimal)["answer"] for line in lines
    ]


def test_client_backs_off_once_per_outage_without_splitting_batches(monkeypatch):
    delays, batch_sizes = [], []
    monkeypatch.setattr(time, "sleep", delays.append)
    errors = [
        EnricherUnavailableError(retry_after=900),
        None,
        *[ConnectionError()] * 5,
        None,
        TimeoutError(),
        None,
    ]

    def flaky_enricher(requests, account_type):
        batch_sizes.append(len(requests))
        if error := errors.pop(0):
            raise error
        return [Label()] * len(requests)

    client = EnricherClient(
        flaky_enricher, "credit", RetryPolicy(), halve_failures=True
    )
    transient_flags = [
        {outcome.is_passing for outcome in client.outcomes([{}] * 25)} for _ in range(5)
    ]
    assert (
        transient_flags == [{None}, {True}, {True}, {None}, {None}]
        and batch_sizes == [25] * 10
        and delays == [60, 1, 2, 4, 1]
    )


def test_rerun_retries_only_transient_failures(spark, warehouse, landing):
    def run_enrichment(enricher):
        labeller = batch_in_statement_order(
            BatchLabeller(
                NamedEnricher("service", enricher), patience=RetryPolicy(first_wait=0)
            )
        )
        labelled_df = enrich(
            warehouse,
            build_requests_from_table(statements(spark, 300)),
            labeller,
            landing,
        )
        return collect_sorted_tuples(
            labelled_df.groupBy("batch_no", "rule_id", "is_passing").count()
        )

    def failing_enricher(requests, account_type):
        if error := {1: ConnectionError, 2: ValueError}.get(
            int(requests[0]["id"]) // 100
        ):
            raise error
        return [Label(1)] * len(requests)

    def healthy_enricher(requests, account_type):
        return [Label(len(requests))] * len(requests)

    assert run_enrichment(failing_enricher) == [
        (0, 1, None, 100),
        (1, None, True, 100),
        (2, None, False, 100),
    ]
    retry_failed(
        warehouse,
        BatchLabeller(NamedEnricher("another service", healthy_enricher)),
        landing,
    )
    assert run_enrichment(healthy_enricher) == [
        (0, 1, None, 100),
        (1, 100, None, 100),
        (2, None, False, 100),
    ]


def test_enricher_name_is_derived_from_code_and_settings():
    def make_constant_enricher(label):
        return lambda requests, account_type: [label] * len(requests)

    def make_enrichers():
        base_enrichers = [
            check_descriptions,
            make_constant_enricher(Label(1)),
            make_constant_enricher(Label(2)),
        ]
        return [
            *base_enrichers,
            *(
                partial(check_descriptions, then=enricher)
                for enricher in base_enrichers
            ),
        ]

    names = list(map(enricher_name, make_enrichers()))
    assert len(set(names)) == len(names) and names == list(
        map(enricher_name, make_enrichers())
    )


def test_unordered_batches_have_at_most_100_requests(spark):
    def label_with_batch_size(requests, account_type):
        return [Label(len(requests))] * len(requests)

    requests_df = build_requests_from_table(statements(spark, 250)).requests.coalesce(1)
    assert collect_sorted_tuples(
        BatchLabeller(label_with_batch_size)(requests_df).groupBy("rule_id").count()
    ) == [(50, 50), (100, 200)]


def test_response_with_too_few_labels_fails_batch_and_lands_nothing(
    spark, warehouse, landing, tmp_path
):
    labeller = BatchLabeller(lambda requests, account_type: [])
    labelled_df = enrich(
        warehouse, build_requests_from_table(statements(spark, 1)), labeller, landing
    )
    assert collect_sorted_tuples(labelled_df, "error") == [
        ("ValueError: 0 labels for 1 requests",)
    ]
    assert not (tmp_path / "landing").exists()


@on_every_data_set
def test_oversized_rule_table_is_rejected_by_enricher_but_can_be_joined(
    spark, data_dir
):
    requests_df = build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    ).requests
    rules_df = read_raw(spark, data_dir, "merchant_rules")
    with pytest.raises(ValueError, match="ByJoin"):
        build_rule_enricher(rules_df, max_bytes=-1)
    join_labeller = ByJoin(rules_df)
    batch_labeller = BatchLabeller(build_rule_enricher(rules_df))
    assert_same_rows(join_labeller(requests_df), batch_labeller(requests_df))
    assert join_labeller.name == batch_labeller.name


def test_invalid_statement_files_and_rows_are_rejected_with_reasons(spark):
    # Synthetic rows with intentional errors.
    valid_header = (
        "\ufeffregion,city,direction,iso_currency_code,amount,description,id\r\n"
    )
    bodies = {
        "good": valid_header
        + ',Town,INFLOW,CAD,-1.005,"a ""b"",\nc",1\r\n,,INFLOW,CAD,"1,5",x,2\r\n,,out,CAD,1,x,3',
        "narrow": "id,description,amount,iso_currency_code,direction\n1,x,1,CAD,INFLOW\n",
    }
    rows = [
        {"file_path": path, "file_name": "statement_B_1.csv", "body": body}
        for path, body in bodies.items()
    ]
    prepared = build_requests_from_files(
        make_raw_dataframe(spark, "landed_files", rows)
    )
    assert collect_sorted_tuples(prepared.requests) == [
        ("good", "1", 'a "b",\nc', Decimal("1.01"), "CAD", "INFLOW", None, None)
    ]
    assert collect_sorted_tuples(prepared.rejects, "file_path", "reason") == [
        ("good", "amount is missing or invalid"),
        ("good", "direction is missing or invalid"),
        ("narrow", "header lacks city, region"),
    ]
