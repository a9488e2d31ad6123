"""Sketches stay within their error bounds, and models beat simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from bankloom.analytics.transactions import get_latest_transactions
from bankloom.learning.anomalies import score_transactions
from bankloom.learning.forecast import forecast_month
from bankloom.learning.overdue import predict_overdue
from bankloom.learning.segments import segment_accounts
from bankloom.plans import learning, logins, transactions
from bankloom.plans.learning import HOLDOUT_START
from bankloom.plans.support import read_current_transactions, load_sql_specifications
from bankloom.sources.raw_tables import read_raw
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    make_raw_dataframe,
    read_raw_rows,
    run_sql,
)

LABEL_COLUMN = "personal_finance_category_primary"


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Return each dataset's directory. Only the largest has enough data for accuracy assertions."""
    return data_dirs[request.param]


@pytest.fixture
def is_large(data_dir, data_dirs):
    return data_dir == data_dirs["sf0.1"]


def current(data_dir):
    return run_sql(data_dir, load_sql_specifications()["flatten_transactions"])


def load_purchases(data_dir):
    return [
        row
        for row in current(data_dir)
        if row["pending"] is False and (row["amount"] or 0) > 0
    ]


def split(rows):
    dated = [row for row in rows if row["date"]]
    return [row for row in dated if row["date"] < HOLDOUT_START], [
        row for row in dated if row["date"] >= HOLDOUT_START
    ]


def most_frequent(counts):
    return min(counts, key=lambda value: (-counts[value], value))


def read_table_rows(warehouse, name):
    return collect_dicts(warehouse.read(warehouse.tables()[name]))


def test_approx_bank_counts_are_within_error_bounds(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT grouping(bank_id) = 1 AS is_total, bank_id, count(*) AS n_rows,
                  count(DISTINCT transaction_id) AS approx_transactions, count(DISTINCT account_id) AS approx_accounts
           FROM fetched_transactions LEFT JOIN bank_logins USING (token_id) GROUP BY ROLLUP (bank_id)""",
    )
    estimates = {
        (row["is_total"], row["bank_id"]): row
        for row in collect_dicts(logins.approx_bank_counts(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["is_total"], row["bank_id"]]
        assert estimate["n_rows"] == row["n_rows"]
        for name in ("approx_transactions", "approx_accounts"):
            assert estimate[name] == pytest.approx(row[name], rel=0.05, abs=2)


def test_approx_amount_quantiles_are_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for row in load_purchases(data_dir):
        groups[row[LABEL_COLUMN], row["iso_currency_code"]].append(row["amount"])
    for row in collect_dicts(transactions.approx_amount_quantiles(spark, data_dir)):
        amounts = sorted(
            groups.pop((row["primary_category"], row["iso_currency_code"]))
        )
        n = len(amounts)
        assert (row["n_transactions"], row["min_amount"], row["max_amount"]) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert (
                row[name]
                in amounts[
                    max(math.floor((quantile - 0.005) * n) - 1, 0) : math.ceil(
                        (quantile + 0.005) * n
                    )
                ]
            )
    assert not groups


def test_category_model_beats_name_lookup_baseline(
    spark, data_dir, is_large, warehouse, tmp_path
):
    train, holdout = split(current(data_dir))
    label_counts = Counter()
    counts_by_name = defaultdict(Counter)
    for row in train:
        if row[LABEL_COLUMN] is not None:
            label_counts[row[LABEL_COLUMN]] += 1
            counts_by_name[row["name"]][row[LABEL_COLUMN]] += 1
    counts_by_name.pop(None, None)

    predictions = collect_dicts(
        learning.learn_categories(spark, data_dir, output=str(tmp_path))
    )
    assert Counter(
        (row["transaction_id"], row["actual_category"]) for row in predictions
    ) == Counter((row["transaction_id"], row[LABEL_COLUMN]) for row in holdout)
    assert all(
        row["predicted_category"] in label_counts and 0 <= row["confidence"] <= 1
        for row in predictions
    )
    if is_large:
        labelled = [row for row in holdout if row[LABEL_COLUMN] is not None]
        n_errors = sum(
            row["actual_category"] not in (None, row["predicted_category"])
            for row in predictions
        )
        assert n_errors <= 0.5 * sum(
            most_frequent(counts_by_name.get(row["name"], label_counts))
            != row[LABEL_COLUMN]
            for row in labelled
        )
        assert read_table_rows(warehouse, "category_accuracy")[0][
            "accuracy"
        ] == pytest.approx(1 - n_errors / len(labelled))


def test_merchant_model_generalizes_to_unseen_descriptions(spark, data_dir, is_large):
    train, holdout = split(
        row
        for row in current(data_dir)
        if None not in (row["name"], row["merchant_name"])
    )
    train_names = {row["name"] for row in train}
    labels = {row["merchant_name"].lower().strip(" ") for row in train}
    description_counts = Counter(
        row["payeee"]
        for row in read_raw_rows(data_dir, "card_statements")
        if row["payeee"] is not None
    )
    ground_truth = defaultdict(set)
    for row in holdout:
        if (
            row["name"] in description_counts
            and row["name"] not in train_names
            and (label := row["merchant_name"].lower().strip(" ")) in labels
        ):
            ground_truth[row["name"]].add(label)

    predictions = collect_dicts(learning.learn_statement_merchants(spark, data_dir))
    assert sorted((row["description"], row["n_rows"]) for row in predictions) == sorted(
        description_counts.items()
    )
    assert {row["predicted_merchant"] for row in predictions} <= {*labels, None}
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    if is_large:
        n_correct = sum(
            row["predicted_merchant"] in ground_truth.get(row["description"], ())
            for row in predictions
        )
        assert len(ground_truth) >= 100 and n_correct >= 0.85 * len(ground_truth)


def test_overdue_risk_meets_auc_threshold(
    spark, data_dir, is_large, warehouse, tmp_path
):
    result_df = learning.overdue_risk(spark, data_dir, output=str(tmp_path))
    statements_sql = """
        SELECT account_id, last_statement_issue_date AS statement_date,
               lead(last(is_overdue ORDER BY fetched_at, fetch_id, row_pos))
                   OVER (PARTITION BY account_id ORDER BY last_statement_issue_date) AS next_overdue
        FROM fetched_credit
        WHERE account_id IS NOT NULL AND is_overdue IS NOT NULL AND last_statement_issue_date >= DATE '2025-04-01'
        GROUP BY account_id, last_statement_issue_date"""
    assert_same_rows(result_df.drop("risk"), run_sql(data_dir, statements_sql))
    predictions = collect_dicts(result_df)
    assert all(0 <= row["risk"] <= 1 for row in predictions)
    if is_large:
        overdue_scores, on_time_scores = (
            [row["risk"] for row in predictions if row["next_overdue"] is flag]
            for flag in (True, False)
        )
        auc = (
            np.sign(np.subtract.outer(overdue_scores, on_time_scores)).mean() + 1
        ) / 2
        assert auc >= 0.78
        assert read_table_rows(warehouse, "overdue_risk_quality")[0][
            "area_under_roc"
        ] == pytest.approx(auc, abs=0.001)


def test_overdue_risk_has_no_leakage_from_future_statements(spark, data_dirs):
    credit_df = read_raw(spark, data_dirs["sf0.01"], "fetched_credit")
    truncated_df = credit_df.filter("last_statement_issue_date < DATE '2025-05-01'")
    full_risk_df, truncated_risk_df = (
        predict_overdue(df, HOLDOUT_START).drop("next_overdue")
        for df in (credit_df, truncated_df)
    )
    assert_same_rows(
        full_risk_df.filter("statement_date < DATE '2025-05-01'"), truncated_risk_df
    )


def distances_to_group_means(profiles, assignments):
    members = defaultdict(list)
    for account_id, profile in profiles.items():
        members[assignments[account_id]].append(profile)
    centroids = {
        group: np.mean(group_profiles, axis=0)
        for group, group_profiles in members.items()
    }
    return {
        account_id: np.linalg.norm(profile - centroids[assignments[account_id]])
        for account_id, profile in profiles.items()
    }


def test_segmentation_beats_top_category_baseline(spark, data_dir, warehouse, tmp_path):
    counts_by_account = defaultdict(Counter)
    for row in load_purchases(data_dir):
        if row[LABEL_COLUMN] is not None:
            counts_by_account[row["account_id"]][row[LABEL_COLUMN]] += 1
    categories = sorted(set().union(*counts_by_account.values()))
    profiles = {
        key: np.array([counts[category] for category in categories]) / counts.total()
        for key, counts in counts_by_account.items()
    }
    top_category_by_account = {
        account_id: most_frequent(counts)
        for account_id, counts in counts_by_account.items()
    }
    group_sizes = Counter(top_category_by_account.values())
    largest_groups = sorted(
        group_sizes, key=lambda category: (-group_sizes[category], category)
    )[:5]
    baseline = distances_to_group_means(
        profiles,
        {
            key: value if value in largest_groups else None
            for key, value in top_category_by_account.items()
        },
    )

    result = collect_dicts(
        learning.spending_segments(spark, data_dir, output=str(tmp_path))
    )
    assignments = {row["account_id"]: row["segment"] for row in result}
    assert set(assignments.values()) <= set(range(6))
    assert {row["account_id"]: row["n_transactions"] for row in result} == {
        key: counts.total() for key, counts in counts_by_account.items()
    }
    assert {row["account_id"]: row["distance"] for row in result} == pytest.approx(
        distances_to_group_means(profiles, assignments)
    )
    assert (
        sum(row["distance"] ** 2 for row in result)
        <= sum(distance**2 for distance in baseline.values()) + 1e-9
    )
    assert {
        row["segment"]: row["n_accounts"]
        for row in read_table_rows(warehouse, "spending_segments")
    } == Counter(assignments.values())
    assert_same_rows(
        segment_accounts(
            read_current_transactions(spark, data_dir).repartition(5)
        ).accounts,
        result,
    )


def test_segmentation_handles_high_cardinality_categories(spark):
    purchases_df = spark.range(1001).selectExpr(
        "string(id % 3) AS account_id", f"string(id) AS {LABEL_COLUMN}"
    )
    segmentation = segment_accounts(
        purchases_df.selectExpr("*", "false AS pending", "1 AS amount")
    )
    assert [
        row["distance"] for row in collect_dicts(segmentation.accounts)
    ] == pytest.approx([0, 0, 0], abs=1e-9)
    assert sorted(
        len(row["mean_profile"]) for row in collect_dicts(segmentation.segments)
    ) == [333, 334, 334]


def test_forecast_beats_both_naive_baselines(
    spark, data_dir, is_large, warehouse, tmp_path
):
    result_df = learning.forecast_outflow(spark, data_dir, output=str(tmp_path))
    train, holdout = split(load_purchases(data_dir))
    outflows = Counter()
    for row in train + holdout:
        outflows[row["account_id"], row["date"].replace(day=1)] += row["amount"]
    expected = [
        {
            "account_id": key,
            "previous_outflow": outflows[key, date(2025, 3, 1)],
            "actual_outflow": outflows[key, HOLDOUT_START],
        }
        for key in {row["account_id"] for row in train}
    ]
    assert_same_rows(result_df.drop("predicted_outflow"), expected)
    train_only_df = forecast_month(
        read_current_transactions(spark, data_dir).filter(
            f"date < DATE '{HOLDOUT_START}'"
        ),
        HOLDOUT_START,
    )
    assert_same_rows(
        result_df.drop("actual_outflow"), train_only_df.drop("actual_outflow")
    )

    forecasts = collect_dicts(result_df)
    assert all(0 <= row["predicted_outflow"] < math.inf for row in forecasts)
    if is_large:
        (errors,) = read_table_rows(warehouse, "forecast_errors")
        mae = np.mean(
            [
                abs(row["predicted_outflow"] - float(row["actual_outflow"]))
                for row in forecasts
            ]
        )
        assert errors["forecast_error"] == pytest.approx(mae)
        assert mae < errors["previous_month_error"] < errors["zero_error"]


def test_all_transactions_are_scored_with_low_anomaly_rate(spark, data_dir, is_large):
    scores = collect_dicts(learning.unusual_transactions(spark, data_dir))
    assert sorted(row["transaction_id"] for row in scores) == sorted(
        row["transaction_id"] for row in current(data_dir)
    )
    assert all(0 <= row["score"] < math.inf for row in scores)
    if is_large:
        assert 0.001 < np.mean([row["is_unusual"] for row in scores]) < 0.05


def test_per_account_outliers_get_highest_anomaly_scores(spark):
    def make_purchase(transaction_id, account_id, amount, name="Grocer", city="Home"):
        ids = {"transaction_id": transaction_id, "account_id": account_id}
        return {**ids, "amount": amount, "name": name, "location": {"city": city}}

    rows = [
        make_purchase(f"small {n}", "modest", 20 + n % 9, name=f"Grocer #{n}")
        for n in range(60)
    ]
    rows += [
        make_purchase(f"large {n}", "wealthy", 5000 + n, "Jeweller", "Abroad")
        for n in range(60)
    ]
    rows += [
        make_purchase("amount", "modest", 5000, name="Grocer #1"),
        make_purchase("merchant", "modest", 22, name="Jeweller"),
        make_purchase("place", "modest", 22, name="Grocer #1", city="Abroad"),
        make_purchase("everything", "modest", 9000, name="Casino", city="Island"),
        make_purchase("first ever", "new", 9000),
    ]
    scores = collect_dicts(
        score_transactions(
            get_latest_transactions(
                make_raw_dataframe(spark, "fetched_transactions", rows)
            )
        )
    )
    top_outlier, *single_feature_outliers, next_highest = sorted(
        scores, key=lambda row: -row["score"]
    )[:5]
    assert top_outlier["transaction_id"] == "everything" and top_outlier["is_unusual"]
    assert all(
        row["transaction_id"] == row["main_reason"] for row in single_feature_outliers
    )
    assert next_highest["score"] < 0.5
