"""Match related transactions: pending holds, transfers, duplicate charges and cross-source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.transactions import posted, filter_purchases
from bankloom.functions.text import lower_trim
from bankloom.operators.date_joins import join_within_days
from bankloom.operators.graphs import find_chain_roots
from bankloom.operators.sequences import SkewAwareWindow
from bankloom.operators.versions import top_n_per_key
from bankloom.scratch import materialize


def match_holds_to_postings(transactions: DataFrame) -> DataFrame:
    """Return each pending hold with the number of postings that settled it and the earliest of them."""
    candidates = materialize(
        transactions.filter("pending OR pending_transaction_id IS NOT NULL").select(
            "transaction_id",
            "account_id",
            "date",
            "amount",
            "pending",
            "pending_transaction_id",
        )
    )
    settlements = (
        posted(candidates)
        .groupBy(F.expr("pending_transaction_id AS transaction_id"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "min(struct(date IS NULL, date, transaction_id, amount)) AS posting"
            ),
        )
    )
    return (
        candidates.filter("pending")
        .join(settlements, "transaction_id", "left")
        .selectExpr(
            "transaction_id AS pending_id",
            "account_id",
            "date AS pending_date",
            "amount AS pending_amount",
            "coalesce(n, 0) AS n_settlements",
            "posting.transaction_id AS posted_id",
            "posting.amount AS posted_amount",
            "datediff(posting.date, date) AS days_to_post",
            "posting.amount - amount AS amount_change",
        )
    )


def trace_hold_chains(transactions: DataFrame) -> DataFrame:
    """Trace each transaction that references a hold back to the original authorisation.

    ``status`` is complete, broken (the chain ends at an unknown id) or cycle.
    """
    nodes = materialize(
        transactions.selectExpr(
            "transaction_id AS node",
            "pending_transaction_id AS parent",
            "date",
            "amount",
        )
    )
    children = nodes.filter("parent IS NOT NULL").select("node", "parent")
    edges = materialize(
        children.join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    )
    roots = children.join(
        find_chain_roots(edges).selectExpr("*", "true AS has_parent"), "node", "left"
    ).selectExpr(
        "node AS transaction_id",
        "coalesce(root, node) AS node",
        "IF(has_parent, depth, 0) AS depth",
    )
    return roots.join(nodes, "node").selectExpr(
        "transaction_id",
        "IF(depth IS NULL, NULL, node) AS root_id",
        "IF(depth IS NULL, NULL, date) AS root_date",
        "IF(depth IS NULL, NULL, amount) AS root_amount",
        "depth",
        "CASE WHEN depth IS NULL THEN 'cycle' WHEN parent IS NULL THEN 'complete' ELSE 'broken' END AS status",
    )


def find_transfer_pairs(transactions: DataFrame, max_days: int = 3) -> DataFrame:
    """Find mutual best matches between opposite amounts on two accounts of the same login (``token_id``).

    The best match has the nearest date, then the lowest id. Among equal amounts on the same day,
    only the lowest id and the lowest id on a different account can therefore be selected. The rest
    are pruned before matching, which keeps the cost linear however often an amount recurs.
    """
    join_keys = ("token_id", "currency", "amount")
    per_account = (
        posted(transactions)
        .filter("date IS NOT NULL AND amount != 0")
        .groupBy(
            "token_id",
            F.expr("struct(iso_currency_code) AS currency"),
            "amount",
            "date",
            "account_id",
        )
        .agg(F.expr("min(transaction_id) AS id"))
    )
    legs = materialize(
        top_n_per_key(per_account, [*join_keys, "date"], ["id"], 2, "rank").drop("rank")
    )
    best_match_sql = """array_min(transform(
        filter(nearby, other -> other.account_id != account_id),
        other -> struct(abs(datediff(other.date, date)), struct(other.id, other.account_id, other.date) AS leg)
    )).leg"""
    best_matches = (
        join_within_days(
            legs,
            "date",
            legs.withColumn("amount", F.negative("amount")),
            "date",
            join_keys,
            max_days,
        )
        .selectExpr(
            "token_id",
            "amount",
            "struct(id, account_id, date) AS own",
            f"{best_match_sql} AS chosen",
        )
        .filter("chosen IS NOT NULL")
        .selectExpr(
            "token_id",
            "abs(amount) AS amount",
            "IF(amount > 0, own, chosen) AS outgoing",
            "IF(amount > 0, chosen, own) AS incoming",
        )
    )
    mutual_matches = (
        best_matches.groupBy(*best_matches.columns).count().filter("count = 2")
    )
    return mutual_matches.selectExpr(
        "outgoing.id AS out_id",
        "incoming.id AS in_id",
        "token_id",
        "outgoing.account_id AS from_account",
        "incoming.account_id AS to_account",
        "amount",
        "outgoing.date AS out_date",
        "datediff(incoming.date, outgoing.date) AS days_apart",
    )


def find_duplicate_charges(transactions: DataFrame, max_days: int = 2) -> DataFrame:
    """Find charges within ``max_days`` of an earlier one with the same account, amount, currency and description."""
    match_keys = ("account_id", "amount", "iso_currency_code", "name")
    charges = (
        filter_purchases(transactions)
        .filter("date IS NOT NULL AND name IS NOT NULL")
        .withColumn("name", lower_trim("name"))
        .select(*match_keys, "date", "transaction_id")
    )
    window = SkewAwareWindow.of(
        materialize(charges), match_keys, ["date", "transaction_id"]
    )
    return (
        window.with_previous("previous", F.struct("transaction_id", "date"))
        .rows.selectExpr(
            "transaction_id",
            "account_id",
            "date",
            "amount",
            "previous.transaction_id AS previous_id",
            "datediff(date, previous.date) AS days_apart",
        )
        .filter(f"days_apart <= {max_days}")
    )


def match_statement_lines(
    statements: DataFrame, transactions: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match each statement line to the nearest-dated posted transaction with the same account and opposite amount."""
    daily_candidates = (
        posted(transactions)
        .groupBy("account_id", F.expr("-amount AS amount"), "date")
        .agg(F.expr("count(*) AS n"), F.expr("min(transaction_id) AS id"))
    )
    nearest_sql = "array_min(transform(nearby, day -> struct(abs(datediff(day.date, posted_date)), day.id, day.date)))"
    return (
        join_within_days(
            statements,
            "posted_date",
            daily_candidates,
            "date",
            ["account_id", "amount"],
            max_days,
        )
        .withColumn("nearest", F.expr(nearest_sql))
        .selectExpr(
            "transaction_id AS statement_id",
            "account_id",
            "posted_date",
            "amount",
            "aggregate(nearby, 0L, (n, day) -> n + day.n) AS n_candidates",
            "nearest.id AS matched_id",
            "datediff(posted_date, nearest.date) AS days_apart",
        )
    )


def reconcile_report_transactions(
    report_transactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile stored asset report transactions against the transaction feed on amount, date and account."""
    feed = transactions.selectExpr(
        "transaction_id", "struct(amount, date, account_id) AS feed"
    )
    return report_transactions.join(feed, "transaction_id", "left").selectExpr(
        "transaction_id",
        "asset_report_id",
        "amount AS report_amount",
        "feed.amount AS feed_amount",
        """CASE WHEN feed IS NULL THEN 'not_in_feed'
                WHEN amount IS DISTINCT FROM feed.amount THEN 'amount_differs'
                WHEN date IS DISTINCT FROM feed.date THEN 'date_differs'
                WHEN account_id IS DISTINCT FROM feed.account_id THEN 'account_differs'
                ELSE 'agrees' END AS status""",
    )
