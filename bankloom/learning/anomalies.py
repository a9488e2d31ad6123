"""Score transactions by how far they deviate from their account's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.transactions import merchant_key
from bankloom.functions.text import lower_trim, strip_digits
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

# Flag transactions that are at least e^4.5 (about 90) times less likely than is typical for the account.
ANOMALY_THRESHOLD = 4.5
# Prior for each baseline: a pseudo-count of transactions and the variance of their log amounts.
PRIOR_TRANSACTIONS, PRIOR_VARIANCE = 3, 1.0


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's anomaly ``score`` as the sum of its amount, merchant and place scores.

    Scores are natural-log likelihood ratios, so they are additive and 0 means nothing is anomalous.
    Baselines are per-account aggregates joined back to the rows, so no task has to hold a whole account.
    """
    features = materialize(
        transactions.select(
            "transaction_id",
            "account_id",
            "date",
            "amount",
            "name",
            F.nullif(strip_digits(merchant_key()), F.lit("")).alias("merchant"),
            F.nullif(lower_trim("location_city"), F.lit("")).alias("place"),
            F.expr("struct(iso_currency_code, amount > 0 AS is_outflow) AS flow"),
            F.expr("ln(1 + abs(amount)) AS size"),
        )
    )
    scored = _with_rarity(
        _with_rarity(_with_amount_score(features), features, "merchant"),
        features,
        "place",
    )
    return scored.selectExpr(
        "*", "amount_score + merchant_score + place_score AS score"
    ).selectExpr(
        "transaction_id",
        "account_id",
        "date",
        "amount",
        "name",
        "amount_score",
        "merchant_score",
        "place_score",
        "score",
        f"score >= {ANOMALY_THRESHOLD} AS is_unusual",
        """CASE greatest(amount_score, merchant_score, place_score)
                WHEN 0 THEN NULL
                WHEN amount_score THEN 'amount'
                WHEN place_score THEN 'place'
                ELSE 'merchant' END AS main_reason""",
    )


def _with_amount_score(features: DataFrame) -> DataFrame:
    """Score how far each amount exceeds the account's other amounts in the same currency and direction.

    Log amounts are modelled with Student's t-distribution, whose heavy tails limit false positives on short
    histories. The baseline is leave-one-out, so an outlier cannot mask itself.
    """
    baselines = features.groupBy("account_id", "flow").agg(
        F.expr("count(size) - 1 AS n"),
        F.expr("sum(size) AS sum"),
        F.expr("sum(size * size) AS squares"),
    )
    sum_sq_dev_sql = f"greatest(squares - size * size - n * mean * mean, 0) + {PRIOR_TRANSACTIONS * PRIOR_VARIANCE}"
    score_sql = f"(n + {PRIOR_TRANSACTIONS}) / 2 * ln(1 + pow(greatest(size - mean, 0), 2) * n / (n + 1) / ({sum_sq_dev_sql}))"
    return (
        lookup(features, baselines, ["account_id", "flow"])
        .withColumn("mean", F.expr("try_divide(sum - size, n)"))
        .withColumn(
            "amount_score", F.expr(f"IF(mean IS NULL, 0, round({score_sql}, 6))")
        )
        .select(*features.columns, "amount_score")
    )


def _with_rarity(scored: DataFrame, features: DataFrame, column: str) -> DataFrame:
    """Add a rarity score for ``column``: how far the value's surprisal exceeds the account's entropy."""
    counts = (
        features.filter(f"{column} IS NOT NULL").groupBy("account_id", column).count()
    )
    baselines = counts.groupBy("account_id").agg(
        F.expr("sum(count * ln(count)) / sum(count) AS typical")
    )
    rarity_scores = lookup(counts, baselines, ["account_id"]).selectExpr(
        "account_id",
        column,
        f"round(greatest(typical - ln(count), 0), 6) AS {column}_score",
    )
    return scored.join(rarity_scores, ["account_id", column], "left").fillna(
        0, f"{column}_score"
    )
