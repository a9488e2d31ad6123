"""Predict whether a card's next statement will be overdue from its statement history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators.versions import latest
from bankloom.scratch import materialize

_UNDERPAID = "int(last_payment_amount < minimum_payment_amount)"

# Nulls are imputed with 0; the third feature is a missing-value indicator for the payment amounts.
_FEATURES = (
    "int(is_overdue)",
    _UNDERPAID,
    f"int({_UNDERPAID} IS NULL)",
    "ln(1 + greatest(try_divide(last_payment_amount, minimum_payment_amount), 0))",
    "least(greatest(try_divide(last_payment_amount, last_statement_balance), 0), 1)",
    "ln(1 + greatest(last_statement_balance, 0))",
    "overdue_share",
    "underpaid_share",
)


def build_statement_features(credit_df: DataFrame) -> DataFrame:
    """Return point-in-time features and the next statement's outcome for each card and ``statement_date``."""
    statements = credit_df.withColumnRenamed(
        "last_statement_issue_date", "statement_date"
    )
    key_cols = ["account_id", "statement_date"]
    history_window = Window.partitionBy("account_id").orderBy("statement_date")
    return (
        latest(statements.dropna(subset=[*key_cols, "is_overdue"]), key_cols)
        .withColumns(
            {
                "overdue_share": F.avg(F.expr("int(is_overdue)")).over(history_window),
                "underpaid_share": F.avg(F.expr(_UNDERPAID)).over(history_window),
                "next_date": F.lead("statement_date").over(history_window),
                "next_overdue": F.lead("is_overdue").over(history_window),
            }
        )
        .selectExpr(
            *key_cols,
            "next_date",
            "next_overdue",
            f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in _FEATURES)}) AS features",
        )
    )


def predict_overdue(credit_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on outcomes known before ``cutoff`` and score ``risk`` from that date onward.

    If the training data is missing either class, every risk falls back to the smoothed base rate.
    """
    statements = materialize(build_statement_features(credit_df))
    train_df = statements.filter(F.col("next_date") < cutoff).select(
        array_to_vector("features").alias("features"),
        F.expr("double(next_overdue) AS label"),
    )
    n_rows, n_overdue = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    risk = F.lit((n_overdue + 1) / (n_rows + 2))
    if 0 < n_overdue < n_rows:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        terms = (
            f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights)
        )
        risk = F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
    scoring_df = statements.filter(F.col("statement_date") >= cutoff)
    return scoring_df.select(
        "account_id", "statement_date", "next_overdue", risk.alias("risk")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, computed on risks rounded to 4 decimals, and the Brier score."""
    risk_bins = (
        predictions.filter("next_overdue IS NOT NULL")
        .groupBy(F.expr("round(risk, 4) AS step"))
        .agg(
            F.expr("double(count_if(next_overdue)) AS overdue"),
            F.expr("double(count_if(NOT next_overdue)) AS punctual"),
            F.expr("sum(pow(risk - int(next_overdue), 2)) AS squared_error"),
        )
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(step, overdue, punctual))),
        struct(0D AS below, 0D AS pairs),
        (so_far, s) -> struct(
            so_far.below + s.punctual AS below,
            so_far.pairs + s.overdue * (so_far.below + s.punctual / 2) AS pairs
        )
    ).pairs"""
    return risk_bins.selectExpr(
        "bigint(coalesce(sum(overdue + punctual), 0)) AS n_statements",
        f"try_divide({concordant_pairs}, sum(overdue) * sum(punctual)) AS area_under_roc",
        "sum(squared_error) / sum(overdue + punctual) AS brier_score",
    )
