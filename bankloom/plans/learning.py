"""Plans that train a model on older data, apply it to newer data, and store evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankloom.analytics.transactions import PRIMARY_CATEGORY
from bankloom.learning import anomalies, forecast, labels, overdue, segments
from bankloom.learning.voting import VotingModel
from bankloom.plans.support import PlanOutput, read_current_transactions
from bankloom.scratch import materialize
from bankloom.sources.raw_tables import read_raw

# Train/test split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 4, 1)


def learn_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Train and save a spending category classifier, then reload it to classify the holdout transactions."""
    target = PlanOutput(spark, output)
    columns = (
        "transaction_id",
        "date",
        "name",
        "amount",
        "payment_channel",
        PRIMARY_CATEGORY,
    )
    transactions = materialize(
        read_current_transactions(spark, data_dir).select(*columns)
    )
    model_path = target.new_folder("category_models")
    labels.fit_categories(transactions.filter(f"date < DATE '{cutoff}'")).save(
        model_path
    )

    model = VotingModel.load(spark, model_path)
    predictions = materialize(
        labels.predict_categories(
            model, transactions.filter(f"date >= DATE '{cutoff}'")
        )
    )
    target.report("category_accuracy", labels.category_accuracy(predictions))
    return predictions


def learn_statement_merchants(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train a merchant classifier on the provider's labels and apply it to raw statement descriptions."""
    model = labels.fit_merchants(
        read_current_transactions(spark, data_dir).filter(f"date < DATE '{cutoff}'")
    )
    return labels.predict_merchants(model, read_raw(spark, data_dir, "card_statements"))


def overdue_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout statement is followed by an overdue statement."""
    predictions = overdue.predict_overdue(
        read_raw(spark, data_dir, "fetched_credit"), cutoff
    )
    PlanOutput(spark, output).report(
        "overdue_risk_quality", overdue.evaluate_predictions(predictions)
    )
    return predictions


def spending_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Cluster accounts by spending mix and store each segment's mean profile."""
    segmentation = segments.segment_accounts(
        read_current_transactions(spark, data_dir), n_segments
    )
    PlanOutput(spark, output).publish("spending_segments", segmentation.segments)
    return segmentation.accounts


def forecast_outflow(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Forecast each account's spending for ``month`` and store the errors of the model and two naive baselines."""
    forecasts = forecast.forecast_month(
        read_current_transactions(spark, data_dir), month
    )
    PlanOutput(spark, output).report(
        "forecast_errors", forecast.forecast_errors(forecasts)
    )
    return forecasts


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current transaction's anomaly score from its account's typical amounts, merchants and locations."""
    return anomalies.score_transactions(read_current_transactions(spark, data_dir))
