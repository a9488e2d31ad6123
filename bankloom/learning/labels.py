"""Train classifiers on the provider's categories and merchant names to label rows without calling the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.transactions import PRIMARY_CATEGORY
from bankloom.functions.text import lower_trim
from bankloom.learning.voting import VotingModel, normalize_description, tokenize_ngrams
from bankloom.operators.lookup import lookup


def _with_category_features(transactions: DataFrame) -> DataFrame:
    size_class_sql = "concat_ws(':', '#', payment_channel, int(signum(amount)), floor(log2(abs(amount) + 1)))"
    return transactions.withColumns(
        {"words": normalize_description("name"), "size_class": F.expr(size_class_sql)}
    )


def _with_category_tokens(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "tokens", F.concat(tokenize_ngrams("words", 5), F.array("size_class"))
    )


def fit_categories(transactions: DataFrame) -> VotingModel:
    """Fit a model that predicts the primary category from a transaction's description, amount and payment channel.

    The most frequent category is stored as a null-token vote and used as the fallback for rows with no known tokens.
    """
    labelled = transactions.withColumnRenamed(PRIMARY_CATEGORY, "label").filter(
        "label IS NOT NULL"
    )
    examples = (
        _with_category_features(labelled)
        .groupBy("words", "size_class", "label")
        .count()
    )
    votes = VotingModel.fit(_with_category_tokens(examples), doubt=1.0).votes
    most_frequent = (
        labelled.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
    )
    fallback = most_frequent.selectExpr(
        "CAST(NULL AS STRING) AS token", "label", "0.0 AS weight"
    )
    return VotingModel(votes.unionByName(fallback))


def predict_categories(model: VotingModel, transactions: DataFrame) -> DataFrame:
    """Return each transaction's ``predicted_category``, ``confidence`` and ``actual_category``."""
    predictions = model.predict(
        _with_category_tokens(_with_category_features(transactions)), ["transaction_id"]
    )
    fallback = model.votes.filter("token IS NULL").select("label").scalar()
    return transactions.join(predictions, "transaction_id", "left").select(
        "transaction_id",
        F.col(PRIMARY_CATEGORY).alias("actual_category"),
        F.coalesce("label", fallback).alias("predicted_category"),
        F.expr("coalesce(confidence, 0) AS confidence"),
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled transactions and the prediction accuracy on them."""
    return predictions.filter("actual_category IS NOT NULL").selectExpr(
        "count(*) AS n_labelled",
        "avg(int(predicted_category <=> actual_category)) AS accuracy",
    )


def fit_merchants(transactions: DataFrame) -> VotingModel:
    """Fit a model that predicts the lowercased, trimmed merchant name from a transaction's description."""
    examples = (
        transactions.dropna(subset=["name", "merchant_name"])
        .groupBy(
            normalize_description("name").alias("words"),
            lower_trim("merchant_name").alias("label"),
        )
        .count()
    )
    return VotingModel.fit(
        examples.withColumn("tokens", tokenize_ngrams("words", 6)), doubt=0.3
    )


def predict_merchants(model: VotingModel, statements: DataFrame) -> DataFrame:
    """Return a ``predicted_merchant`` for each distinct statement description, or null if it has no known tokens."""
    descriptions = (
        statements.filter("payeee IS NOT NULL")
        .groupBy(F.expr("payeee AS description"))
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("words", normalize_description("description"))
    )
    tokenized = (
        descriptions.select("words")
        .distinct()
        .withColumn("tokens", tokenize_ngrams("words", 6))
    )
    return lookup(
        descriptions, model.predict(tokenized, ["words"]), ["words"], "left"
    ).selectExpr(
        "description",
        "n_rows",
        "label AS predicted_merchant",
        "coalesce(confidence, 0) AS confidence",
    )
