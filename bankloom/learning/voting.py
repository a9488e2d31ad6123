"""A weighted-voting text classifier stored as a DataFrame, so labels and vocabulary scale with the data.

Each token votes for the labels it occurred with, weighted by the square of its smoothed P(label | token).
Merchant name n-grams are predictive and dominate the vote; town names and words like "POS" carry little weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.text import char_ngrams, strip_accents
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

# A token votes for a label only if at least this fraction of its examples have that label.
MIN_RELIABILITY = 0.2

_VOTES_SCHEMA = "token STRING, label STRING, weight DECIMAL(10,9)"


def normalize_description(description: Column | str) -> Column:
    """Normalize the case of a transaction description and strip accents, digits and punctuation."""
    return F.regexp_replace(
        F.concat(F.lit(" "), strip_accents(description), F.lit(" ")), r"\P{L}+", " "
    )


def tokenize_ngrams(text: Column | str, length: int) -> Column:
    """Split text into character n-grams, which tolerate typos and truncation. Text under ``length`` is one token."""
    return F.when(F.length(text) >= length, char_ngrams(text, length)).otherwise(
        F.array(text)
    )


@dataclass(frozen=True)
class VotingModel:
    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, doubt: float) -> VotingModel:
        """Fit the model on rows of ``tokens``, ``label`` and ``count``.

        ``doubt`` is a smoothing term added to each token's example count to down-weight rare tokens.
        """
        counts = materialize(
            examples.selectExpr(
                "explode(array_compact(tokens)) AS token", "label", "count"
            )
            .groupBy("token", "label")
            .agg(F.expr("sum(count) AS n"))
        )
        votes = (
            lookup(
                counts,
                counts.groupBy("token").agg(F.expr("sum(n) AS n_token")),
                ["token"],
            )
            .filter(f"n >= {MIN_RELIABILITY} * n_token")
            .selectExpr(
                "token",
                "label",
                f"CAST(pow(n / (n_token + {doubt}), 2) AS DECIMAL(10,9)) AS weight",
            )
        )
        return cls(votes)

    def save(self, path: str) -> None:
        self.votes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VotingModel:
        return cls(spark.read.schema(_VOTES_SCHEMA).parquet(path))

    def predict(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Predict a ``label`` for each key from its ``tokens``, with the label's vote share as ``confidence``.

        Keys with no known tokens are omitted. Weights are decimals, so tie-breaking is deterministic
        regardless of partitioning.
        """
        return (
            df.selectExpr(*key_cols, "explode(tokens) AS token")
            .join(self.votes, "token")
            .groupBy(*key_cols, "label")
            .agg(F.expr("sum(weight) AS score"))
            .groupBy(*key_cols)
            .agg(
                F.expr("min(struct(-score, label)).label AS label"),
                F.expr("double(max(score)) / double(sum(score)) AS confidence"),
            )
        )
