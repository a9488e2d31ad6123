"""Classify unwanted web pages by their discriminative words, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import column, as_utf8_text
from bankloom.scratch import materialize

# Words are hashed into this many slots, which caps the model size at 12 MB.
N_HASH_SLOTS = 1 << 20
# Sentinel slot added to every text. It counts documents and holds the class prior.
_DOC_COUNT_SLOT = -1

_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|head|nav|footer|aside)\b.*?(?:</\1>|\z)"
)
_ARTICLE_PATTERN = r"(?is)<(article|main)\b.*</\1>"


def extract_main_text(html: Column) -> Column:
    """Extract a page's article, falling back to all visible text, and strip boilerplate, tags and entities."""
    visible_html = F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")
    return F.regexp_replace(
        F.coalesce(
            F.regexp_substr(visible_html, F.lit(_ARTICLE_PATTERN)), visible_html
        ),
        r"<[^<>]*>|&#?\w+;",
        " ",
    )


@dataclass(frozen=True)
class NaiveBayesWordModel:
    """A Naive Bayes model over word presence, stored as the ``log_odds`` of each discriminative ``slot``."""

    odds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        is_unwanted: Column,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        min_ratio: float = 4.0,
        max_examples: int = 50_000,
    ) -> NaiveBayesWordModel:
        """Fit on at most ``max_examples`` of the ids in ``labels``, sampled by hash. Null labels are ignored.

        A word is kept if it is ``min_ratio`` times as common in one class as in the other, by a margin of three
        standard errors. Other words would only add noise. With no training examples, nothing is labelled unwanted.
        """
        valid_labels = (
            labels.select(column(id_col).alias("id"), is_unwanted.alias("is_unwanted"))
            .dropna()
            .distinct()
        )
        sample = valid_labels.orderBy(F.xxhash64("id"), "id", "is_unwanted").limit(
            max_examples
        )
        counts = materialize(
            docs.select(
                column(id_col).alias("id"), as_utf8_text(text_col).alias("text")
            )
            .join(F.broadcast(sample), "id")
            .select("is_unwanted", _explode_word_slots(F.col("text")))
            .groupBy("slot")
            .agg(
                F.expr("count_if(is_unwanted) + 0.5D AS bad"),
                F.expr("count_if(NOT is_unwanted) + 0.5D AS good"),
            )
        )
        _, n_bad, n_good = counts.filter(F.col("slot") == _DOC_COUNT_SLOT).first() or (
            None,
            1,
            1,
        )
        log_ratio = F.expr("ln(bad / good)") - F.when(
            F.col("slot") != _DOC_COUNT_SLOT, math.log(n_bad / n_good)
        ).otherwise(0)
        is_discriminative = F.abs(log_ratio) - 3 * F.expr(
            "sqrt(1 / bad + 1 / good)"
        ) >= math.log(min_ratio)
        return cls(
            counts.filter(
                is_discriminative | (F.col("slot") == _DOC_COUNT_SLOT)
            ).select("slot", log_ratio.alias("log_odds"))
        )

    def label(self, df: DataFrame, key_col: str, text: Column) -> DataFrame:
        """Return the key and predicted ``is_unwanted`` for each distinct key and text. Null texts are dropped."""
        texts = df.select(column(key_col).alias("key"), text.alias("text")).withColumn(
            "content", F.xxhash64("text")
        )
        words = texts.select("key", "content", _explode_word_slots(F.col("text")))
        scored = words.join(F.broadcast(self.odds), "slot", "left").groupBy(
            "key", "content"
        )
        return (
            scored.agg(F.expr("coalesce(sum(log_odds), 0) > 0"))
            .drop("content")
            .toDF(key_col, "is_unwanted")
        )


def _explode_word_slots(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\s.,;:]+"), 0)
    slots = F.transform(words, lambda word: F.pmod(F.hash(word), N_HASH_SLOTS))
    return F.explode(F.array_append(F.array_distinct(slots), _DOC_COUNT_SLOT)).alias(
        "slot"
    )
