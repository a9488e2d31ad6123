"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the same columns. Every stage treats null text as empty, never truncates
text, leaves passthrough columns unmodified regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm import classifiers, mixing, plans
from bankloom.llm.byte_pairs import BytePairEncoder
from bankloom.llm.exact_duplicates import mark_exact_duplicates
from bankloom.llm.merge_replay import MergeRanks
from bankloom.llm.near_duplicates import mark_near_duplicates
from bankloom.operators.input_size import repartition_if_needed
from bankloom.scratch import materialize, new_scratch_path, temporary_scratch
from bankloom.sources.filesystem import Folder

READ_COLUMNS = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the full text, so duplicates get the same result, as do null and empty texts.
    An input column named ``score`` is preserved.
    """
    model = plans.train_classifier(spark, sf_dir, classifiers.QUALITY, "quality")
    scored_df = model.score(
        _alias_passthrough_columns(repartition_if_needed(docs)),
        threshold=classifiers.QUALITY_THRESHOLD,
    )
    return _restore_input_columns(scored_df.filter("predicted = 1"), docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping one row with the smallest id.

    Full texts are compared. Null equals empty, and null ids sort last. An input column named ``kept`` is preserved.
    """
    return _restore_input_columns(
        mark_exact_duplicates(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates.

    Full texts are compared. Null equals blank, and null ids sort last. An input column named ``kept`` is preserved.
    """
    return _restore_input_columns(
        mark_near_duplicates(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix. Texts with no words are dropped.

    Word counts are computed once, on the full text. Duplicate rows get the same result, a null source forms its
    own group, and input columns named ``size`` or ``copies`` are preserved.
    """
    doc_key = F.struct("doc_id", "source", F.xxhash64("text").alias("content"))
    word_counts_df = materialize(
        mixing.with_word_counts(docs).select(
            "doc_id", "source", "size", doc_key.alias("key")
        )
    )
    decisions_df = (
        mixing.assign_copies(word_counts_df, plans.compute_mix_targets(word_counts_df))
        .select("key", "doc_id", "copies")
        .distinct()
    )
    return _restore_input_columns(
        mixing.replicate_by_decisions(
            _alias_passthrough_columns(docs), materialize(decisions_df), doc_key
        ),
        docs,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, its token count and whether the tokens round-trip to the full text.

    Null or empty text yields no tokens. Duplicate rows are kept; only ``doc_id`` and ``source`` are passed through.
    """
    docs = repartition_if_needed(docs.select(*READ_COLUMNS))
    encoder = BytePairEncoder.for_corpus(
        docs, MergeRanks.from_file(plans.get_tokenizer_path(plans.BYTE_RANKS_FILE))
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    encoded_df = encoder.round_trip(docs)
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_filter", keep_good_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    When a stage completes, its output path is recorded in ``<output>/<stage>.json``. A rerun with the same
    ``output`` resumes after the last completed stage and never reads partial results. Use a new ``output`` if the
    input tables change; reusing one created from a different ``sf_dir`` raises ``ValueError``.
    """
    output = output or new_scratch_path(spark, "corpus")
    checkpoints = Folder(spark, output)
    input_dir = sf_dir.rstrip("/")
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.has(f"{name}.json"):
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            checkpoints.publish(
                f"{name}.json",
                json.dumps({"tables": input_dir, "folder": attempt_dir}).encode(),
            )
        checkpoint = json.loads(checkpoints.read_text(f"{name}.json"))
        if checkpoint["tables"] != input_dir:
            raise ValueError(
                f"{output} holds the results for {checkpoint['tables']}, not for {input_dir}."
            )
        docs = spark.read.parquet(f"{output}/{checkpoint['folder']}")
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no stage reads, so that operator output columns cannot overwrite them."""
    aliases = (
        name if name.lower() in READ_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def _restore_input_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
