"""Plans that run the corpus operators with production settings on the tables in a data directory.

Each plan takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``: ``documents`` (doc_id, text,
source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) or ``pages`` (page_id,
url, html). Tokenizer files are loaded from ``TOKENIZER_DIR`` unless a path is given. Plans that can be
expressed in SQL have an equivalent DuckDB query in ``sql/<plan>.sql``.
"""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm import classifiers, mixing
from bankloom.llm.byte_pairs import BytePairEncoder
from bankloom.llm.exact_duplicates import collapse_spaces, mark_exact_duplicates
from bankloom.llm.frames import as_utf8_text
from bankloom.llm.ftrl import FtrlTrainer, TextClassifier
from bankloom.llm.jaccard_join import find_jaccard_components
from bankloom.llm.merge_replay import MergeRanks
from bankloom.llm.near_duplicates import mark_near_duplicates
from bankloom.llm.neighbours import NeighbourIndex
from bankloom.llm.repeated_lines import LineIndex
from bankloom.llm.token_counts import UnigramVocabulary, count_tokens
from bankloom.llm.url_filters import ALLOW, BLOCK, TemplateTree, UrlRule, classify_urls
from bankloom.llm.word_odds import NaiveBayesWordModel, extract_main_text
from bankloom.operators.input_size import repartition_if_needed
from bankloom.scratch import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

QUERY_SAMPLE_INTERVAL = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


def read_plan_sql(plan: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{plan}.sql")
        .read_text(encoding="utf-8")
    )


def train_classifier(
    spark: SparkSession, data_dir: str, trainer: FtrlTrainer, label_col: str
) -> TextClassifier:
    """Train a classifier on one column of the labels table, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~classifiers.is_held_out())
    return trainer.fit(read_table(spark, data_dir, "documents"), labels, label_col)


def train_unwanted_word_model(
    spark: SparkSession, data_dir: str
) -> NaiveBayesWordModel:
    """Train a naive Bayes model to detect low-quality or toxic documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~classifiers.is_held_out())
    return NaiveBayesWordModel.fit(
        repartition_if_needed(read_table(spark, data_dir, "documents")),
        labels,
        F.expr("quality = 0 OR toxic = 1"),
    )


def compute_mix_targets(doc_sizes: DataFrame, size_col: str = "size") -> DataFrame:
    sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(doc_sizes, size_col=size_col), SOURCE_WEIGHTS
    )
    return mixing.with_targets(sources, scale=MIX_SCALE, max_copies=MAX_COPIES)


def token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        model_path or get_tokenizer_path(PIECE_MODEL_FILE)
    )
    return count_tokens(
        repartition_if_needed(read_table(spark, data_dir, "documents")), vocabulary
    ).select("doc_id", "n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the id of its canonical document."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.selectExpr(
        "doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard index of at least 0.85."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.of(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )
    return neighbours.selectExpr(
        "bigint(query_id) AS query_id",
        "rank",
        "bigint(neighbour_id) AS vec_id",
        "score",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    encoder = BytePairEncoder.for_corpus(
        docs, MergeRanks.from_file(ranks_path or get_tokenizer_path(BYTE_RANKS_FILE))
    )
    return encoder.round_trip(docs).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _score_documents(
        spark, data_dir, classifiers.TOXICITY, "toxic", classifiers.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality training data."""
    return _score_documents(
        spark, data_dir, classifiers.QUALITY, "quality", classifiers.QUALITY_THRESHOLD
    )


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    trainer: FtrlTrainer,
    label_col: str,
    threshold: float,
) -> DataFrame:
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    scored = train_classifier(spark, data_dir, trainer, label_col).score(
        docs, threshold=threshold
    )
    return scored.select(
        "doc_id", classifiers.is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by at least five documents, returning line counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.of(docs).deduplicate(docs)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark each group's canonical document."""
    # Hashing before joining to the groups lets Spark prune the text column before the shuffle.
    text_digest = F.sha2(collapse_spaces(as_utf8_text("text")), 256).alias(
        "text_sha256"
    )
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text", text_digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(
    spark: SparkSession, data_dir: str, *, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the rate of unwanted pages for its URL template.

    ``labelled_urls`` has ``url`` and ``is_unwanted`` columns. By default, each page's main text is labelled by a
    naive Bayes model trained to detect the low-quality and toxic documents in ``data_dir``.
    """
    pages = read_table(spark, data_dir, "pages")
    if labelled_urls is None:
        labelled_urls = train_unwanted_word_model(spark, data_dir).label(
            repartition_if_needed(pages), "url", extract_main_text(F.col("html"))
        )
    tree = TemplateTree.fit(labelled_urls, F.col("is_unwanted"))
    classified = classify_urls(pages.select("page_id", "url"), tree, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the source mix."""
    docs = mixing.with_word_counts(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize(docs.select("doc_id", "source", "size"))
    mixed = mixing.assign_copies(doc_sizes, compute_mix_targets(doc_sizes))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
