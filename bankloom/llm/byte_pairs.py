"""Byte-level BPE tokenization that applies merges to a corpus's distinct words and encodes documents by lookup."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import (
    as_lists,
    column,
    sliced_udf,
    iter_slices,
    as_utf8_text,
    make_unique_column_name,
)
from bankloom.llm.merge_replay import MergeRanks
from bankloom.llm.pretokens import split_words
from bankloom.llm.words import (
    from_byte_buffer,
    hash_values,
    lengths_to_offsets,
    to_byte_buffer,
)
from bankloom.operators.input_size import repartition_if_needed
from bankloom.scratch import materialize
from bankloom.session import distribute_package

COUNT_SLICE_BYTES = 2 << 20
WORD_SLICE_BYTES = 1 << 18
MAX_SHARED_WORD_LENGTH = 64


@dataclass(frozen=True)
class BytePairEncoder:
    """A BPE encoder that exactly matches tiktoken's output without special tokens.

    ``lexicon`` caches precomputed ``ids`` per ``word``, sorted by ``hash``. It is only an optimization:
    each task encodes its cache misses on the fly, batched per slice.
    """

    vocabulary: MergeRanks
    lexicon: pa.Table

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        vocabulary: MergeRanks,
        *,
        text_col: str = "text",
        lexicon_bytes: int = 6 << 20,
    ) -> BytePairEncoder:
        """Build an encoder with precomputed token ids for the most frequent words in ``docs``.

        The lexicon is broadcast to every executor. Its words take up at most ``lexicon_bytes``, and a word
        never has more ids than bytes.
        """
        distribute_package(docs.sparkSession)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in iter_slices(batch[0], COUNT_SLICE_BYTES):
                    words, indices = split_words(texts)
                    yield pa.record_batch(
                        {
                            "word": words,
                            "n": np.bincount(indices.flatten(), minlength=len(words)),
                        }
                    )

        def add_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "ids", vocabulary.encode_words(batch["word"].to_pylist())
                )

        counts = materialize(
            docs.select(as_utf8_text(text_col))
            .mapInArrow(count_words, "word binary, n long")
            .filter(F.length("word") <= MAX_SHARED_WORD_LENGTH)
            .groupBy("word")
            .agg(F.expr("int(4 * log2(sum(n))) AS frequency"))
            .filter("frequency > 0")
        )
        top_words = counts.filter(
            F.col("frequency").isin(_select_frequency_classes(counts, lexicon_bytes))
        )
        lexicon = (
            repartition_if_needed(top_words.select("word"))
            .mapInArrow(add_token_ids, "word binary, ids array<int>")
            .toArrow()
        )
        return cls(MergeRanks(vocabulary.ranks), _sort_by_hash(lexicon))

    def encode(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, encoding each row independently without a shuffle. Null and empty texts yield no ids."""
        encoder_bc = docs.sparkSession.sparkContext.broadcast(self)
        encode_udf = sliced_udf(
            docs.sparkSession, lambda texts: encoder_bc.value._ids(texts), "array<int>"
        )
        return docs.withColumn("token_ids", encode_udf(as_utf8_text(text_col)))

    def round_trip(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Apply the equivalent of ``encode`` then ``decode``, using one Python worker per task instead of two."""
        encoder_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder_bc.value._ids(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, encoder_bc.value.vocabulary)], ["ids", "decoded"]
            )

        round_trip_udf = sliced_udf(
            docs.sparkSession, encode_and_decode, "ids array<int>, decoded binary"
        )
        temp_col = make_unique_column_name(docs, "coded")
        results = {"token_ids": F.col(temp_col).ids, "decoded": F.col(temp_col).decoded}
        return (
            docs.withColumn(temp_col, round_trip_udf(as_utf8_text(text_col)))
            .withColumns(results)
            .drop(temp_col)
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        words, indices = split_words(texts)
        lexicon_rows = self._entries(words)
        is_miss = lexicon_rows.is_null()
        cached_ids = (
            self.lexicon["ids"]
            .take(lexicon_rows.drop_null())
            .cast(pa.list_(pa.int32()))
            .combine_chunks()
        )
        new_ids = [
            self.vocabulary.encode_words(w.to_pylist())
            for w in iter_slices(words.filter(is_miss), WORD_SLICE_BYTES)
        ]
        concat_order = np.argsort(is_miss.to_numpy(zero_copy_only=False), kind="stable")
        return _gather_lists(
            indices,
            pa.concat_arrays([cached_ids, *new_ids]).take(np.argsort(concat_order)),
        )

    def _entries(self, words: pa.Array) -> pa.Array:
        """Look up each word's lexicon row index by hash, or null if absent. Compares bytes to rule out collisions."""
        indices = np.searchsorted(self.lexicon["hash"].to_numpy(), hash_values(words))
        candidates = pa.array(indices, mask=indices == len(self.lexicon))
        return pc.if_else(
            pc.equal(self.lexicon["word"].take(candidates).combine_chunks(), words),
            candidates,
            None,
        )


def _sort_by_hash(lexicon: pa.Table) -> pa.Table:
    hashes = pa.array(hash_values(lexicon["word"].combine_chunks()))
    return lexicon.append_column("hash", hashes).sort_by("hash").combine_chunks()


def decode(
    docs: DataFrame, vocabulary: MergeRanks, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = sliced_udf(
        docs.sparkSession, lambda ids: _decode_ids(ids, vocabulary_bc.value), "binary"
    )
    return docs.withColumn("decoded", decode_udf(column(ids_col)))


def _decode_ids(id_lists: pa.Array, vocabulary: MergeRanks) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    n_unknown = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
            list_offsets
        ]
    )
    data, byte_offsets = to_byte_buffer(tokens.fill_null(b""))
    is_decodable = pc.and_(id_lists.is_valid(), n_unknown == 0)
    return pc.if_else(
        is_decodable,
        from_byte_buffer(data, byte_offsets[list_offsets]).cast(pa.binary()),
        None,
    )


def _select_frequency_classes(counts: DataFrame, max_bytes: int) -> list[int]:
    """Return the highest frequency classes whose words fit in ``max_bytes``.

    Classes are logarithmic, so at most 256 rows are collected.
    """
    classes = sorted(
        counts.groupBy("frequency").agg(F.sum(F.length("word"))).collect(), reverse=True
    )
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in classes)
    return [
        frequency
        for (frequency, _), n_bytes in zip(classes, cumulative_bytes)
        if n_bytes <= max_bytes
    ]


def _gather_lists(indices: pa.Array, lists: pa.Array) -> pa.Array:
    """For each row of ``indices``, concatenate the entries of ``lists`` at those indices."""
    gathered = lists.take(indices.values)
    return as_lists(gathered.values, gathered.offsets.take(indices.offsets))
