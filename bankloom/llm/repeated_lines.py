"""Remove lines repeated across many documents, using an index that supports incremental inserts and deletes."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm.cuckoo import CuckooFilter
from bankloom.llm.frames import (
    as_lists,
    attach,
    column,
    sliced_udf,
    as_utf8_text,
    make_unique_column_name,
)
from bankloom.llm.words import find_run_starts
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize
from bankloom.session import distribute_package
from bankloom.sources.filesystem import Folder

# Each line is keyed by a 128-bit hash. The high half selects the shard; the low half goes into that shard's filter.
KEY_COLUMNS = ["high", "low"]
LINE_KEYS_SCHEMA = "array<struct<position int, high long, low long>>"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

MIN_SHARDS = 16
KEYS_PER_SHARD = 500_000
MAX_SHIPPED_FILTER_BYTES = 64 << 20

TABLES = ("references", "counts", "filters")
SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class RepeatedLineRule:
    """Thresholds for treating a line as repeated.

    The normalized line must have at least ``min_length`` code points and occur in at least ``min_documents``
    documents. Lines are split on line feeds and normalized by trimming ASCII whitespace and lowercasing A-Z.
    """

    min_length: int = 40
    min_documents: int = 5

    def keys(
        self, texts: pa.Array, prefilter: _ShardedPrefilter | None = None
    ) -> pa.Array:
        """Return, per text, the position and key of each line that meets ``min_length`` and passes any ``prefilter``."""
        lines = pc.split_pattern(texts, "\n")
        offsets = lines.offsets.to_numpy()
        normalized = pc.ascii_lower(pc.ascii_trim(lines.values, ASCII_WHITESPACE))
        indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= self.min_length
        )
        hashes = (
            blake2b(line, digest_size=16).digest()
            for line in normalized.take(indices).cast(pa.binary()).to_pylist()
        )
        high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        if prefilter:
            mask = prefilter.passes(high, low)
            indices, high, low = indices[mask], high[mask], low[mask]
        position = (
            indices - offsets[np.searchsorted(offsets, indices, "right") - 1]
        ).astype(np.int32)
        line_keys = pa.StructArray.from_arrays(
            [position, high, low], ["position", *KEY_COLUMNS]
        )
        return as_lists(line_keys, np.searchsorted(indices, offsets))


@dataclass(frozen=True)
class _ShardedPrefilter:
    """Per-shard cuckoo filters broadcast to executors. A shard omitted from the broadcast is None and accepts all keys."""

    n_shards: int
    filters: dict[int, CuckooFilter | None]

    def passes(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        shards = high % self.n_shards
        order = np.argsort(shards)
        starts = find_run_starts(shards[order])
        mask = np.zeros(len(low), bool)
        for shard, indices in zip(
            shards[order[starts]].tolist(), np.split(order, starts[1:])
        ):
            if shard in self.filters:
                mask[indices] = self.filters[shard] is None or self.filters[
                    shard
                ].contains(low[indices])
        return mask


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Updates return a new index and leave the old one usable.

    ``references`` has one row per key and document id. ``counts`` has each key's exact document count
    and largest document id. ``filters`` has one cuckoo filter per shard of the currently repeated keys:
    a key is inserted when its count reaches the rule's threshold and removed when deletes take it below.
    The index never modifies the source texts, so after a delete ``deduplicate`` retains the lines that
    are no longer repeated.

    Rows with the same id count as one document, as do all rows with a null id, which sorts below any other.
    """

    rule: RepeatedLineRule
    n_shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        rule: RepeatedLineRule = RepeatedLineRule(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> LineIndex:
        references = materialize(_extract_references(docs, rule, id_col, text_col))
        counts = materialize(_count_references(references))
        repeated_keys = _filter_repeated(counts, rule)
        n_shards = _choose_shard_count(repeated_keys)
        return cls(
            rule,
            n_shards,
            references,
            counts,
            materialize(_build_filters(repeated_keys, n_shards)),
        )

    def insert(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> LineIndex:
        """Return a new index with ``docs`` added. Inserts are idempotent; to update a document, delete it first."""
        incoming = _extract_references(docs, self.rule, id_col, text_col)
        existing = self.references.withColumnRenamed(
            "id", "known_id"
        ).withColumnsRenamed({"high": "h", "low": "l"})
        added = materialize(
            incoming.join(
                existing,
                F.expr("high = h AND low = l AND id <=> known_id"),
                "left_anti",
            )
        )
        return self._with_references(self.references.unionByName(added), added)

    def delete(self, docs: DataFrame, *, id_col: str = "doc_id") -> LineIndex:
        """Return a new index without ``docs``. Only the id column is required, and unknown ids are ignored."""
        ids = materialize(docs.select(column(id_col).alias("gone")).distinct())
        removed, remaining = (
            self.references.join(ids, F.expr("id <=> gone"), how)
            for how in ("semi", "anti")
        )
        return self._with_references(materialize(remaining), removed)

    def _with_references(
        self, references: DataFrame, changed_refs: DataFrame
    ) -> LineIndex:
        """Recount the keys in ``changed_refs`` and update the filters for those that crossed the rule's threshold."""
        affected_keys = materialize(changed_refs.select(*KEY_COLUMNS).distinct())
        maybe_affected = KeyFilter.of(affected_keys, "low").passes(F.col("low"))
        new_counts = materialize(
            _count_references(
                lookup(
                    references.filter(maybe_affected),
                    affected_keys,
                    KEY_COLUMNS,
                    "left_semi",
                )
            )
        )
        candidates = self.counts.filter(maybe_affected)
        unaffected = self.counts.filter(~maybe_affected).unionByName(
            candidates.join(affected_keys, KEY_COLUMNS, "left_anti")
        )
        counts = materialize(unaffected.unionByName(new_counts))

        repeated_keys = _filter_repeated(counts, self.rule)
        n_shards = max(self.n_shards, _choose_shard_count(repeated_keys))
        if n_shards > self.n_shards:
            filters = _build_filters(repeated_keys, n_shards)
        else:
            retractions = _filter_repeated(
                candidates.join(affected_keys, KEY_COLUMNS, "left_semi"), self.rule
            ).selectExpr(*KEY_COLUMNS, "-1 AS change")
            changes = (
                _filter_repeated(new_counts, self.rule)
                .selectExpr(*KEY_COLUMNS, "1 AS change")
                .union(retractions)
            )
            changes = (
                changes.groupBy(*KEY_COLUMNS)
                .agg(F.sum("change").alias("change"))
                .filter("change != 0")
            )
            filters = _update_filters(
                self.filters, _assign_shards(changes, n_shards), repeated_keys, n_shards
            )
        return replace(
            self,
            n_shards=n_shards,
            references=references,
            counts=counts,
            filters=materialize(filters),
        )

    def deduplicate(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop repeated lines, keeping each only in the document with the largest id that contains it.

        Adds ``n_lines`` and ``n_dropped``. A null or empty text counts as one empty line, and a text with
        every line dropped becomes empty. Lines are prefiltered map-side, candidates are verified against
        the exact counts, and only documents with lines to drop are shuffled.
        """
        spark = docs.sparkSession
        text = as_utf8_text(text_col)
        rule = self.rule
        prefilter = spark.sparkContext.broadcast(self._screen())
        candidates_udf = sliced_udf(
            spark, lambda texts: rule.keys(texts, prefilter.value), LINE_KEYS_SCHEMA
        )
        join_key = F.struct(
            column(id_col).alias("id"), F.xxhash64(text).alias("content")
        )
        removals = materialize(
            docs.select(join_key.alias("key"), candidates_udf(text).alias("suspects"))
            .select("key", F.inline("suspects"))
            .join(_filter_repeated(self.counts, rule), KEY_COLUMNS)
            .filter("NOT key.id <=> keeper")
            .groupBy("key")
            .agg(F.collect_set("position").alias("positions"))
        )
        removal_col = make_unique_column_name(docs, "loss")
        lines_col = make_unique_column_name(docs, "lines")
        dropped_positions = F.col(removal_col).positions
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
        )
        deduplicated_text = F.array_join(
            F.transform(
                retained_positions, lambda position: F.get(lines_col, position)
            ),
            "\n",
        )
        output_columns = {
            text_col: F.when(dropped_positions.isNull(), text).otherwise(
                deduplicated_text
            ),
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
                "long"
            ),
        }
        joined = attach(
            docs,
            removal_col,
            removals,
            join_key,
            KeyFilter.of(removals, "key").passes(join_key),
        )
        return (
            joined.withColumn(lines_col, F.split(text, "\n"))
            .withColumns(output_columns)
            .drop(removal_col, lines_col)
        )

    def _screen(self) -> _ShardedPrefilter:
        filter_sizes = dict(self.filters.select("shard", F.length("slots")).collect())
        max_broadcast_shards = MAX_SHIPPED_FILTER_BYTES // max(
            filter_sizes.values(), default=1
        )
        broadcast_rows = self.filters.filter(
            F.col("shard") < max_broadcast_shards
        ).collect()
        filters = dict.fromkeys(filter_sizes) | {
            shard: CuckooFilter.from_bytes(slots) for shard, slots in broadcast_rows
        }
        return _ShardedPrefilter(self.n_shards, filters)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partially written index cannot be loaded."""
        for table in TABLES:
            getattr(self, table).write.parquet(f"{folder}/{table}")
        settings = json.dumps({"rule": asdict(self.rule), "n_shards": self.n_shards})
        Folder(self.counts.sparkSession, folder).publish(
            SETTINGS_FILE, settings.encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = json.loads(Folder(spark, folder).read_text(SETTINGS_FILE))
        tables = (spark.read.parquet(f"{folder}/{table}") for table in TABLES)
        return cls(RepeatedLineRule(**settings["rule"]), settings["n_shards"], *tables)


def _extract_references(
    docs: DataFrame, rule: RepeatedLineRule, id_col: str, text_col: str
) -> DataFrame:
    keys_udf = sliced_udf(docs.sparkSession, rule.keys, LINE_KEYS_SCHEMA)
    return (
        docs.select(
            column(id_col).alias("id"), F.inline(keys_udf(as_utf8_text(text_col)))
        )
        .select(*KEY_COLUMNS, "id")
        .distinct()
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_documents"), F.max("id").alias("keeper")
    )


def _filter_repeated(counts: DataFrame, rule: RepeatedLineRule) -> DataFrame:
    return counts.filter(F.col("n_documents") >= rule.min_documents)


def _choose_shard_count(repeated_keys: DataFrame) -> int:
    return max(MIN_SHARDS, 1 << (repeated_keys.count() // KEYS_PER_SHARD).bit_length())


def _assign_shards(keys: DataFrame, n_shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("high", n_shards))


def _build_filters(repeated_keys: DataFrame, n_shards: int) -> DataFrame:
    def build_filter(keys: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": keys["shard"][:1],
                "slots": [CuckooFilter.of(np.sort(keys["low"])).to_bytes()],
            }
        )

    return (
        _assign_shards(repeated_keys.select(*KEY_COLUMNS), n_shards)
        .groupBy("shard")
        .applyInArrow(build_filter, "shard long, slots binary")
    )


def _update_filters(
    filters: DataFrame, changes: DataFrame, repeated_keys: DataFrame, n_shards: int
) -> DataFrame:
    """Apply inserts and deletes to the existing filters. New or overflowing shards are rebuilt from the exact counts."""

    def update_filter(
        shard: tuple[pa.Scalar, ...], stored_filter: pa.Table, shard_changes: pa.Table
    ) -> pa.Table:
        slots = None
        if len(stored_filter):
            cuckoo = CuckooFilter.from_bytes(stored_filter["slots"][0].as_py())
            low = shard_changes["low"].to_numpy()
            change = shard_changes["change"].to_numpy()
            cuckoo.delete(low[change < 0])
            slots = cuckoo.to_bytes() if cuckoo.insert(low[change > 0]) else None
        return pa.table(
            {"shard": pa.array(shard), "slots": pa.array([slots], pa.binary())}
        )

    distribute_package(filters.sparkSession)
    by_shard = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    updated = materialize(
        by_shard.applyInArrow(update_filter, "shard long, slots binary")
    )
    to_rebuild = _assign_shards(repeated_keys, n_shards).join(
        updated.filter("slots IS NULL"), "shard", "left_semi"
    )
    return updated.filter("slots IS NOT NULL").union(
        _build_filters(to_rebuild, n_shards)
    )
