"""Logistic regression for text, trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013).

Each shard of examples runs FTRL from the same initial state, and Spark merges the shard states after
every pass (based on McDonald et al., "Distributed Training Strategies", 2010). State is serialized
as one packed array per coordinate range, and coordinates are never pruned.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm.frames import column, sliced_udf, iter_slices, as_utf8_text
from bankloom.llm.text_features import NGramSpec, NGramHasher
from bankloom.llm.words import to_byte_buffer
from bankloom.scratch import materialize
from bankloom.session import distribute_package
from bankloom.sources.filesystem import Folder

MODEL_FILE = "model.json"

# An active coordinate: offset within its range, adjusted gradient sum (z in the paper) and sum of squared gradients.
_COORDINATE_DTYPE = np.dtype(
    [("place", np.uint16), ("evidence", np.float32), ("squares", np.float32)]
)
_RANGE_SIZE = 1 << 16
_PACKED_SCHEMA = "first long, coordinates binary"

# Maps the start of each range to its packed coordinates. Bounded by the size of the hash space.
State = dict[int, bytes]


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model stored as its non-zero weights, bounded by the size of the hash space."""

    features: NGramHasher
    coordinates: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, *, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Scoring is a sparse dot product that depends only on the text. Null and empty texts are scored
        using only the bias feature. No shuffle is required.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        probability_udf = sliced_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._probabilities(texts),
            "double",
        )
        scored = docs.withColumn("score", probability_udf(as_utf8_text(text_col)))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        has_weight = np.zeros(self.features.n_coordinates, bool)
        has_weight[self.coordinates] = True
        row, coordinate, value = self.features.vectors(texts, has_weight)
        products = value * self.weights[np.searchsorted(self.coordinates, coordinate)]
        return pa.array(_sigmoid(np.bincount(row, products, len(texts))))

    def save(self, spark: SparkSession, folder: str) -> None:
        model = {
            "grams": self.features.grams,
            "coordinates": self.coordinates,
            "weights": self.weights,
        }
        Folder(spark, folder).publish(
            MODEL_FILE, json.dumps(model, default=np.ndarray.tolist).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextClassifier:
        model = json.loads(Folder(spark, folder).read_text(MODEL_FILE))
        ngram_specs = tuple(
            NGramSpec(tuple(positions), bits, scale)
            for positions, bits, scale in model["grams"]
        )
        return cls(
            NGramHasher(ngram_specs),
            np.array(model["coordinates"], np.int32),
            np.array(model["weights"], np.float32),
        )


@dataclass(frozen=True)
class FtrlTrainer:
    """Trains a ``TextClassifier`` with FTRL-Proximal.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight stays zero
    until the magnitude of its adjusted gradient sum across all shards exceeds ``l1``. At most ``max_examples``
    labelled documents are sampled by id hash and split into shards of about ``shard_examples``.
    """

    features: NGramHasher
    alpha: float
    l1: float
    beta: float = 1.0
    l2: float = 0.0
    n_passes: int = 4
    max_examples: int = 50_000
    shard_examples: int = 12_500

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TextClassifier:
        """Fit a classifier to ``docs`` and 0/1 ``labels``, joined on ``id_col``. Training is deterministic.

        Null ids, null labels and labels with no matching document are ignored. Conflicting labels are averaged,
        and repeated ids are deduplicated by keeping the first text in sort order. If there are no training
        examples, every score is 0.5.
        """
        texts = docs.select(
            column(id_col).alias("id"), as_utf8_text(text_col).alias("text")
        )
        valid_labels = labels.select(
            column(id_col).alias("id"), column(label_col).cast("double").alias("label")
        ).dropna()
        matched_labels = (
            valid_labels.groupBy("id")
            .agg(F.avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id")
        )
        sample = materialize(
            matched_labels.orderBy(F.xxhash64("id"), "id").limit(self.max_examples)
        )
        n_shards = max(math.ceil(sample.count() / self.shard_examples), 1)
        examples = (
            texts.join(F.broadcast(sample), "id")
            .withColumn("shard", F.pmod(F.hash("id"), n_shards))
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "id", "label")
            .agg(F.min("text").alias("text"))
            .sortWithinPartitions(F.xxhash64("id"), "id")
            .select("text", "label")
            .persist()
        )
        state: State = {}
        try:
            for _ in range(self.n_passes):
                state |= self._after_pass(state, examples)
        finally:
            examples.unpersist()
        z, grad_sq_sum = _unpack_state(state, self.features.n_coordinates)
        active = np.flatnonzero(np.abs(z) > self.l1).astype(np.int32)
        return TextClassifier(
            self.features,
            active,
            self._weights(z[active], np.sqrt(grad_sq_sum[active])),
        )

    def _held_back(self, z: np.ndarray) -> np.ndarray:
        return np.clip(z, -self.l1, self.l1)

    def _inertia(self, grad_norm: np.ndarray) -> np.ndarray:
        return (self.beta + grad_norm) / self.alpha + self.l2

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (self._held_back(z) - z) / self._inertia(grad_norm)

    def _after_pass(self, state: State, examples: DataFrame) -> State:
        """Run one training pass over all shards and return the updated coordinate ranges."""
        distribute_package(examples.sparkSession)
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for range_start, packed in self._followed(broadcast_state.value, batches):
                yield pa.record_batch({"first": [range_start], "coordinates": [packed]})

        def merge_shards(shards: pa.Table) -> pa.Table:
            range_start = shards["first"][0].as_py()
            updates = to_byte_buffer(shards["coordinates"].combine_chunks())[0]
            merged = self._merged(
                broadcast_state.value.get(range_start, b""),
                updates.view(_COORDINATE_DTYPE),
            )
            return pa.table({"first": [range_start], "coordinates": [merged]})

        ranges = (
            examples.mapInArrow(train_shard, _PACKED_SCHEMA)
            .groupBy("first")
            .applyInArrow(merge_shards, _PACKED_SCHEMA)
            .collect()
        )
        broadcast_state.destroy()
        return dict(ranges)

    def _followed(
        self, initial_state: State, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, bytes]]:
        """Apply one FTRL update per example in a shard and yield the updated coordinates, packed by range."""
        z, grad_sq_sum = _unpack_state(initial_state, self.features.n_coordinates)
        is_updated = np.zeros(len(z), bool)
        for coordinates, values, label in self._examples(batches):
            active_z = z[coordinates]
            active_sq_sum = grad_sq_sum[coordinates]
            prev_grad_norm = np.sqrt(active_sq_sum)
            weights = self._weights(active_z, prev_grad_norm)
            gradient = np.float32(_sigmoid(weights @ values) - label) * values
            grad_sq_sum[coordinates] = active_sq_sum = (
                active_sq_sum + gradient * gradient
            )
            sigma = (np.sqrt(active_sq_sum) - prev_grad_norm) / self.alpha
            z[coordinates] = active_z + gradient - sigma * weights
            is_updated[coordinates] = True
        for start in range(0, len(z), _RANGE_SIZE):
            yield start, _pack_coordinates(
                *(
                    values[start : start + _RANGE_SIZE]
                    for values in (is_updated, z, grad_sq_sum)
                )
            )

    def _merged(self, initial_range: bytes, updates: np.ndarray) -> bytes:
        """Merge the shards' updates to one coordinate range after a pass.

        Squared gradients are summed, as is the part of z within the L1 threshold, so reaching ``l1`` takes the same
        examples regardless of sharding. However, a coordinate that only reaches it during the merge starts learning
        in the next pass. The part of z beyond the threshold determines the weight. Shards fit weights independently,
        so these are averaged, weighted by each shard's added squared gradients. A coordinate updated by only one
        shard keeps that shard's values.
        """
        z, grad_sq_sum = _unpack_state({0: initial_range}, _RANGE_SIZE)
        offsets = updates["place"]
        clipped_z = self._held_back(z)

        def sum_by_offset(values: np.ndarray) -> np.ndarray:
            return np.bincount(offsets, values, _RANGE_SIZE)

        sq_delta = np.maximum(
            updates["squares"] - grad_sq_sum[offsets],
            np.finfo(np.float32).tiny,
            dtype=np.float64,
        )
        weights = self._weights(updates["evidence"], np.sqrt(updates["squares"]))
        mean_weight = sum_by_offset(
            weights * sq_delta / sum_by_offset(sq_delta)[offsets]
        )
        grad_sq_sum = grad_sq_sum + sum_by_offset(sq_delta)
        clipped_z = self._held_back(
            clipped_z
            + sum_by_offset(self._held_back(updates["evidence"]) - clipped_z[offsets])
        )
        z[offsets] = (clipped_z - mean_weight * self._inertia(np.sqrt(grad_sq_sum)))[
            offsets
        ]
        return _pack_coordinates(grad_sq_sum > 0, z, grad_sq_sum)

    def _examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for texts in iter_slices(batch["text"]):
                row, coordinate, value = self.features.vectors(texts)
                split_indices = np.searchsorted(row, np.arange(1, len(texts)))
                yield from zip(
                    np.split(coordinate, split_indices),
                    np.split(value, split_indices),
                    labels,
                )


def _pack_coordinates(
    mask: np.ndarray, z: np.ndarray, grad_sq_sum: np.ndarray
) -> bytes:
    offsets = np.flatnonzero(mask)
    return np.rec.fromarrays(
        [offsets, z[offsets], grad_sq_sum[offsets]], dtype=_COORDINATE_DTYPE
    ).tobytes()


def _unpack_state(state: State, n_coordinates: int) -> np.ndarray:
    dense = np.zeros((2, n_coordinates), np.float32)
    for range_start, packed in state.items():
        records = np.frombuffer(packed, _COORDINATE_DTYPE)
        dense[:, range_start + records["place"].astype(np.int64)] = (
            records["evidence"],
            records["squares"],
        )
    return dense


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))
