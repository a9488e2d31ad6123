import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
import pytest

from bankloom.llm import plans
from bankloom.llm.classifiers import QUALITY, TOXICITY
from bankloom.llm.ftrl import TextClassifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def test_single_example_matches_published_ftrl_update(spark):
    trainer = replace(TOXICITY, l1=0.2, l2=0.5)
    text = "one two two three, one"
    _, coordinates, values = trainer.features.vectors(pa.array([text]))
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (trainer.beta + math.sqrt(n[i])) / trainer.alpha + trainer.l2
        return (
            0.0
            if abs(z[i]) <= trainer.l1
            else -(z[i] - math.copysign(trainer.l1, z[i])) / denominator
        )

    for _ in range(trainer.n_passes):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(coordinates, values))
                )
            )
            - 1
        )
        for i, x in zip(coordinates, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / trainer.alpha * compute_weight(i)
            n[i] += (error * x) ** 2

    model = trainer.fit(
        make_dataframe(spark, [(1, text)]),
        make_dataframe(spark, [(1, 1)], LABEL_SCHEMA),
        "label",
    )
    expected = {i: compute_weight(i) for i in coordinates if compute_weight(i)}
    assert dict(zip(model.coordinates, model.weights)) == pytest.approx(
        expected, rel=1e-3
    )


def reference_features(text, grams):
    """Extract features keyed by their words, without feature hashing."""
    words = re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", text.lower())
    counts = Counter(
        (1, "stutter") for first, second in pairwise(words) if first == second
    )
    for gram in grams:
        for start in range(len(words) - gram.positions[-1]):
            counts[
                gram.scale,
                gram.positions,
                *(words[start + offset] for offset in gram.positions),
            ] += 1
    return {"bias": 3.0} | {
        key: key[0] * math.sqrt(n * 100 / max(len(words), 100))
        for key, n in counts.items()
    }


def reference_ftrl(trainer, shards):
    """Return the weights from running online FTRL on each shard and merging shard states after every pass."""

    def clip(z):
        return max(-trainer.l1, min(trainer.l1, z))

    def compute_weight(z, n):
        return (clip(z) - z) * trainer.alpha / (trainer.beta + math.sqrt(n))

    state = {}
    for _ in range(trainer.n_passes):
        updates_by_feature = defaultdict(list)
        for shard in shards:
            shard_state = {}
            for features, label in shard:
                prev_state = {
                    key: shard_state.get(key) or state.get(key, (0, 0))
                    for key in features
                }
                error = (
                    1
                    / (
                        1
                        + math.exp(
                            -sum(
                                compute_weight(*prev_state[key]) * x
                                for key, x in features.items()
                            )
                        )
                    )
                    - label
                )
                for key, (z, n) in prev_state.items():
                    g = error * features[key]
                    shard_state[key] = (
                        z
                        + g
                        - (math.sqrt(n + g * g) - math.sqrt(n))
                        / trainer.alpha
                        * compute_weight(z, n),
                        n + g * g,
                    )
            for key, updated in shard_state.items():
                updates_by_feature[key].append(updated)
        for key, updated in updates_by_feature.items():
            z0, n0 = state.get(key, (0, 0))
            delta_n = sum(n - n0 for _, n in updated)
            mean_weight = (
                sum(compute_weight(z, n) * (n - n0) for z, n in updated) / delta_n
            )
            clipped_z = clip(clip(z0) + sum(clip(z) - clip(z0) for z, _ in updated))
            state[key] = (
                clipped_z
                - mean_weight
                * (trainer.beta + math.sqrt(n0 + delta_n))
                / trainer.alpha,
                n0 + delta_n,
            )
    return {key: compute_weight(*feature_state) for key, feature_state in state.items()}


@pytest.mark.parametrize("preset, n_shards", [(TOXICITY, 3), (QUALITY, 1)])
def test_training_matches_reference_ftrl_with_unhashed_features(
    spark, preset, n_shards
):
    rng = random.Random(0)
    trainer = replace(preset, shard_examples=120 // n_shards)
    vocabulary = ["You", "you", "turnip", "a", "good", "day,", "!?", "x-1"]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 4, 6, 9, 130])))
        for _ in range(120)
    ]
    labels = [int(text.count("turnip") > text.count("good")) for text in texts]
    docs_df = make_dataframe(spark, enumerate(texts))
    features = [reference_features(text, trainer.features.grams) for text in texts]
    shard_assignments = collect_sorted_tuples(
        docs_df.selectExpr(
            f"pmod(hash(doc_id), {n_shards})", "xxhash64(doc_id)", "doc_id"
        )
    )
    shards = [
        [
            (features[n], labels[n])
            for doc_shard, _, n in shard_assignments
            if doc_shard == shard
        ]
        for shard in range(n_shards)
    ]
    weights = reference_ftrl(trainer, shards)
    expected = [
        1 / (1 + math.exp(-sum(weights[key] * x for key, x in doc_features.items())))
        for doc_features in features
    ]
    scored_df = trainer.fit(
        docs_df, make_dataframe(spark, enumerate(labels), LABEL_SCHEMA), "label"
    ).score(docs_df)
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected, abs=1e-3)


def test_l1_selects_same_features_with_one_or_eight_shards(spark):
    # With such a low learning rate, each example adds about 0.5 to |z| in each of the two passes.
    trainer = replace(TOXICITY, alpha=1e-4, l1=7.2, n_passes=2)
    texts = [f"word{n}" for n in (1, 3, 5, 7, 15, 19, 30) for _ in range(n)]
    docs_df = make_dataframe(spark, enumerate(texts))
    labels_df = make_dataframe(spark, ((n, 1) for n in range(len(texts))), LABEL_SCHEMA)
    expected = set(
        trainer.features.vectors(pa.array(["word15", "word19", "word30"])).coordinate
    )
    for shard_examples in (80, 10):
        model = replace(trainer, shard_examples=shard_examples).fit(
            docs_df, labels_df, "label"
        )
        assert set(model.coordinates) == expected


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark, tmp_path):
    def make_text(doc_id):
        first, last = ("you", "turnip") if doc_id % 2 else ("turnip", "you")
        return f"{generate_text(doc_id, 20)} {first} w{doc_id} {last} {generate_text(-doc_id - 1, 20)}"

    docs_df = make_dataframe(
        spark, ((doc_id, make_text(doc_id)) for doc_id in range(1500))
    )
    labels_df = make_dataframe(
        spark, ((doc_id, doc_id % 2) for doc_id in range(1200)), LABEL_SCHEMA
    )
    trainer = replace(TOXICITY, shard_examples=400, max_examples=1100)
    model = trainer.fit(docs_df, labels_df, "label")
    assert len(model.weights) < 1000

    model.save(spark, str(tmp_path))
    scored_df = TextClassifier.load(spark, str(tmp_path)).score(
        docs_df.filter("doc_id >= 1200")
    )
    assert scored_df.filter("predicted = doc_id % 2").count() >= 290
    assert (
        trainer.fit(docs_df.repartition(5), labels_df, "label").weights == model.weights
    ).all()


def test_fit_and_score_handle_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 300_000)),
        (51, "again"),
        (51, "again"),
        (None, "again"),
    ]
    docs_df = add_conflicting_columns(make_dataframe(spark, rows), "score", "label")
    labels_df = make_dataframe(
        spark,
        [(0, 1), (2, None), (None, 1), (50, 0), (51, 0), (51, 1), (7, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    scored_rows = collect_dicts(
        QUALITY.fit(docs_df, add_conflicting_columns(labels_df, "text"), "label").score(
            docs_df, threshold=0.3
        )
    )
    assert len(scored_rows) == len(rows) and preserves_conflicting_columns(
        scored_rows, "label"
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    assert (
        scored_rows[0]["score"] == scored_rows[1]["score"]
        and len({row["score"] for row in scored_rows[-3:]}) == 1
    )


def test_empty_training_set_gives_score_of_one_half(spark):
    model = QUALITY.fit(
        make_dataframe(spark, []), make_dataframe(spark, [], LABEL_SCHEMA), "label"
    )
    assert collect_sorted_tuples(
        model.score(make_dataframe(spark, [(1, "any text")])), "score", "predicted"
    ) == [(0.5, 1)]
    assert model.score(make_dataframe(spark, [])).collect() == []


@pytest.mark.parametrize(
    "plan, label", [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")]
)
def test_plans_meet_per_class_recall_on_held_out_documents(
    spark, data_dirs, plan, label
):
    scored_by_id = {
        row["doc_id"]: row for row in collect_dicts(plan(spark, data_dirs["sf0.1"]))
    }
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    held_out = [
        row
        for row in read_raw_rows(data_dirs["sf0.1"], "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    for class_value, min_recall in ((0, 0.97), (1, 0.85)):
        is_correct = [
            scored_by_id[row["doc_id"]]["predicted"] == class_value
            for row in held_out
            if row[label] == class_value
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(100) if crc32(str(doc_id).encode()) % 5 == 0
    ]
    make_dataframe(
        spark, ((doc_id, "some text") for doc_id in held_out_ids)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(
        spark, ((doc_id, 1) for doc_id in held_out_ids), LABEL_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert not len(
        plans.train_classifier(spark, str(tmp_path), QUALITY, "label").weights
    )
