"""Preset configurations for training document toxicity and quality classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.llm.frames import column
from bankloom.llm.ftrl import FtrlTrainer
from bankloom.llm.text_features import NGramSpec, NGramHasher

N_FOLDS = 5

# Toxicity depends on a few unigrams, bigrams and skip-grams. Strong L1 regularization keeps only those features.
TOXICITY = FtrlTrainer(
    NGramHasher(
        (
            NGramSpec((0,), 22),
            NGramSpec((0, 1), 19, 0.25),
            NGramSpec((0, 2), 19, 0.25),
            NGramSpec((0, 3), 19, 0.25),
        )
    ),
    alpha=2.0,
    l1=3.5,
)
TOXICITY_THRESHOLD = 0.5

# Quality depends on many weak signals, so lighter L1 keeps more weights. The low threshold keeps borderline documents.
QUALITY = FtrlTrainer(
    NGramHasher((NGramSpec((0,), 22), NGramSpec((0, 1), 20, 0.5))),
    alpha=1.5,
    l1=1.0,
    n_passes=3,
)
QUALITY_THRESHOLD = 0.3


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 20% evaluation holdout. Null ids are never held out."""
    return F.coalesce(
        F.crc32(column(id_col).cast("string")) % N_FOLDS == 0, F.lit(False)
    )
