"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces  ",
    "tab\tand\r\nreturn\x0b\x0c",
    "it's they're we'LL 'sup ''s",
    "naïve Straße 東京 🙂🙂 \U0002f800\u0378\u0378x",
    "wide\u00a0 space\u2003\u2003 x \u3000y \u0085 \x1c\x1f z",
    "letters of a later Unicode a\u0558b \U000323b0 1\U00011de0",
    "12345 3.14 ½ 0x1F",
    "<|endoftext|> nul\x00byte",
    "a" * 5000,
    "ab " * 3000 + " " * 300,
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, positions, tag):
    """Replace the words at ``positions`` in ``text`` with unique words prefixed by ``tag``."""
    return " ".join(
        f"{tag}x{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df, *names):
    """Add the given columns to ``df``, plus others whose names an operator might collide with or fail to escape."""
    default_names = ("key", "id", "count", "group", "_key", "a.b", "x y")
    return df.withColumns({name: F.lit("mine") for name in (*default_names, *names)})


def preserves_conflicting_columns(rows, *names):
    return all(
        row[name] == "mine"
        for row in rows
        for name in ("key", "id", "count", "group", "a.b", *names)
    )


def random_texts(alphabet, n_texts):
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(n_texts)]
