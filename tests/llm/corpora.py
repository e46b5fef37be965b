"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el is or um ñe çé".split()

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "key doc words hashes first position before after fingerprint start end digest variant size "
    "origin draw target epochs threshold budget weight copies label score statistics findings "
    "masked owner repository host group groups repeats partition row column rank sections item_id "
    "needed keeper _left_hash dotted.name term occurrences share place part item value lines tags "
    "suspects n_words kept failed_rules run n length hash form root"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng, words = Random(str(seed)), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        punctuation = (
            "." if i == num_words - 1 else rng.choices(["", ",", "."], [10, 1, 1])[0]
        )
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(lit(f"own {name}").alias(name) for name in extra_columns))


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_clashing_columns(
        frame(spark, "doc_id LONG, text STRING, source STRING", *padded_rows)
    )
