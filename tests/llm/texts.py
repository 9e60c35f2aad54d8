"""Synthetic text data and helpers for testing the corpus operators."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ka lo mi ra ten su vor el an di po che ü é".split()

# Synthetic edge cases that text splitters and encoders often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded  \n\n twice \n",
    "no break  em 　wide \x85next \x1cfile",
    "é ́ ΟΔΟΣ İstanbul 漢字 😀 \x00 nul",
    "it's  we'll \n'd <|endoftext|>  <|endoftext|>x 12 345",
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) pairs."""
    return frame(spark, "doc_id long, text string", *rows).repartition(num_partitions)
