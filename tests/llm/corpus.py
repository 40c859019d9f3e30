"""Small text tables for the tests of the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"
WORDS = "the of river Stone lamp, walks under bright Ölberg ñandú house 42 quiet/green seven and".split(" ")


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words with irregular white space."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(30)) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))


def documents(spark, texts):
    """A documents table; ids count up from 10, and an extra column has a clashing name."""
    rows = [(10 + k, t, "en", f"src{k % 3}", len(t or ""), "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("note", "shard")


def odd_texts() -> list[str | None]:
    """Missing, blank, one-word, repeated and very long texts."""
    return [None, "", " \n ", "word", "word", prose(1, 60), prose(1, 60), prose(2, 30_000)]
