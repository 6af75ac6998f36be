"""Small made-up corpora with odd rows for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, value double, c long"


def texts(n: int = 60, seed: int = 3, vocabulary: int = 60) -> list[str | None]:
    """Random prose with copies and near copies, and texts that are odd in other ways."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioustrnlk") for _ in range(rng.randint(1, 7))) for _ in range(vocabulary)]
    made: list[str | None] = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 200))).capitalize() for _ in range(n)]
    long = " ".join(rng.choice(words) for _ in range(20_000))
    near = [x.replace(" ", "  ", 1) + " end" for x in made[:5]]
    odd = [None, "", " ", "\n\n \t", "One", "two words", "a b c", "A B c", "É à ß 中文 😀 x\x00y", "▁ ▁▁a", "same same same same same same", "w" * 3000, "a\r\nb\r\na\r\n", "#*$ %&|<> #"]
    return made + made[:5] + near + odd + [long]


def documents(spark, rows: list[tuple] | None = None):
    """(doc_id, text, source) rows with further columns, whose names operators might use too."""
    if rows is None:
        rows = [(i, x, f"host{i % 4}" if i % 7 else None) for i, x in enumerate(texts())]
    return spark.createDataFrame([(i, x, None, source, None, "k", 0.5, 3) for i, x, source in rows], SCHEMA)
