"""Small tables for the text operators, and plain Python versions of their word rules."""

from __future__ import annotations

import random
import re

A_TO_Z = {c: c + 32 for c in range(65, 91)}
SYLLABLES = "an be con der el fi gra hu in ka lo mer nos or pre qua re sta ti un".split()

#: Text columns as documents have them, then columns named like the operators' own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row string, `at` int, key string, "
          "found int, site string, lines string, sequence_id string, `offset` string, filled string, terms int")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))


def prose(seed: int, n: int) -> str:
    """Made-up words, in lines of about twelve."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return "\n".join(" ".join(made[i:i + 12]).capitalize() + "." for i in range(0, n, 12))


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    long_text = " ".join([prose(1, 40_000), "x" * 5_000, "é" * 3_000])
    texts = [(1, prose(2, 80)), (1, prose(2, 80)), (2, prose(2, 80)), (3, None), (4, ""), (5, " \n\t "), (None, prose(3, 30)),
             (None, None), (6, long_text), (7, "¡Ünïcode! 你好 \U0001F600 \x00 end"), (8, "one"), (1, prose(4, 50))]
    rows = [(i, t, "en" if i != 2 else None, "web" if i != 7 else None, len(t or ""), "r", 1, None, 2, "s", "l", "q", "o", "f", 3)
            for i, t in texts]
    return spark.createDataFrame([*rows, (None,) * 15], SCHEMA)
