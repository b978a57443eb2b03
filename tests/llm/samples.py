"""Random prose made up for the tests, and the word rule that the operators share."""

from __future__ import annotations

import random
import re

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve ko li an er".split()


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark, texts, start: int = 0):
    """Rows of ``documents`` with the given texts; a text may come with its own doc_id."""
    rows = [t if isinstance(t, tuple) else (start + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENT)
