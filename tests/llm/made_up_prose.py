"""Prose invented for the tests of the text operators."""

from __future__ import annotations

import random

WORDS = {"en": "the river runs past old mills and then under seven bridges before it reaches our quiet harbour town".split(),
         "de": "der alte Fluss fließt durch viele kleine Städte und danach unter sieben Brücken zum ruhigen Hafen".split()}


def prose(seed: int, n: int = 80, lang: str = "en") -> str:
    """Made-up sentences that differ by seed."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(n)]
    return " ".join(w + ("." if k % 11 == 10 else "") for k, w in enumerate(words))
