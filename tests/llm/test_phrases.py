"""Phrase mining against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm import phrases


def brute(rows: list[tuple], least: int, longest: int, top: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases of (text, lang) rows."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * f[p] >= 100 * f[p[i:i + k]]}
        found = []
        for p in candidates:
            if p not in inside:
                cuts = [(1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Words drawn at random with some fixed phrases between them, made up for the test.
    rng = random.Random(7)
    fixed = ["New York City", "à la carte", "one two three four five six", "a a a a", "x, y", "tab\tand\x0bbreak"]
    texts = [" ".join(rng.choice([*"abcdefg", *fixed]) + rng.choice(["", "", "", ".", "\n"]) for _ in range(rng.randint(0, 60)))
             for _ in range(300)]
    return [(t, rng.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), (texts[0], "en"), (texts[0], "en")]


@pytest.mark.parametrize("shared", [phrases.SHARED_PHRASES, 0])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, shared):
    monkeypatch.setattr(phrases, "SHARED_PHRASES", shared)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = phrases.collocations(docs, least=20, longest=5, top=40)
    expected = brute(rows, 20, 5, 40)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 40


def test_odd_and_empty_tables(spark, tmp_path, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert {tuple(r) for r in phrases.collocations(odd_docs, least=5).collect()} == brute(
        [(r.text, r.lang) for r in odd_docs.collect()], 5, 5, 2000)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert phrases.document_collocations(spark, str(tmp_path)).dtypes == [
        ("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"),
        ("n", "bigint"), ("score", "bigint")]
