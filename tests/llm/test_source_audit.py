"""The transducer against a sorted list, and the audit against counting with dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm import source_audit
from skyledger.llm.source_audit import Transducer


def test_transducer_gives_lexicographic_ordinals():
    rng = random.Random(2)
    words = sorted({bytes(rng.choice(b"abc\xc3\xff") for _ in range(rng.randint(0, 7))) for _ in range(500)})
    made = Transducer.build(iter(words))
    assert made.size == len(words)
    others = [w + b"x" for w in words[:50]] + [b"zz", b"a" * 50]
    assert made.ordinals([*reversed(words), *others]).tolist() == [*reversed(range(len(words))), *[-1] * len(others)]
    assert not len(made.ordinals([])) and Transducer.build(iter([])).ordinals([b"", b"a"]).tolist() == [-1, -1]


def test_transducer_is_minimal():
    made = Transducer.build(iter(sorted(a + b for a in (b"un", b"re", b"") for b in (b"tied", b"tying", b"read", b"reading"))))
    rights = defaultdict(set)  # the language of each state, found by walking all transitions

    def language(state: int) -> frozenset:
        out = {b""} if made.final[state] else set()
        for key, target in zip(made.keys.tolist(), made.targets.tolist()):
            if key >> 8 == state:
                out |= {bytes([key & 255]) + rest for rest in language(target)}
        rights[frozenset(out)].add(state)
        return frozenset(out)

    language(made.start)
    assert all(len(states) == 1 for states in rights.values())


def brute(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The audit of (text, lang, source) rows."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        groups.add((lang, source))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)
        sources = sorted(s for a, s in groups if a == lang)

        def shares(count: Counter) -> list[int]:
            total = sum(count[t] for t in kept)
            return [1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum((p - q) ** 2 // (p + q) for p, q in zip(own[s], own[o])), o.encode()) for o in sources if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(pairs, 1)}
            more = sorted((-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(kept, own[s], whole) if counts[lang, s][t] and p > q)
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(more[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Random words from overlapping ranges for each source, made up for the test.
    rng = random.Random(4)
    words = ["Zebra", "été", "ab", "abc", "漢字", "it's", "under_score", "a1b", "ÄÖ", *(f"w{c}{d}" for c in "abcdef" for d in "xyz")]
    out = []
    for k in range(240):
        lang, source = rng.choice(["en", "de", None]), rng.randrange(5)
        own = words[source * 3:source * 3 + 15]
        out.append((" ".join(rng.choice(own) for _ in range(rng.randint(1, 25))), lang, f"s{source}" if source else None))
    return [*out, ("", "en", "silent"), (None, "fr", "only"), (out[0][0], "en", "s1"), (out[0][0], "en", "s1")]


@pytest.mark.parametrize("bounds", [{}, {"RANGE_TERMS": 10, "SHARED_TERMS": 25, "SOURCE_BLOCK": 2, "KEPT_TERMS": 5}])
def test_audit_equals_brute_force(spark, rows, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(source_audit, name, value)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = source_audit.audit(docs, least_docs=6, top=4)
    assert {tuple(r) for r in found.collect()} == brute(rows, 6, 4)


def test_odd_and_empty_tables(spark, tmp_path, odd_docs, no_docs):
    assert source_audit.audit(no_docs).count() == 0
    assert {tuple(r) for r in source_audit.audit(odd_docs, least_docs=1).collect()} == brute(
        [(r.text, r.lang, r.source) for r in odd_docs.collect()], 1, 10)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert source_audit.source_divergence(spark, str(tmp_path)).dtypes == [
        ("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
