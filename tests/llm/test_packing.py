"""Packing against the tokenizer itself, and by the rules that packed sequences obey."""

from __future__ import annotations

import random
import struct
from collections import defaultdict

import pytest
from made_up_prose import prose

from skyledger.llm import packing


def test_encoder_equals_the_tokenizer():
    # Random strings of blanks, letters and signs, made up for the test.
    encoder, rng = packing.ChunkEncoder(packing.tokenizer_path()), random.Random(1)
    signs = [*"ab cd  '\n\t 12.,$é ß　​\x1c\x85\xa0²ªÀ漢", "'s", "'ve", " \n ", "😀", "́", " don't", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 12)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


@pytest.mark.parametrize("n", [1, 2, 3, 1023, 1024, 1025, 5000])
def test_binary_lengths_are_the_fewest(n):
    lengths = packing.binary_lengths(n)
    assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
    assert len(lengths) == n // 1024 + bin(n % 1024).count("1") and all(x & x - 1 == 0 for x in lengths)


def test_pieces_rebuild_every_document(spark, odd_docs, no_docs):
    path = packing.tokenizer_path()
    rows = packing.pack(odd_docs.repartition(3), path).collect()
    encoder = packing.ChunkEncoder(path)
    docs = defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        assert r.length == len(r.ids) // 4 <= 1024 and r.offset == 0
    expected = defaultdict(bytes)
    for r in odd_docs.collect():
        expected[r.doc_id] += encoder.encode(r.text) + b"\0\0\0\0"
    assert docs.keys() == expected.keys() and len(docs[0]) == len(docs[1]) == 1
    for doc_id, pieces in docs.items():
        copies = 2 if doc_id == 4 else 1  # this row comes twice
        whole = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start)[::copies])
        assert whole == expected[doc_id][:len(expected[doc_id]) // copies]
        assert all(p.doc_tokens == len(whole) // 4 for p in pieces)
    numbers = sorted((r.sequence_id, r.length) for r in rows)
    assert [n for n, _ in numbers] == list(range(len(rows)))  # one sequence for each piece
    assert [n for _, n in numbers] == sorted(n for _, n in numbers)  # buckets lie one after the other
    assert packing.pack(no_docs, path).count() == 0


def test_greatest_length_is_a_power_of_two(make_docs):
    assert {r.length for r in packing.pack(make_docs([prose(1)]), packing.tokenizer_path(), longest=8).collect()} <= {1, 2, 4, 8}
    with pytest.raises(ValueError):
        packing.pack(make_docs(["a"]), packing.tokenizer_path(), longest=100)


def test_query_columns(spark, tmp_path, odd_docs):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_documents(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"),
                            ("doc_tokens", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    assert found.count() > odd_docs.count()
