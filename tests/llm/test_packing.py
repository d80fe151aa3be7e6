"""Packing: ids against the tokenizer itself, an exact round trip, and padding."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from complaintlens.llm.packing import default_tokenizer, first_fit, pack, pieces_of, sequences
from complaintlens.llm.tokenizing import WordTokenizer

TEXTS = [None, "", " \n", "Hello, World! it's 42", "don't  stop here now ́x", "<|endoftext|> a<|startoftext|>B c<|ENDOFTEXT|>'<|endoftext|><|endoftext|>", "É é ΣΑΣ ß 日本語 \U0001f600‍", "x" * 3000, "a,b('s c'(d X'S, o're-'ll x.y't!'d É,'s «é», a\u0301,b\u0338=c =\u0338a 3.5kg"]


def test_ids_equal_those_of_whole_texts():
    t = Tokenizer.from_file(default_tokenizer())
    expected = [[*t.encode(x or "", add_special_tokens=False).ids, 1] for x in TEXTS]
    for most_known in (500_000, 5):
        encoder = WordTokenizer(default_tokenizer(), most_known)
        for _ in range(2):
            ids, first = encoder.encode(pa.array(TEXTS), 1)
            assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected


def test_first_fit_equals_a_scan():
    rng = random.Random(4)
    sizes = [rng.randint(1, 50) for _ in range(300)]
    room, bins = [50] * 300, []
    for s in sizes:
        bins.append(next(i for i, r in enumerate(room) if r >= s))
        room[bins[-1]] -= s
    assert first_fit(sizes, 50) == bins


def test_round_trip_and_padding(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma,"]) for _ in range(rng.choice([5, 90, 300])))) for i in range(400)]
    rows += [(1, "same id"), (None, "no id"), (500, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")
    packed = pack(pieces_of(docs, default_tokenizer(), length=128, keep_ids=True), length=128, group_pieces=300).collect()
    by_sequence, texts = {}, {}
    for p in packed:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
    for spans in by_sequence.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    tokens = sum(p.length for p in packed)
    assert tokens > 0.93 * 128 * len(by_sequence)
    encoder = WordTokenizer(default_tokenizer())
    ids, first = encoder.encode(pa.array([t for _, t in rows]), 1)
    assert tokens == len(ids)
    for (i, _), a, b in zip(rows, first, first[1:]):
        assert b"".join(x for _, x in sorted(texts[i, b - a])) == ids[a:b].tobytes()


def test_whole_sequences_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    packed = pack(pieces_of(docs, default_tokenizer(), length=8, keep_ids=True), length=8)
    (row,) = sequences(packed, length=8).collect()
    assert len(row.ids) == 8 and np.count_nonzero(np.array(row.ids) == 1) == 2
    assert pack(pieces_of(docs.limit(0), default_tokenizer())).count() == 0
