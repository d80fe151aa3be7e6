"""Token files: ids against the tokenizer itself, an exact round trip, and selective reads."""

from __future__ import annotations

import glob
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from complaintlens.llm.token_files import default_tokenizer, read_tokens, with_checksums, write_tokens
from complaintlens.llm.tokenizing import ByteTokenizer

PARTS = ["a", "Word", "it's", "don't", "42", "3.5kg", "é", "naïve", "日本語", "\U0001f600", "<|endoftext|>", "--", "a,b", "'s", "x,'s", "(I'm)", "'re-'ll!", "O'Neil's", "x" * 300, "́", "»", "\x85", " ", "\xa0", "　", " ", "\x1c"]
GAPS = ["", " ", "  ", "\n", "\r\n", "\t", " \n ", "\xa0", " \xa0", "\xa0 ", "   ", "\x0b", "   "]


def made_up_texts(n):
    rng = random.Random(8)
    return [None, "", " ", "\n\n"] + ["".join(rng.choice(PARTS) + rng.choice(GAPS) for _ in range(rng.randint(1, 30))) for _ in range(n)]


def test_ids_equal_those_of_whole_texts():
    t = Tokenizer.from_file(default_tokenizer())
    texts = made_up_texts(3000)
    expected = [[*t.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]
    for most_known in (500_000, 5):
        ids, first = ByteTokenizer(default_tokenizer(), most_known).encode(pa.array(texts), 2)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected


def test_round_trip_and_selective_reads(spark, scratch_dir):
    t = Tokenizer.from_file(default_tokenizer())
    texts = made_up_texts(400)
    rows = [(3 * i - 50, x) for i, x in enumerate(texts)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, x, "x") for i, x in rows + [(None, "no id"), (-50, "same id")]], "doc_id long, text string, ids string")
    write_tokens(docs.repartition(5), scratch_dir + "/t", default_tokenizer(), row_group_bytes=4096, page_bytes=1024, page_rows=20)
    stored = sorted(read_tokens(spark, scratch_dir + "/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == [None, *sorted([i for i, _ in rows] + [-50])]
    by_id = dict(rows)
    at = 0
    for r in stored:
        ids = [*t.encode(by_id.get(r.doc_id) or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (at, len(r.ids)) and (r.ids == ids or r.doc_id in (None, -50))
        at += r.n_tokens
    sums = {r.start: r.ids_crc32 for r in with_checksums(read_tokens(spark, scratch_dir + "/t")).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in stored}
    some = read_tokens(spark, scratch_dir + "/t", 1000, 1500).collect()
    assert {r.start for r in some} == {r.start for r in stored if r.start < 1500 and r.start + r.n_tokens > 1000}
    assert not read_tokens(spark, scratch_dir + "/t", at, at + 5).collect()
    lengths = read_tokens(spark, scratch_dir + "/t").select("doc_id", "n_tokens")
    assert "ids" not in lengths._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1].splitlines()[0]


def test_files_have_the_set_layout(spark, scratch_dir):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, str(rng.getrandbits(900))) for i in range(3000)], "doc_id long, text string").coalesce(1)
    write_tokens(docs, scratch_dir + "/t", default_tokenizer(), row_group_bytes=64 << 10, page_bytes=8 << 10, page_rows=50)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(scratch_dir + "/t/tokens/*.parquet")]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    assert len(groups) > len(files)
    for group in groups:
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert columns["ids"].has_dictionary_page and all(c.has_offset_index for c in columns.values())
        assert all("DELTA_BINARY_PACKED" in columns[c].encodings for c in ("doc_id", "before", "n_tokens"))


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, scratch_dir + "/t", default_tokenizer())
    assert with_checksums(read_tokens(spark, scratch_dir + "/t")).count() == 0 and read_tokens(spark, scratch_dir + "/t", 0, 9).count() == 0
