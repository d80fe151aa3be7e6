"""Quality rules: counts against a direct implementation, verdicts on built groups, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from complaintlens.llm.quality_rules import judge, keep_good, with_statistics
from tests.conftest import stored_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(i, n=60):
    return " ".join(f"word{(i * 31 + k * 7) % 997}" for k in range(n)) + "."


TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e f g h",
    "a b c d e f g h a b c d e f g h",
    "x " * 50,
    "a b c d e f g h i z a b c d e f g h i q c d e f g h i j",
    "line one\nline one\n\n \nline two\r\nline two\nline two",
    "é ü # * $$ %|<>& naïve\x0bword\x0cother   x y",
    prose(1, 5000) + " " + prose(1, 5000),
]


def test_counts_equal_a_direct_implementation(spark):
    docs = spark.createDataFrame([(i, t, "en", "s", "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    for r in with_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.document.text), r.document.doc_id


def test_outliers_of_their_own_source_are_rejected_and_others_kept(spark):
    rows = [(i, prose(i), "en", "plain", "x") for i in range(60)]
    rows += [(100 + i, prose(i).replace(" ", "# "), "en", "symbols", "x") for i in range(60)]
    rows += [(200, prose(5).replace(" ", "# "), "en", "plain", "x"), (201, prose(7), None, None, None), (202, None, None, None, None)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(60), *range(100, 160), 201}


def test_small_sources_and_sources_full_of_junk_do_not_set_their_own_limits(spark):
    junk = lambda i: prose(i).replace(" ", "### ")  # made up
    rows = [(i, prose(i), "en", f"s{i % 5}", "x") for i in range(100)]
    rows += [(200, junk(1), "en", "one text", "x"), (201, prose(2), "en", "another text", "x")]
    rows += [(300 + i, junk(i) if i % 3 else prose(i), "en", "mostly junk", "x") for i in range(12)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(100), 201, 300, 303, 306, 309}


def test_repeated_rows_stay_and_an_empty_table_gives_no_rows(spark):
    rows = [(1, prose(1), "en", "s", "x")] * 3 + [(None, prose(2), "en", "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert keep_good(docs).count() == 4
    assert keep_good(docs).columns == docs.columns
    assert judge(with_statistics(docs.limit(0))).count() == 0


def test_documents_are_judged_without_storing_their_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(32):x}" for _ in range(2000)) for _ in range(40)]
    rows = [(i, t, lang, source, "x") for i, t in enumerate(texts) for lang, source in [("en", None), (None, "en")]]
    rows += [(900, texts[0] + " ###" * 3000, "en", None, "x"), (901, None, None, None, "x")]  # made up
    docs = spark.createDataFrame(rows, SCHEMA)
    before = stored_bytes(spark)
    kept = keep_good(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(list(range(40)) * 2)
    assert stored_bytes(spark) - before < sum(map(len, texts)) / 10


def test_repeated_lines_count_per_line(spark):
    rows = [(i, prose(i), "en", "s", "x") for i in range(60)]
    # Made up: every second line is the same menu.
    rows += [(100, "\n".join(f"{prose(k, 12)}\nHome News" for k in range(20)), "en", "s", "x"), (101, "\n".join(prose(k, 12) for k in range(20)), "en", "s", "x")]
    assert {r.doc_id for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()} == {*range(60), 101}
