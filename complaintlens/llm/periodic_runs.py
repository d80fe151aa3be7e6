"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a smallest period (words so far apart are
identical) that is several periods long and can't be extended. Generated and
scraped texts hold them: a phrase, a line or a whole section that loops.

A suffix automaton of the words groups all substrings that end at the same
places; its suffix links form a tree in which each beginning of the text is a
path to the root. Appending a word accesses its path, as in a link-cut tree:
the path's segments, each with the place where its substrings last ended, are
joined into one that ends here. A segment whose substrings are longer than the
distance between their previous and new end overlaps itself, which is a square,
and the square is extended to its run. Segments are kept along heavy paths, so
the accesses of a whole text join O(n log n) of them.

Most text never repeats closely, and an exact filter sets it aside first: in a
run, every few consecutive words occur again within the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.words import Words, mix, slices, text_bytes, words_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each beginning of ``words``; state 0 is the root."""
    following, link, longest, beginnings = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if longest[at] + 1 < longest[target]:
                copy = len(link)
                following.append(following[target].copy())
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        beginnings.append(new)
        last = new
    return link, longest, beginnings


def heavy_tops(link: list[int], longest: list[int]) -> list[int]:
    """For each state, the top of its heavy path: from a state, the path goes on to the child with the most states below."""
    order = np.argsort(longest, kind="stable").tolist()
    below, heavy = [1] * len(link), [0] * len(link)
    most = [0] * len(link)
    for state in reversed(order[1:]):
        up, size = link[state], below[state]
        below[up] += size
        if size > most[up]:
            most[up], heavy[up] = size, state
    tops = [0] * len(link)
    for state in order[1:]:
        up = link[state]
        tops[state] = tops[up] if heavy[up] == state and up else state
    return tops


def find_runs(words: list, least_length: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least so many words and periods, by start, then period."""
    link, longest, beginnings = suffix_automaton(words)
    tops = heavy_tops(link, longest)
    # Per heavy path, its segments as (longest length, last end), the one nearest to the root at the end.
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    run_ends: dict[int, int] = {}
    runs = []
    for end, state in enumerate(beginnings):
        while state:
            top, length = tops[state], longest[state]
            path = segments[top]
            crossed, reached = [], 0
            while path and path[-1][0] <= length:
                crossed.append(path.pop())
                reached = crossed[-1][0]
            if path and reached < length:
                crossed.append((length, path[-1][1]))
            path.append((length, end))
            for common, previous in crossed:
                period = end - previous
                if common >= (least_periods - 1) * period and common + period >= least_length and run_ends.get(period, -1) < end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    run_ends[period] = stop - 1
                    start = previous - common + 1
                    runs.append((start, stop - start, period))
            state = link[top]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(w: Words, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one word of all stretches that can hold runs: every few consecutive words occur twice in them.

    In a run of the least length, each sequence of so many words still occurs
    at two places, so no run is lost, and each run lies in one stretch.
    """
    few = min(max(least_length, least_periods * q) - 2 * q + 1 for q in range(1, least_length + 1))
    sequence = np.zeros(len(w.hashes), np.uint64)
    for k in range(few):
        sequence[: len(sequence) - k] = mix(sequence[: len(sequence) - k] * np.uint64(0x9E3779B97F4A7C15) + w.hashes[k:])
    begins, ends = w.first[:-1], w.first[1:]
    while True:
        long = ends - begins >= least_length
        begins, ends = begins[long], ends[long]
        places = ends - begins - few + 1
        if not len(places):
            return begins, ends
        stretch = np.repeat(np.arange(len(places)), places)
        at = np.arange(len(stretch)) + np.repeat(begins - np.cumsum(places) + places, places)
        keys = mix(sequence[at] + stretch.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(keys), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        if again.all():
            return begins, ends
        at, stretch = at[again], stretch[again]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (at[1:] != at[:-1] + 1) | (stretch[1:] != stretch[:-1])
        begins, ends = at[new[:-1]], at[new[1:]] + few


def without_words(texts: pa.Array, w: Words, dropped: np.ndarray) -> pa.Array:
    """The words that are not dropped of each text, joined by single blanks."""
    data, offsets = text_bytes(texts)
    kept = np.flatnonzero(~dropped)
    text = w.text_of[kept]
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    depth = np.zeros(len(data) + 1, np.int8)
    depth[w.starts[kept]] += 1
    # Words touch only where a text ends, so an end may be the next word's beginning.
    np.subtract.at(depth, w.ends[kept], 1)
    inside = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    blanks = w.ends[kept][followed]
    inside[blanks] = True
    data = data.copy()
    data[blanks] = 0x20
    sizes = np.concatenate([[0], np.cumsum(inside)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes[offsets].tobytes()), pa.py_buffer(data[inside].tobytes()))


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """doc_id, n_words, runs and text for each row of ``docs``; the text keeps one period of each run.

    Words are runs of characters without white space and are compared as they
    are written; the returned text joins them by single blanks. ``runs`` holds
    (start, length, period), counted in words from 0. A word stays unless some
    run holds it after that run's first period. A null or blank text has no
    runs and gives an empty text; repeated rows are treated one by one.

    One text is searched by one task. Only stretches that repeat themselves
    need memory, about 700 bytes a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words_of(part.column("text"), fold_case=False)
                found = []
                for a, b in zip(*(x.tolist() for x in repeating_stretches(w, least_length, least_periods))):
                    found += [(a + start, length, period) for start, length, period in find_runs(w.hashes[a:b].tolist(), least_length, least_periods)]
                start, length, period = np.array(found, np.int64).reshape(-1, 3).T
                covers = np.zeros(len(w.hashes) + 1, np.int64)
                np.add.at(covers, start + period, 1)
                np.subtract.at(covers, start + length, 1)
                first = np.searchsorted(start, w.first)
                doc = np.searchsorted(w.first, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - w.first[doc], length, period)], fields=list(RUN))
                runs = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), runs)
                texts = without_words(part.column("text"), w, np.cumsum(covers[:-1]) > 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(w.counts), runs, texts.cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (the first of equals), and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    found = collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
    period = -F.col("longest.shorter")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
