"""Company names that differ by typing errors, and weeks in which a company's complaints shifted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day
from complaintlens.operators.profiles import normalise_name


def _shorter(names: Column) -> Column:
    """Every text that deleting one character of one of ``names`` gives."""

    def without_one(name: Column) -> Column:
        n = F.char_length(name)
        cut = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n)))
        return F.when(n > 0, cut).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(names, without_one)))


def company_misspellings(complaints: DataFrame) -> DataFrame:
    """Pairs of different company names at an edit distance of 1 or 2, with the rows of each.

    Two such names become equal when at most two characters are deleted from
    each. So every name is listed under the hashes of all texts it can become
    that way, and only names that share one are compared. Deletions are made
    once per distinct name, and long names have few others near them.
    """
    names = complaints.where("company IS NOT NULL").groupBy(normalise_name(F.col("company")).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    once = names.select("name", "rows", _shorter(F.array("name")).alias("once"))
    near = once.select("name", "rows", F.array_union(F.array_union(F.array("name"), F.col("once")), _shorter(F.col("once"))).alias("near"))
    listed = near.select("name", "rows", F.explode(F.array_distinct(F.transform("near", lambda x: F.xxhash64(x)))).alias("key"))
    a, b = (listed.select(F.col("name").alias(f"name_{x}"), F.col("rows").alias(f"rows_{x}"), "key") for x in "ab")
    pairs = a.join(b, "key").where("name_a < name_b").drop("key").distinct()
    measured = pairs.withColumn("distance", F.levenshtein("name_a", "name_b", 2))
    return measured.where("distance > 0").select("name_a", "name_b", "distance", "rows_a", "rows_b")


FIRST_WEEK, WEEKS = dt.date(2022, 9, 5), 77


def best_cuts(series: np.ndarray, price: float, tolerance: float = 1e-9) -> list[list[int]]:
    """For each row of counts, the places that cut it into the likeliest stretches of constant rate.

    A stretch of n counts with sum S is worth S * ln(S / n), and each cut costs
    ``price``. Of cuts worth the same within ``tolerance``, the fewest win, then
    those whose first difference comes earlier. All rows are solved at once.
    """
    rows, n = series.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(series, axis=1)], axis=1)
    total = sums[:, None, :] - sums[:, :, None]
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    worth = np.where(total > 0, total * np.log(np.maximum(total, 1) / np.maximum(length, 1)), 0.0)
    worth[:, length <= 0] = -np.inf
    # rest[k][:, i] is the best worth of the series from place i on with k cuts.
    rest = [worth[:, :, n]]
    most = np.diagonal(worth, 1, 1, 2).sum(axis=1)
    best = rest[0][:, 0].copy()
    while len(rest) < n and (most - price * len(rest) >= best - tolerance).any():
        following = np.concatenate([rest[-1][:, :n], np.full((rows, 1), -np.inf)], axis=1)
        rest.append((worth + following[:, None, :]).max(axis=2))
        best = np.maximum(best, rest[-1][:, 0] - price * (len(rest) - 1))
    cuts = []
    for r in range(rows):
        k = next(k for k in range(len(rest)) if rest[k][r, 0] - price * k >= best[r] - tolerance)
        goal, at, found = best[r] + price * k - tolerance, 0, []
        for left in range(k - 1, -1, -1):
            place = int(np.argmax(worth[r, at, :n] + rest[left][r, :n] >= goal))
            goal -= worth[r, at, place]
            at = place
            found.append(at)
        cuts.append(found)
    return cuts


def company_change_points(complaints: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS, price: float = 10.0) -> DataFrame:
    """The weeks in which a company's number of complaints shifted lastingly, with the weekly rates around them.

    ``first_week`` is the Monday on which the series begins. Rows are counted
    per company and week first, so a task sees ``weeks`` numbers a company at
    most.
    """
    week = F.floor(F.datediff(received_day("date_received"), F.lit(first_week)) / 7).cast("int")
    counted = complaints.where("company IS NOT NULL").groupBy("company", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).where(F.col("week").between(0, weeks - 1))
    series = counted.groupBy("company").agg(F.collect_list("week").alias("week"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                counts = np.zeros((batch.num_rows, weeks))
                row = np.repeat(np.arange(batch.num_rows), batch["week"].value_lengths().to_numpy())
                counts[row, batch["week"].flatten().to_numpy()] = batch["n"].flatten().to_numpy()
                out = []
                for company, values, cuts in zip(batch["company"].to_pylist(), counts, best_cuts(counts, price)):
                    edges = [0, *cuts, weeks]
                    rates = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
                    out += [(company, first_week + dt.timedelta(weeks=c), *pair) for c, pair in zip(cuts, zip(rates, rates[1:]))]
                columns = list(zip(*out)) or [[]] * 4
                types = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["company", "week", "rate_before", "rate_after"])

    return series.mapInArrow(cut, "company string, week date, rate_before double, rate_after double")
