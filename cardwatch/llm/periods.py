"""Stretches of text that repeat a few words again and again, found through Lyndon words.

A Lyndon word comes before all its own endings in the order of words.  Every
repeating stretch is made of copies of one, in the usual order or in the reverse
one, and each copy is the longest Lyndon word at its place.  So the search takes
the longest Lyndon word at every place, in both orders, and extends it to both
sides for as long as the text repeats.

The lengths come from the first phase of Baier's suffix sorting.  It keeps places
with equal beginnings in groups and takes the groups from the highest down.  What
starts in the group at hand belongs to the beginning before it, which grows by it;
beginnings that grew differently part into groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 4
"""A stretch must be this many times as long as what it repeats."""
LEAST_WORDS = 6
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def lyndon_lengths(values: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    n = len(values)
    places: dict[int, list[int]] = {}
    for i, value in enumerate(values):
        places.setdefault(value, []).append(i)
    members = [places[value] for value in sorted(places)]  # from low to high; new groups come last
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * n
    for g, some in enumerate(members):
        for i in some:
            group[i] = g
    length = [1] * n
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))  # neighbours that no beginning has taken in
    top = len(members) - 1
    while top >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for i in members[top]:
            if group[i] != top:
                continue  # it has moved to a higher group
            left = before[i]
            if left >= 0 and group[left] == top:
                continue  # its chain of equal neighbours is taken in from the first on
            copies, right = 1, after[i]
            while right < n and group[right] == top:
                copies += 1
                right = after[right]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                length[left] += copies * length[i]
                grown.setdefault((group[left], copies), []).append(left)
        old, spot = -1, -1
        for (g, _), some in sorted(grown.items()):
            # More copies come higher, and all of them above those of the group that didn't grow.
            spot, old = (spot if g == old else g), g
            new, higher = len(members), above[spot]
            members.append(some)
            below.append(spot)
            above.append(higher)
            above[spot] = below[higher] = new
            for i in some:
                group[i] = new
            spot = new
        top = below[top]
    return length


def repeats(values: list[int], copies: int = COPIES, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All longest stretches that repeat their first words at least ``copies`` (3 or more) times.

    Returns (start, length, period) by start and then period; ``period`` is the smallest one.
    """
    n, found = len(values), set()
    for order in (values, [-v for v in values]):
        lengths, reach = lyndon_lengths(order), {}
        for start, period in enumerate(lengths):
            # Within a stretch one copy follows another; only the first leads to it.
            end = start + period
            if end >= n or lengths[end] != period or end <= reach.get(period, 0):
                continue
            while end < n and values[end] == values[end - period]:
                end += 1
            if end - start < 2 * period:
                continue
            while start and values[start - 1] == values[start - 1 + period]:
                start -= 1
            reach[period] = end
            if end - start >= max(least, copies * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a text that may hold repeats: in one, any three words in a row occur three times or more."""
    if len(ids) < LEAST_WORDS:
        return []
    kinds = int(ids.max()) + 1
    pairs = ids[:-1] * kinds + ids[1:]
    if kinds > 1 << 20:  # so that the next product stays below 2**63
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, count = np.unique(pairs[:-1] * kinds + ids[2:], return_inverse=True, return_counts=True)
    often = np.flatnonzero(count[place] >= 3)
    if not len(often):
        return []
    inside = np.zeros(len(ids) + 2, np.int8)
    for k in range(3):
        inside[often + k + 1] = 1
    edges = np.flatnonzero(np.diff(inside))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= LEAST_WORDS]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The repeats of a text as (start, length, period), counted in words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = []
    for begin, end in _stretches(ids):
        found += [(begin + start, length, period) for start, length, period in repeats(ids[begin:end].tolist())]
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, runs, collapsed = [0], [], []
        for value in batch.column("text"):
            words = (value.as_py() or "").encode().split()
            found = find_runs(words)
            if found:
                keep = np.ones(len(words), bool)
                for start, length, period in found:
                    keep[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            runs += found
            ends.append(len(runs))
            collapsed.append(b" ".join(words))
        columns = np.array(runs, np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
        texts = pa.array(collapsed, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], ["doc_id", "runs", "collapsed"])


def word_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its repeating stretches and the text with only the first copy of each.

    Words are what ASCII white space parts; upper and lower case differ.
    ``collapsed`` joins the words that are left by single spaces.  Null and blank
    texts have no runs and an empty ``collapsed``.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_runs, f"doc_id {doc_id}, {RUNS}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many repeats it has, the longest one, and checksums.

    The longest run (of equal ones the first, then that of the smallest period)
    gives start, length, period and exponent_milli, its length in thousandths of
    its period; they are null without runs.  ``runs_sha256`` covers the list of all
    runs, and ``collapsed_sha256`` the text with one copy of each.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("small")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = word_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(ranked).alias("longest"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("longest.length"), -F.col("longest.small")
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
