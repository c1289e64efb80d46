"""Near-duplicate documents by SuperMinHash, banding, verification on full shingle sets and union-find.

Every distinct word shingle of a document ranks the signature's slots by a
random permutation of its own; its j-th slot gets the value j + r, r random in
[0, 1), and each slot keeps its smallest value.  A shingle gives each slot
another rank, so slots are negatively correlated and the signature varies less
than independent hashes.  Once every slot of a document holds a value below j,
rank j can change nothing and the document is finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import connected_components, written
from cardwatch.llm.words import Words, mix, shingles, word_hashes

SLOTS = 256
MISS = 1e-4
"""Largest accepted chance that a pair exactly at the threshold shares no band."""

TEXTS_AT_ONCE = 128
SHINGLES_AT_ONCE = 1 << 16
BLOCK_SHINGLES = 2_000_000
"""Shingles of one family compared in one task; larger families are compared block by block."""

_HASH_BITS = np.uint64(54)  # a text's number in the run takes the 10 bits above
_LOW = (np.uint64(1) << _HASH_BITS) - np.uint64(1)


def rows_per_band(threshold: float, slots: int = SLOTS, miss: float = MISS) -> int:
    """The most selective band width whose bands still catch a pair at the threshold."""
    fits = [r for r in range(1, slots + 1) if (1 - threshold**r) ** (slots // r) <= miss]
    return max(fits, default=1)


def distinct_shingles(words: Words, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of some texts at a time: the first text, its run's text numbers, the hashes."""
    hashes, starts = shingles(words, width)
    for first in range(0, len(starts) - 1, TEXTS_AT_ONCE):
        last = min(first + TEXTS_AT_ONCE, len(starts) - 1)
        text = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(starts[first : last + 1]))
        keys = (text << _HASH_BITS) | (hashes[starts[first] : starts[last]] >> np.uint64(10))
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        yield first, (keys >> _HASH_BITS).astype(np.int64), keys & _LOW


def signatures(text: np.ndarray, elements: np.ndarray, n_texts: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per text; ``text`` must be sorted.

    Shingles are ranked ``SHINGLES_AT_ONCE`` at a time, so a very long text needs no more memory than others.
    """
    out = np.full(n_texts * slots, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(text), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        _rank(out, text[some], elements[some], slots)
    return out.reshape(n_texts, slots)


def _rank(out: np.ndarray, text: np.ndarray, elements: np.ndarray, slots: int) -> None:
    """Lower each text's slots in ``out`` to the values that some of its shingles give them."""
    order = np.broadcast_to(np.arange(slots, dtype=np.min_scalar_type(slots - 1)), (len(text), slots)).copy()
    every = np.arange(len(text))
    for j in range(slots):
        draw = mix(elements + np.uint64((j + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        pick = j + ((draw >> np.uint64(32)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        slot = order[every, pick]
        order[every, pick] = order[:, j]
        value = np.uint64(j << 32) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, text * slots + slot, value)
        first, last = int(text[0]), int(text[-1]) + 1
        highest = out[first * slots : last * slots].reshape(-1, slots).max(axis=1)
        going = (highest >= np.uint64((j + 1) << 32))[text - first]
        if not going.any():
            break
        if not going.all():
            text, elements, order = text[going], elements[going], order[going]
            every = np.arange(len(text))


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; keys of different bands never meet by design."""
    bands = signature.shape[1] // rows
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def _sketch(width: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for words in word_hashes(batch.column("text")):
                for first, text, elements in distinct_shingles(words, width):
                    n = min(TEXTS_AT_ONCE, len(words.starts) - 1 - first)
                    at = words.first + first
                    size = np.bincount(text, minlength=n)
                    bounds = np.concatenate([[0], np.cumsum(size)])
                    keys = band_keys(signatures(text, elements, n), rows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.slice(at, n),
                            pa.array(size, pa.int64()),
                            pa.array(_set_hash(elements, bounds, 1)),
                            pa.array(_set_hash(elements, bounds, 2)),
                            pa.ListArray.from_arrays(
                                pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel())
                            ),
                        ],
                        ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                    )

    return run


def _set_hash(elements: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements * np.uint64(2) + np.uint64(seed)), dtype=np.uint64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _links(width: int, percent: int) -> Callable:
    """Compare the texts of one family, or of two of its blocks, and return a link for every join of two groups."""

    def run(group: pa.Table) -> pa.Table:
        ids, block = group["rep"].to_numpy(), group["block"].to_numpy()
        want = group["set_a"].to_numpy()
        owner, sets = [], []
        for chunk_at, chunk in _chunks(group["text"]):
            for words in word_hashes(chunk):
                for first, text, elements in distinct_shingles(words, width):
                    owner.append(text + (chunk_at + words.first + first))
                    sets.append(elements)
        owner, sets = np.concatenate(owner), np.concatenate(sets)
        size = np.bincount(owner, minlength=len(ids))
        starts = np.concatenate([[0], np.cumsum(size)])
        # A repeated doc_id may bring another text along; only the one that was sketched counts.
        valid = _set_hash(sets, starts, 1) == want
        _, shingle = np.unique(sets, return_inverse=True)
        by_shingle = np.argsort(shingle, kind="stable")
        posting = owner[by_shingle]
        ends = np.cumsum(np.bincount(shingle))
        begins = ends - np.bincount(shingle)

        root = np.arange(len(ids))
        left, right = [], []
        two_blocks = len(np.unique(block)) > 1
        for i in np.flatnonzero(valid):
            rest = valid & (root != root[i])
            if two_blocks:
                rest &= block != block[i]
            if not rest.any():
                continue
            mine = shingle[starts[i] : starts[i + 1]]
            count = ends[mine] - begins[mine]
            at = np.repeat(begins[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(posting[at], minlength=len(ids))
            near = rest & (100 * common >= percent * (size + size[i] - common))
            for r in np.unique(root[near]):
                j = int(np.flatnonzero(near & (root == r))[0])
                left.append(ids[i])
                right.append(ids[j])
                root[root == r] = root[i]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return run


def _chunks(column: pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    at = 0
    for chunk in column.chunks:
        yield at, chunk
        at += len(chunk)


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike, link by link.

    ``docs`` needs a unique integer doc_id and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles (distinct ones),
    component_id (the smallest doc_id that links lead to) and kept (doc_id is
    component_id).  A text with fewer words than ``width`` is one shingle; null
    and empty texts have none, and are alone.  Rows that repeat a doc_id count
    as one document.  A null doc_id is alone, with null component_id, and kept.

    1. Documents with equal sets share one representative from here on.
    2. Representatives that share a band point at the band's smallest member;
       the connected families hold every pair that has to be looked at.
    3. Each family's full sets are compared in a task of their own.  A family
       with more than ``BLOCK_SHINGLES`` shingles is cut into blocks, and every
       two blocks are compared, so nothing is capped and memory is bounded.
    4. Only links that join two groups are returned, never all pairs.
    """
    rows = rows_per_band(percent / 100)
    sketch = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _sketch(width, rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "near_duplicates",
    )
    reps = written(
        sketch.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")),
        "near_duplicates",
    )
    banded = reps.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    edges = banded.join(hubs.drop("last"), "band").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    family = connected_components(edges, "near_duplicates").withColumnsRenamed({"node": "rep", "component": "family"})

    member = family.join(reps.select("rep", "n", "set_a"), "rep")
    blocks = member.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = written(
        member.join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family", "rep", "set_a", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        ),
        "near_duplicates",
    )
    # The families grow with the input, so they are joined by shuffle at every size.
    links = (
        docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
        .join(member.hint("shuffle_merge"), "rep")
        .groupBy("family", "low", "high")
        .applyInArrow(_links(width, percent), "a long, b long")
    )
    joined = connected_components(links, "near_duplicates").withColumnRenamed("node", "rep")
    group = reps.select("set_a", "set_b", "rep").join(joined, "rep", "left")
    return (
        sketch.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(group, ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "rep", "doc_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
