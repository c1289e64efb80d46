"""Ranked search for words over an inverted index, by Block-Max MaxScore.

The index is cut into shards of documents.  For every term, a shard lists its
documents in blocks of ``BLOCK``, packed as tightly as the block allows, with the
most that any of them can gain from the term.  A query's terms fall into two
kinds: those whose best gains together can't reach the lowest score still wanted
need not be searched for new documents.  They are only looked up for documents
found through the other terms, and only in blocks whose best gain may still make a
difference; all other blocks stay packed.  Every task keeps the best documents of
each query over its shards, and these lists are merged in the end.

Terms are told apart by 64-bit hashes.  All scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.tables import written
from cardwatch.llm.words import text_bytes, word_hashes

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""ASCII letters and digits, and everything beyond ASCII."""
BLOCK = 64
SHARD_TERMS = 1_000_000
"""Terms after which a shard is full; the document that fills it still belongs to it."""
QUERY_TERMS = 1_000_000
"""Terms of the queries that are searched for at once; more queries take several passes over the index."""
LEAST_LENGTH, LENGTH_SHARE = 10, 90
"""Long documents gain less: their length counts as this much, plus this much for each mean length."""

INDEX = (
    "docs array<long>, block int, lengths binary, terms binary, counts binary, lists binary, "
    "first binary, last binary, peak binary, places binary, times binary"
)

_BLANKED = np.arange(256, dtype=np.uint8)
_BLANKED[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_hashes(texts: pa.Array) -> Iterator:
    """Hashes of the terms of some texts at a time; letters A-Z count as a-z."""
    raw, offsets = text_bytes(texts)
    buffers = pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_BLANKED[raw])
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def gain(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, before the term's weight."""
    return (1_000_000_000 * times) // (1000 * times + 8 * lengths)


def pack_blocks(values: np.ndarray, sizes: np.ndarray) -> bytes:
    """Whole numbers below 2**32, with as many bytes each as the largest of their block needs; these widths come first."""
    begin = np.cumsum(sizes) - sizes
    most = np.maximum.reduceat(values, begin) if len(sizes) else values
    width = (1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)).astype(np.int64)
    total = width * sizes
    wide = np.repeat(width, sizes)
    at = np.repeat(np.cumsum(total) - total, sizes) + (np.arange(len(values)) - np.repeat(begin, sizes)) * wide
    out = np.zeros(int(total.sum()), np.uint8)
    for k in range(4):
        more = np.flatnonzero(wide > k)
        out[at[more] + k] = values[more] >> 8 * k & 0xFF
    return width.astype(np.uint8).tobytes() + out.tobytes()


class Packed:
    """Blocks as ``pack_blocks`` wrote them, unpacked only when asked for."""

    def __init__(self, packed: bytes, sizes: np.ndarray):
        self.sizes = sizes
        self.width = np.frombuffer(packed, np.uint8, len(sizes)).astype(np.int64)
        self.data = np.frombuffer(packed, np.uint8, offset=len(sizes))
        total = self.width * sizes
        self.begin = np.cumsum(total) - total

    def unpack(self, blocks: np.ndarray) -> np.ndarray:
        sizes = self.sizes[blocks]
        wide = np.repeat(self.width[blocks], sizes)
        inside = np.arange(len(wide)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(self.begin[blocks], sizes) + inside * wide
        out = self.data[at].astype(np.int64)
        for k in range(1, 4):
            more = np.flatnonzero(wide > k)
            if not len(more):
                break
            out[more] |= self.data[at[more] + k].astype(np.int64) << 8 * k
        return out


def _shards(n_docs: int, n_terms: int) -> Callable:
    def shard(ids: list, sizes: list, hashes: list) -> pa.RecordBatch:
        length = np.concatenate(sizes)
        weighed = LEAST_LENGTH + LENGTH_SHARE * length * n_docs // n_terms
        term, doc = np.concatenate(hashes), np.repeat(np.arange(len(length)), length)
        order = np.argsort(term, kind="stable")  # documents stay in order within a term
        term, doc = term[order], doc[order]
        new_term = np.concatenate([[True], term[1:] != term[:-1]])
        begin = np.flatnonzero(new_term | np.concatenate([[True], doc[1:] != doc[:-1]]))
        times = np.diff(begin, append=len(term))
        doc, new_term = doc[begin], new_term[begin]
        lists = np.flatnonzero(new_term)
        count = np.diff(lists, append=len(doc))
        blocks = np.flatnonzero((np.arange(len(doc)) - np.repeat(lists, count)) % BLOCK == 0)
        size = np.diff(blocks, append=len(doc))
        first = doc[blocks]
        columns = {
            "lengths": weighed.astype(np.uint32), "terms": term[begin[lists]], "counts": count.astype(np.uint32),
            "lists": np.searchsorted(blocks, lists).astype(np.uint32), "first": first.astype(np.uint32),
            "last": doc[blocks + size - 1].astype(np.uint32),
            "peak": np.maximum.reduceat(gain(times, weighed[doc]), blocks).astype(np.uint32),
        }
        packed = {name: values.tobytes() for name, values in columns.items()}
        packed["places"], packed["times"] = pack_blocks(doc - np.repeat(first, size), size), pack_blocks(times, size)
        docs = pa.array([np.concatenate(ids)], pa.list_(pa.int64()))
        block = pa.array([BLOCK], pa.int32())
        return pa.RecordBatch.from_arrays([docs, block, *(pa.array([v], pa.binary()) for v in packed.values())], ["docs", "block", *packed])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, hashes, held = [], [], [], 0
        for batch in batches:
            for words in term_hashes(batch.column("text")):
                size = np.diff(words.starts)
                some = np.flatnonzero(size)
                ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False)[words.first + some])
                sizes.append(size[some])
                hashes.append(words.hashes)
                held += len(words.hashes)
                if held >= SHARD_TERMS:
                    yield shard(ids, sizes, hashes)
                    ids, sizes, hashes, held = [], [], [], 0
        if held:
            yield shard(ids, sizes, hashes)

    return run


class Index(NamedTuple):
    """A table of shards, the number of documents with a term in them, and their terms."""

    shards: DataFrame
    n_docs: int
    n_terms: int


def build_index(docs: DataFrame) -> Index:
    """Index the texts of ``docs`` (doc_id, text); a null doc_id and a text without terms can't be found.

    Rows that repeat a doc_id are documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    count = F.regexp_count("text", F.lit(TERM)).cast("long")
    n_docs, n_terms = rows.select(count.alias("n")).where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return Index(written(rows.mapInArrow(_shards(n_docs, max(n_terms, 1)), INDEX), "ranked_search"), n_docs, n_terms)


class Shard:
    """One shard of the index, with its tables open and its blocks packed."""

    def __init__(self, row: dict):
        read = lambda name, kind=np.uint32: np.frombuffer(row[name], kind)
        self.docs, self.lengths = np.array(row["docs"], np.int64), read("lengths").astype(np.int64)
        self.terms, self.lists = read("terms", np.uint64), read("lists").astype(np.int64)
        self.first, self.last, self.peak = (read(name).astype(np.int64) for name in ("first", "last", "peak"))
        counts = read("counts").astype(np.int64)
        self.ends = np.append(self.lists[1:], len(self.first))
        sizes = np.full(len(self.first), row["block"])
        sizes[self.ends - 1] = (counts - 1) % row["block"] + 1  # only a list's last block isn't full
        self.places, self.times = Packed(row["places"], sizes), Packed(row["times"], sizes)
        self.best = np.maximum.reduceat(self.peak, self.lists)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Each term's list, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks, and what the blocks' terms add to them."""
        doc = self.places.unpack(blocks) + np.repeat(self.first[blocks], self.places.sizes[blocks])
        return doc, gain(self.times.unpack(blocks), self.lengths[doc])

    def search(self, lists: np.ndarray, weights: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``wanted`` or more (and above 0), with their scores."""
        bound = weights * self.best[lists]
        order = np.argsort(-bound, kind="stable")
        lists, weights, bound = lists[order], weights[order], bound[order]
        rest = np.cumsum(bound[::-1])[::-1]  # the most that a list and all after it can add
        essential = int(np.count_nonzero(rest >= max(wanted, 1)))
        score = np.zeros(len(self.docs), np.int64)
        for i in range(essential):
            doc, more = self.unpack(np.arange(self.lists[lists[i]], self.ends[lists[i]]))
            score[doc] += weights[i] * more
        found = np.flatnonzero(score)
        score = score[found]
        if essential < len(lists):
            near = score + rest[essential] >= wanted
            found, score = found[near], score[near]
            # Bounds by block: the most that each other list can add to each document.
            blocks, bounds = [], []
            for i in range(essential, len(lists)):
                low = self.lists[lists[i]]
                block = low + np.searchsorted(self.first[low : self.ends[lists[i]]], found, side="right") - 1
                hit = (block >= low) & (self.last[np.maximum(block, 0)] >= found)
                blocks.append(np.where(hit, block, -1))
                bounds.append(np.where(hit, weights[i] * self.peak[block], 0))
            most = score + np.sum(bounds, axis=0)
            for i, (block, upper) in enumerate(zip(blocks, bounds), essential):
                open_docs = np.flatnonzero((most >= wanted) & (block >= 0))
                if not len(open_docs):
                    continue
                doc, more = self.unpack(np.unique(block[open_docs]))
                at = np.minimum(np.searchsorted(doc, found[open_docs]), len(doc) - 1)
                exact = np.where(doc[at] == found[open_docs], weights[i] * more[at], 0)
                score[open_docs] += exact
                most[open_docs] += exact - upper[open_docs]
            found, score = found[most >= wanted], score[most >= wanted]
        keep = score >= max(wanted, 1)
        return self.docs[found[keep]], score[keep]


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for i in range(len(batch)):
            yield Shard({name: batch.column(name)[i].as_py() for name in batch.schema.names})


def _frequencies(terms: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, counts in zip(batch.column("terms"), batch.column("counts")):
                known, counts = np.frombuffer(known.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, counts[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    return run


def _best(terms: np.ndarray, weights: np.ndarray, starts: np.ndarray, k: int) -> Callable:
    """The ``k`` best documents of each query over the shards of one task; a query's terms lie between two starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(starts) - 1
        docs, scores = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n
        for shard in _opened(batches):
            lists = shard.find(terms)
            for q in range(n):
                span = slice(starts[q], starts[q + 1])
                known = lists[span] >= 0
                if not known.any():
                    continue
                wanted = int(scores[q][-1]) if len(scores[q]) == k else 0
                doc, score = shard.search(lists[span][known], weights[span][known], wanted)
                doc, score = np.concatenate([docs[q], doc]), np.concatenate([scores[q], score])
                top = np.lexsort((doc, -score))[:k]
                docs[q], scores[q] = doc[top], score[top]
        query = np.repeat(np.arange(n), [len(x) for x in docs])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(np.concatenate([*docs, query[:0]])), pa.array(np.concatenate([*scores, query[:0]]))],
            ["query", "doc_id", "score"],
        )

    return run


def _terms(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        found = [
            np.unique(words.hashes[a:b]).view(np.int64)
            for words in term_hashes(texts)
            for a, b in zip(words.starts[:-1], words.starts[1:])
        ]
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<long>")(text)


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query (item_id, text): item_id, rank (from 1), doc_id, score.

    Rare terms weigh more, and a term that a document repeats adds less each time.
    Only scores above 0 count, and of equal scores the smaller doc_id comes first.
    Rows that repeat an item_id, null too, are one query with the terms of all; a
    query without terms finds nothing.
    """
    spark = queries.sparkSession
    asked = queries.select("item_id", F.explode(_terms(F.col("text"))).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked = written(asked, "ranked_search")
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = -(-total // QUERY_TERMS)
    item = T.StructField("item_id", queries.schema["item_id"].dataType)
    found = spark.createDataFrame([], T.StructType([item, T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        starts = np.cumsum([0, *(len(r.terms) for r in rows)])
        terms, place = np.unique(np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64), return_inverse=True)
        # Both tables below have a row per distinct term or per query of this pass.
        counted = index.shards.select("terms", "counts").mapInArrow(_frequencies(terms), "term long, n long")
        frequency = np.zeros(len(terms))
        for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():
            frequency[r.term] = r.n
        weights = np.floor(1000 * np.log((2 * index.n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
        best = index.shards.mapInArrow(_best(terms[place], weights[place], starts, k), "query long, doc_id long, score long")
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], T.StructType([T.StructField("query", T.LongType()), item]))
        found = found.union(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
