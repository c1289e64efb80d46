"""Scoring texts with a word-pair language model kept as a weighted backoff automaton.

The automaton has a root and one state per word of the training texts.  A word
that followed the state's word in training has an arc of its own; any other
word is read by the failure arc, which leads to the root and has a weight, and
the root's arc.  One pass from left to right carries the state along and adds up
log-probabilities.  Counts are smoothed by a prior of ``PRIOR`` pseudo-words,
spread over the next words as the root does, so every state's weights sum to one.

The counts of a large corpus fit in no single task.  Texts are therefore taken
in chunks: each chunk asks for the corpus counts of its own words and pairs,
which are added up in parts by hash, and gets the automaton it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.packing import pack_wide, unpack_wide
from cardwatch.llm.tables import written
from cardwatch.llm.words import mix, word_hashes

PRIOR = 1000.0
CHUNK_TOKENS = 1_000_000
_END = np.uint64(0x5851F42D4C957F2D)
_PAIR_BITS = 48
"""Width of a pair's hash.  Words have 64 bits; a rare clash of two pairs only smooths their counts together."""

CHUNK = "chunk long, doc_ids array<long>, learn array<boolean>, sizes array<int>, vocabulary binary, tokens binary"


class Counts(NamedTuple):
    """Distinct words and pairs of a chunk by rising hash, and for each token the places of its word and pair.

    The first token of a text has no pair: its place is -1.
    """

    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    doc_ids, learn, sizes, tokens = [], [], [], []

    def chunk() -> pa.RecordBatch:
        vocabulary, place, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        row = {
            "chunk": (part << 32) + number, "doc_ids": sum(doc_ids, []), "learn": sum(learn, []),
            "sizes": np.concatenate(sizes).tolist(), "vocabulary": vocabulary[order].tobytes(), "tokens": pack_wide(rank[place]),
        }
        kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    for batch in batches:
        for words in word_hashes(batch.column("text")):
            count = np.diff(words.starts)
            doc_ids.append(batch.column("doc_id").slice(words.first, len(count)).to_pylist())
            learn.append(batch.column("learn").slice(words.first, len(count)).to_pylist())
            sizes.append(count + 1)
            tokens.append(np.insert(words.hashes, words.starts[1:], _END))
            if sum(map(len, tokens)) >= CHUNK_TOKENS:
                yield chunk()
                number += 1
                doc_ids, learn, sizes, tokens = [], [], [], []
    if tokens:
        yield chunk()


def _count(chunk: dict) -> Counts:
    sizes = np.array(chunk["sizes"])
    hashes = np.frombuffer(chunk["vocabulary"], np.uint64)
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    tokens = unpack_wide(chunk["tokens"]).astype(np.int64)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(sizes) - sizes] = False  # a text starts at the root, where only words are read
    at = np.flatnonzero(inner)
    both = mix(hashes[tokens[at - 1]] * np.uint64(0x9E3779B97F4A7C15) + hashes[tokens[at]]) >> np.uint64(64 - _PAIR_BITS)
    pairs, which = np.unique(both, return_inverse=True)
    pair = np.full(len(tokens), -1)
    pair[at] = which
    return Counts(hashes[order], place[tokens], pairs, pair)


def _requests(parts: int):
    """For each part of the hashes, a chunk's words and pairs in it, as gaps, and how often it would teach them."""

    def edges(hashes: np.ndarray, bits: int) -> np.ndarray:
        return np.append(np.searchsorted(hashes, np.array([(i << bits) // parts for i in range(parts)], np.uint64)), len(hashes))

    def cut(hashes: np.ndarray, times: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        spans = [slice(a, b) for a, b in zip(begin, end)]
        return [pack_wide(np.diff(hashes[s], prepend=np.uint64(0))) for s in spans], [pack_wide(times[s]) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                chunk = batch.slice(at, 1).to_pylist()[0]
                counts = _count(chunk)
                learn = np.repeat(chunk["learn"], chunk["sizes"])
                word_times = np.bincount(counts.word[learn], minlength=len(counts.words))
                pair = counts.pair[learn & (counts.pair >= 0)]
                pair_times = np.bincount(pair, minlength=len(counts.pairs))
                of_words, of_pairs = edges(counts.words, 64), edges(counts.pairs, _PAIR_BITS)
                some = np.flatnonzero(np.diff(of_words) + np.diff(of_pairs))  # parts that hold any of the chunk's
                columns = [
                    *cut(counts.words, word_times, of_words[some], of_words[some + 1]),
                    *cut(counts.pairs, pair_times, of_pairs[some], of_pairs[some + 1]),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int32()), pa.array([chunk["chunk"]] * len(some)), *(pa.array(c, pa.binary()) for c in columns)],
                    ["part", "chunk", "words", "word_times", "pairs", "pair_times"],
                )

    return run


def _totals(hashes: pa.ChunkedArray, times: pa.ChunkedArray) -> tuple[list[bytes], np.ndarray]:
    asked = [np.cumsum(unpack_wide(x.as_py()), dtype=np.uint64) for x in hashes]
    found, place = np.unique(np.concatenate(asked), return_inverse=True)
    taught = np.concatenate([unpack_wide(x.as_py()) for x in times])
    total = np.bincount(place, weights=taught, minlength=len(found)).astype(np.uint64)
    ends = np.cumsum([len(x) for x in asked])
    return [pack_wide(total[place[end - len(x) : end]]) for x, end in zip(asked, ends)], total


def _add_up(group: pa.Table) -> pa.Table:
    """Corpus counts of one part's words and pairs, for each chunk in the order in which it asked."""
    words, total = _totals(group["words"], group["word_times"])
    pairs, _ = _totals(group["pairs"], group["pair_times"])
    rest = [0] * (len(words) - 1)
    return pa.table(
        {
            "part": group["part"], "chunk": group["chunk"], "words": pa.array(words, pa.binary()), "pairs": pa.array(pairs, pa.binary()),
            "tokens": pa.array([int(total.sum()), *rest], pa.int64()), "types": pa.array([int((total > 0).sum()), *rest], pa.int64()),
        }
    )


def traverse(words: list[int], pairs: list[int], root: list[float], arcs: list[float], fail: list[float]) -> float:
    """Log-probability of one text: a single pass from the root that carries the state along.

    ``root[w]`` is the weight of the root's arc for a word, ``arcs[p]`` that of
    a pair's own arc (1 if there is none) and ``fail[w]`` that of the failure
    arc out of a word's state (1 if the automaton has no such state).
    """
    total, state = 0.0, -1
    for word, pair in zip(words, pairs):
        if state >= 0 and fail[state] <= 0:
            weight = arcs[pair]
            total += weight if weight <= 0 else fail[state] + root[word]
        else:
            total += root[word]
        state = word
    return total


def _score(n_tokens: int, n_types: int, prior: float):
    norm = n_tokens + 0.5 * (n_types + 1)

    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        out = {"doc_id": [], "learn": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for chunk in chunks.to_pylist():
            counts, sizes = _count(chunk), np.array(chunk["sizes"])
            order = np.argsort(totals["part"].to_numpy())
            times, pair_times = (
                np.concatenate([unpack_wide(totals[name][int(i)].as_py()) for i in order]).astype(float) for name in ("words", "pairs")
            )
            prob = (times + 0.5) / norm
            root = np.log10(prob)
            fail = np.where(times > 0, np.log10(prior / (times + prior)), 1)
            arcs = np.ones(len(pair_times))
            at = np.flatnonzero(counts.pair >= 0)
            at = at[pair_times[counts.pair[at]] > 0]
            pair, word, state = counts.pair[at], counts.word[at], counts.word[at - 1]
            arcs[pair] = np.minimum(np.log10((pair_times[pair] + prior * prob[word]) / (times[state] + prior)), 0)
            ends = np.cumsum(sizes)
            tables = root.tolist(), arcs.tolist(), fail.tolist()
            out["doc_id"] += chunk["doc_ids"]
            out["learn"] += chunk["learn"]
            out["n_tokens"] += sizes.tolist()
            out["n_known"] += np.add.reduceat((times[counts.word] > 0).astype(np.int64), ends - sizes).tolist()
            out["base_score"] += np.add.reduceat(root[counts.word], ends - sizes).tolist()
            out["score"] += [
                traverse(counts.word[a:b].tolist(), counts.pair[a:b].tolist(), *tables) for a, b in zip(ends - sizes, ends)
            ]
        kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return run


def score_texts(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Learn from the rows with ``learn`` and score all: columns doc_id, text and learn are needed.

    Returns one row per document: doc_id, learn, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability by single words) and score (by the automaton).  Null counts as
    an empty text, which has the end only, and a null ``learn`` as false.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    chunks = written(rows.mapInArrow(_chunks, CHUNK), "language_model")
    parts = max(chunks.count(), 1)
    asked = chunks.mapInArrow(_requests(parts), "part int, chunk long, words binary, word_times binary, pairs binary, pair_times binary")
    totals = written(
        asked.groupBy("part").applyInArrow(_add_up, "part int, chunk long, words binary, pairs binary, tokens long, types long"),
        "language_model",
    )
    n_tokens, n_types = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("types")).first())
    scored = (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(
            _score(n_tokens, n_types, prior),
            "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))
