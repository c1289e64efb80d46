"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import ranked_search
from cardwatch.llm.ranked_search import TERM, Packed, build_index, pack_blocks, search
from tests.llm.conftest import ODD


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Score all documents; ``docs`` and ``queries`` are (id, text) with unique ids."""
    bags = {i: Counter(found) for i, text in docs if (found := terms(text))}
    size = {i: sum(bag.values()) for i, bag in bags.items()}
    n, total, held = len(bags), sum(size.values()), Counter(t for bag in bags.values() for t in bag)
    out = []
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, bag in bags.items():
            length = 100 - 90 + 90 * size[i] * n // total
            score = sum(w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * length)) for t, w in weight.items() if t in bag)
            if score > 0:
                scores.append((-score, i))
        out += [(item, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_terms, query_terms", [(300, 40), (1_000_000, 1_000_000)])
def test_finds_what_scoring_all_documents_finds(spark, monkeypatch, shard_terms, query_terms):
    # Small shards and several passes, so that bounds, blocks and merging have work.
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") * min(int(rng.paretovariate(0.7)), 12)
    docs = [(i, ". ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(900)]
    docs += [(1000 + i, docs[i][1]) for i in range(100)]  # copies have equal scores
    queries = [(i, " ".join(word().upper() for _ in range(rng.randint(0, 9)))) for i in range(30)]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    out = search(build_index(table(docs, "doc_id").repartition(3)), table(queries, "item_id"), k=7)
    assert sorted(map(tuple, out.collect())) == expected(docs, queries, 7)


def test_odd_tables(spark, odd, empty):
    queries = spark.createDataFrame([(1, "two ONE"), (None, "word"), (2, None), (3, "?!"), (1, "два"), (1, "два")], "item_id long, text string")
    out = search(build_index(odd), queries).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.item_id or 0, r["rank"])):
        found.setdefault(r.item_id, []).append(r.doc_id)
    assert {i: sorted(ids) for i, ids in found.items()} == {None: [7], 1: [4, 4, 5, 6]} and len(ODD) == 9
    assert search(build_index(empty), queries).collect() == [] == search(build_index(odd), queries.limit(0)).collect()


def test_packed_blocks_come_back():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 200)
    values = rng.integers(0, 1 << 32, sizes.sum()) >> np.repeat(rng.integers(0, 32, 200), sizes)
    packed = Packed(pack_blocks(values, sizes), sizes)
    some = np.flatnonzero(rng.random(200) < 0.3)
    parts = np.split(values, np.cumsum(sizes)[:-1])
    assert packed.unpack(some).tolist() == np.concatenate([parts[i] for i in some]).tolist()
