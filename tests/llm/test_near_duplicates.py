"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import near_duplicates as nd
from cardwatch.llm.jobs import document_near_duplicates
from cardwatch.llm.words import word_hashes

SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows: list[tuple], percent: int) -> dict:
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    owners: dict = {}
    for i, s in sets.items():
        for x in s:
            owners.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in owners[x] if j > i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_rows(seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    rows = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(12):
            copy = [w if rng.random() > 0.02 else word() for w in base]
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(copy)))
    odd = ["", None, " \t\n", "one", "ONE", "two words", "Two  Words", "É a b c d", "é a b c d", "x " * 30000]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_all_pairs(spark, percent, monkeypatch):
    rows = made_up_rows()
    out = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_blocks_lose_no_link():
    rows = [r for r in made_up_rows(3) if r[1]]
    table = lambda pick: pa.table(
        {"rep": [i for i, _ in pick], "block": [i % 2 for i, _ in pick], "text": [t for _, t in pick], "set_a": set_keys(pick)}
    )

    def set_keys(pick):
        keys = []
        for words in word_hashes(pa.array([t for _, t in pick])):
            for first, text, elements in nd.distinct_shingles(words, 5):
                n = min(nd.TEXTS_AT_ONCE, len(words.starts) - 1 - first)
                keys += nd._set_hash(elements, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]), 1).tolist()
        return keys

    def groups(tables):
        root = {i: i for i, _ in rows}
        for t in tables:
            for a, b in zip(*nd._links(5, 80)(t).to_pydict().values()):
                x, y = root[a], root[b]
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
        return root

    even, uneven = [r for r in rows if r[0] % 2 == 0], [r for r in rows if r[0] % 2]
    want = {i: c for i, (_, c) in brute_force(rows, 80).items()}
    assert groups([table(even), table(uneven), table(rows)]) == want


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA + ", rep string, component string, text2 int")
    assert nd.near_duplicate_groups(empty).collect() == []
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "a B c d e f"), (None, None)]
    clash = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as rep", "2 as component_id", "3 as bands")
    out = sorted(map(tuple, nd.near_duplicate_groups(clash).collect()), key=str)
    assert out == sorted([(None, 2, None, True), (5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (None, 0, None, True)], key=str)


def test_documents_match_all_pairs(spark, root):
    data = f"{root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()]
    out = document_near_duplicates(spark, data).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(docs, 85)
