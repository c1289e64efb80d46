"""Languages and boilerplate lines against plain versions that look at one text after another."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cardwatch.llm.boilerplate import boilerplate_lines, without_boilerplate
from cardwatch.llm.languages import WIDTH, fit_languages, gram_counts, language_of


def plain_grams(text: str) -> Counter:
    """Runs of one to three characters, with one gap (0) for whatever stands between letters."""
    codes = []
    for c in text:
        code = ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) if c.isalpha() else 0
        if code or (codes and codes[-1]):
            codes.append(code)
    return Counter(tuple(codes[i : i + n]) for n in (1, 2, 3) for i in range(len(codes) - n + 1))


def bucket(gram: tuple[int, ...]) -> int:
    mask, h = (1 << 64) - 1, 0
    for size, code in enumerate(gram, 1):
        h = (h + code + size) * 0x9E3779B97F4A7C15 & mask
        h ^= h >> 29
    return (h * 0xBF58476D1CE4E5B9 & mask) >> (64 - WIDTH.bit_length() + 1)


def plain_vector(text: str) -> Counter:
    counts = Counter()
    for gram, n in plain_grams(text).items():
        counts[bucket(gram)] += n
    return counts


def test_languages_match_a_plain_nearest_centroid(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet").where("text is not null and char_length(text) < 2000")
    model = fit_languages(docs.where("doc_id % 2 = 0"), per_language=60)
    rows = docs.where("doc_id % 20 = 1").select("text", language_of(F.col("text"), model).alias("found")).collect()
    assert len(rows) > 20
    for r in rows:
        vector = {i: math.sqrt(n) * model.weights[i] for i, n in plain_vector(r.text).items()}
        norm = math.sqrt(sum(x * x for x in vector.values())) or 1
        near = [sum(x * centroid[i] for i, x in vector.items()) / norm for centroid in model.centroids]
        assert math.isclose(r.found.similarity, max(near), abs_tol=1e-9)
        if sorted(near)[-1] - sorted(near)[-2] > 1e-9:
            assert r.found.language == model.languages[near.index(max(near))]


def test_gram_counts_match_plain_ones():
    texts = ["Hello, world! ÄÖ  12", "", "a", "...", "İstanbul — Straße"]
    counted = [row for _, counts, _ in gram_counts(pa.array(texts)) for row in counts]
    for text, row in zip(texts, counted, strict=True):
        assert {i: int(n) for i, n in enumerate(row) if n} == dict(plain_vector(text))


def test_boilerplate_matches_plain_counts(spark):
    # Made-up pages without near copies: each has words of its own, besides lines that some share.
    rng = random.Random(6)
    pages = []
    for i in range(300):
        shared = [f"line {k}" for k in range(12) if rng.random() < k / 40]
        own = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(30)) for _ in range(2)]
        pages.append((i, "\n".join(rng.sample(shared + own, len(shared) + 2)), f"host{i % 3}"))
    total, having = Counter(h for *_, h in pages), Counter((h, line) for _, t, h in pages for line in set(t.split("\n")))
    common = {key for key, n in having.items() if n >= 3 and n > 0.1 * total[key[0]]}
    assert 5 < len(common) < 36
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    assert boilerplate_lines(docs, "source").select(F.sum(F.size("lines"))).first()[0] == len(common)
    cleaned = {r.doc_id: r.text for r in without_boilerplate(docs).collect()}
    assert cleaned == {i: "\n".join(x for x in t.split("\n") if (h, x) not in common) for i, t, h in pages}
