"""Language identification by the nearest of several centroids per language.

A text becomes a vector of character 1-, 2- and 3-gram frequencies over its
letters, hashed to a fixed width, weighted by inverse document frequency and
scaled to length one.  Each language's sampled vectors are clustered on the
sphere, and a text gets the language of the centroid with the largest cosine.
A text much less similar to it than that language's texts of like length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import written
from cardwatch.llm.words import text_bytes

WIDTH = 4096
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20

LENGTHS = [16, 32, 64, 128, 256, 512]
"""Letters at which the next length class starts: the fewer letters, the less similar a text is to its language."""
BEGINNINGS = [14, 28, 56, 112, 224, 448]
"""Characters of a text's beginnings that stand for short texts of its language, one inside each class but the last."""
LOW = 0.01
SURE = 128
"""Letters from which distance counts in full; a shorter text may lie far off by its choice of words alone."""

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Centroids (one row each) with their languages, and the weight of each dimension.

    ``usual`` has for each centroid and length class the similarity that all
    but ``LOW`` of the language's own texts reach.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    usual: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    # Lower-case code point of every letter; 0 for all other characters.
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def gram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-gram counts of some texts at a time: the first text, counts by text, letters by text."""
    if len(texts) == 0:
        return
    raw, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1
        last = min(max(last, first + 1), first + TEXTS_AT_ONCE, len(texts))
        part = raw[offsets[first] : offsets[last]]
        yield first, *_count(part, offsets[first : last + 1] - offsets[first])
        first = last


def _count(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(bounds) - 1
    points = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[bounds]
    text = np.repeat(np.arange(n), np.diff(at))
    code = _letters()[points[: len(text)]]
    letters = np.bincount(text[code > 0], minlength=n)
    # One gap stands for any run of characters that are not letters.
    keep = code > 0
    keep[1:] |= (code[:-1] > 0) & (text[1:] == text[:-1])
    code, text = code[keep].astype(np.uint64), text[keep]
    counts = np.zeros(n * WIDTH)
    shift = np.uint64(64 - WIDTH.bit_length() + 1)
    gram = np.zeros(len(code), np.uint64)
    for size in range(1, 4):
        if len(code) < size:
            break
        gram = (gram[: len(code) - size + 1] + code[size - 1 :] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
        same = text[: len(gram)] == text[size - 1 :]
        bucket = ((gram * np.uint64(0xBF58476D1CE4E5B9)) >> shift).astype(np.int64)
        counts += np.bincount((text[: len(gram)] * WIDTH + bucket)[same], minlength=n * WIDTH)
    return counts.reshape(n, WIDTH), letters


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means from well-spread starting rows; returns at most ``k`` unit centroids."""
    chosen = [0]
    best = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(best)))
        best = np.maximum(best, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = unit_rows(np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)]))
    return centroids


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit_rows(np.sqrt(counts) * weights)


def _vectors(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and numbers of letters of the texts that have letters."""
    parts = [(_weighted(c[l > 0], weights), l[l > 0]) for _, c, l in gram_counts(texts)]
    return np.concatenate([np.zeros((0, WIDTH)), *(v for v, _ in parts)]), np.concatenate([np.zeros(0, int), *(l for _, l in parts)])


def usual_similarity(texts: pa.Array, weights: np.ndarray, clusters: int) -> np.ndarray:
    """Per length class, what all but ``LOW`` of one half of the texts reach with centroids of the other half.

    A class without texts takes the value of the next shorter one, and 0 if there is none.
    """
    learned, _ = _vectors(texts.take(pa.array(np.arange(0, len(texts), 2))), weights)
    others = texts.take(pa.array(np.arange(1, len(texts), 2)))
    usual = np.zeros(len(LENGTHS) + 1)
    if len(learned):
        known = cluster(learned, clusters)
        parts = [_vectors(t, weights) for t in (others, *(pc.utf8_slice_codeunits(others, 0, n) for n in BEGINNINGS))]
        near = np.concatenate([(v @ known.T).max(axis=1) for v, _ in parts])
        length = np.searchsorted(LENGTHS, np.concatenate([l for _, l in parts]), side="right")
        for i in range(len(usual)):
            usual[i] = np.quantile(near[length == i], LOW) if (length == i).any() else usual[max(i - 1, 0)]
    return usual


def fit_languages(labelled: DataFrame, per_language: int = 500, clusters: int = 4, seed: int = 1) -> LanguageModel:
    """Learn from columns text and lang; rows with a null lang or without letters teach nothing.

    ``per_language`` bounds the sample: each language gives about that many
    texts, picked by a hash of the text, so the same rows give the same model.
    The model holds ``clusters`` centroids per language, whatever the input size.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    # One row per language, written so that the join below knows how small it is.
    share = written(rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")), "languages")
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = written(rows.join(share, "lang").where(draw < F.col("share")).select("lang", "text"), "languages")

    def document_frequency(group: pa.Table) -> pa.Table:
        seen, n = np.zeros(WIDTH), 0
        for chunk in group["text"].chunks:
            for _, counts, letters in gram_counts(chunk):
                seen += (counts > 0).sum(axis=0)
                n += int((letters > 0).sum())
        return pa.table({"n": [n], "seen": [seen.tolist()]})

    found = sample.groupBy("lang").applyInArrow(document_frequency, "n long, seen array<double>").collect()
    n = sum(r.n for r in found)
    if not n:
        return LanguageModel([], np.zeros((0, WIDTH)), np.ones(WIDTH), np.zeros((0, len(LENGTHS) + 1)))
    weights = np.log((1 + n) / (1 + np.sum([r.seen for r in found], axis=0))) + 1

    def centroids(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        vectors, _ = _vectors(texts, weights)
        if not len(vectors):
            return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.list_(pa.float64())), "usual": pa.array([], pa.list_(pa.float64()))})
        found = cluster(vectors, clusters)
        usual = usual_similarity(texts, weights, clusters).tolist()
        return pa.table({"lang": [group["lang"][0].as_py()] * len(found), "centroid": found.tolist(), "usual": [usual] * len(found)})

    rows = sorted(sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid array<double>, usual array<double>").collect())
    return LanguageModel([r.lang for r in rows], np.array([r.centroid for r in rows]), weights, np.array([r.usual for r in rows]))


def language_of(text: Column, model: LanguageModel, share: float = 0.7) -> Column:
    """Struct column for ``text``: language, similarity (0 to 1), accepted.

    ``language`` is ``und`` with similarity 0 if the text is null or has no
    letter.  ``accepted`` is false for those, and for texts whose
    similarity is below ``share`` of what is usual for the language's texts of
    like length; texts of fewer than ``SURE`` letters need less, in proportion.
    Equal similarities go to the language that sorts first.
    """
    kind = pa.struct([("language", pa.string()), ("similarity", pa.float64()), ("accepted", pa.bool_())])

    def classify(texts: pa.Array) -> pa.Array:
        names, best, enough = [], [], []
        for _, counts, letters in gram_counts(texts):
            near = _weighted(counts, model.weights) @ model.centroids.T if model.languages else np.zeros((len(counts), 1))
            at = near.argmax(axis=1)
            known = (letters > 0) & bool(model.languages)
            names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(at, known)]
            best.append(np.where(known, np.clip(near.max(axis=1), 0, 1), 0))
            if model.languages:
                usual = model.usual[at, np.searchsorted(LENGTHS, letters, side="right")]
                known &= best[-1] >= share * usual * np.minimum(letters / SURE, 1)
            enough.append(known)
        score = np.concatenate(best) if best else np.zeros(0)
        accepted = np.concatenate(enough) if enough else np.zeros(0, bool)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted, pa.bool_())], fields=list(kind))

    # Spark would call a deterministic function twice, for the filter on ``accepted`` and for the rows left, in two workers a task.
    return F.arrow_udf(classify, "language string, similarity double, accepted boolean").asNondeterministic()(text)
