"""Token ids in compact files: frequency-ranked, in variable-length bytes, with control bytes apart.

A file is a Parquet part whose rows are blocks of whole documents.  In a block
the ids are numbered by frequency, so that frequent ones take one byte.  Every
number takes 1 to 4 bytes of ``data``; ``control`` holds the sizes, four to a
byte.  A reader finds all sizes by one table lookup and never has to branch.
"""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Collection, Iterator
from itertools import repeat
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.packing import pack, unpack
from cardwatch.llm.tables import running_total

BLOCK_IDS = 1 << 20
"""A block closes once it has this many ids; a document is never split."""
REMEMBERED = 1_250_000
"""Words whose ids a worker keeps before it starts over."""
WORDS_AT_ONCE = 5000
TEXT_BYTES = 2 << 20
"""Texts are encoded in runs of about this many bytes; each distinct word of a run is looked up once."""
MARKS = string.punctuation

SCHEMA = "part int, block int, doc_ids array<long>, sizes array<int>, ranked binary, control binary, data binary"


def _block(part: int, number: int, doc_ids: list, sizes: list[int], every: np.ndarray) -> pa.RecordBatch:
    count = np.bincount(every)
    order = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
    rank = np.zeros(len(count), np.uint32)
    rank[order] = np.arange(len(order))
    control, data = pack(rank[every])
    columns = [part], [number], [doc_ids], [sizes], [order.astype("<u4").tobytes()], [control], [data]
    kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()
    names = ["part", "block", "doc_ids", "sizes", "ranked", "control", "data"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _is_letters(word: str) -> bool:
    # A few letters turn into a letter and a combining mark, which would join punctuation after it.
    return word.isalpha() and (word.isascii() or normalize("NFC", word.lower()).isalpha())


class WordTokenizer:
    """Encodes texts word by word, each word once, for tokenizers that never join words across a space."""

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end_id = end_id
        # Ids that can only be the last of a word, if the tokenizer marks word ends.
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.forget()

    def forget(self) -> None:
        # The ids of word n are ids[bounds[n]:bounds[n + 1]].
        self.words: dict[str, int] = {}
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end id, and how many each text has."""
        texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.ignores_case else texts)
        found = split.flatten().dictionary_encode()
        ids, counts = self.ids_of(self.numbers(found.dictionary.to_numpy(zero_copy_only=False))[found.indices.to_numpy()])
        ends = np.append(0, np.cumsum(counts))[split.offsets.to_numpy()[1:]]
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The numbers of some distinct words, after learning the new ones."""
        if len(self.words) > REMEMBERED:
            self.forget()
        numbers = self.known(words)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self.learn(words[new].tolist())
            numbers[new] = self.known(words[new])
        return numbers

    def known(self, words: Collection[str]) -> np.ndarray:
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some known words in a row, and how many each word has."""
        begin = self.bounds[numbers]
        counts = self.bounds[numbers + 1] - begin
        at = np.repeat(begin - np.cumsum(counts) + counts, counts)
        at += np.arange(len(at))
        return self.ids[at], counts

    def learn(self, words: list[str]) -> None:
        """Find the ids of some words.

        Punctuation after a word of letters has tokens of its own, so such a word's
        ids are those of its two parts.
        """
        marked = {w: (stem, w[len(stem) :]) for w in words if w[-1:] in MARKS and _is_letters(stem := w.rstrip(MARKS))}
        single = {w for w in words if w not in marked}
        single.update(part for parts in marked.values() for part in parts if part not in self.words)
        letters = [w for w in single if _is_letters(w)]
        others = list(single.difference(letters))
        runs = [letters[at : at + WORDS_AT_ONCE] for at in range(0, len(letters), WORDS_AT_ONCE)]
        self.remember([*letters, *others], [*map(self.together, runs), self.alone(others)])
        ids, counts = self.ids_of(self.known([part for parts in marked.values() for part in parts]))
        self.remember(list(marked), [(ids, counts.reshape(-1, 2).sum(axis=1))])

    def remember(self, words: list[str], found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate([counts for _, counts in found]))])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])

    def together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters alone: they go in one text, which is cut at the word ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self.alone(words)

    def alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)


_tokenizers: dict[tuple[str, int], WordTokenizer] = {}


def _tokenizer(definition: str, end_id: int) -> WordTokenizer:
    # One per worker process, so that the words it remembers serve all its tasks.
    key = definition, end_id
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition, end_id)
    return _tokenizers[key]


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + TEXT_BYTES, side="right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text, each document closed by ``end_id``, in ascending doc_id order.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space and
    parts words from punctuation after them.
    Null counts as an empty text; a null doc_id comes first.  The files replace
    nothing: ``path`` must not exist.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(tokenizer, end_id), TaskContext.get().partitionId()
        number, room, doc_ids, sizes, ids = 0, BLOCK_IDS, [], [], []
        for some in _text_runs(batches):
            run_ids, run_sizes = encoder.encode(some.column("text"))
            run_docs, ends = some.column("doc_id").to_pylist(), np.cumsum(run_sizes)
            doc, at = 0, 0
            while doc < len(ends):
                # Up to the document that fills the block, or all that are left.
                last = min(int(np.searchsorted(ends, at + room)) + 1, len(ends))
                end = int(ends[last - 1])
                doc_ids += run_docs[doc:last]
                sizes += run_sizes[doc:last].tolist()
                ids.append(run_ids[at:end])
                room -= end - at
                doc, at = last, end
                if room <= 0:
                    yield _block(part, number, doc_ids, sizes, np.concatenate(ids))
                    number, room, doc_ids, sizes, ids = number + 1, BLOCK_IDS, [], [], []
        if ids:
            yield _block(part, number, doc_ids, sizes, np.concatenate(ids))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy(F.col("doc_id").asc_nulls_first())
    rows.mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path)


def read_token_ids(block: dict) -> np.ndarray:
    """All ids of one block of a token file."""
    return np.frombuffer(block["ranked"], "<u4")[unpack(block["control"], block["data"], sum(block["sizes"]))]


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, sizes = read_token_ids(block), np.array(block["sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - n : end].astype("<u4").tobytes()) for n, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * len(sizes), pa.int32()), pa.array([block["block"]] * len(sizes), pa.int32()),
                        pa.array(block["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
                    ],
                    ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(SCHEMA).parquet(path)
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    before = running_total(blocks.select("part", "block", length.alias("ids")), [], "part", [F.col("block")], "ids", "before")
    found = blocks.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "block"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
