"""SentencePiece encoding and decoding with a streaming Viterbi search.

The models are of the byte-pair kind: the right pieces of a text are those that
merging its best-ranked neighbours again and again would leave.  Every prefix
of a text has exactly one such last piece, and whether a piece may follow
another depends on these two alone.  So the search keeps one backpointer per
position, as Viterbi does, and needs those of the last few positions only.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.llm.words import kept_helper

GAP = "▁"
"""Stands for a space inside pieces."""
_LETTER = r"[^\W\d_¹²³]"
UNITS = [
    (f"{GAP}*{_LETTER}+|{GAP}*(?:(?!{_LETTER})[^{GAP}\n])+|{GAP}+|\n", f"[^{GAP}]{GAP}|\n|{_LETTER}(?!{_LETTER}).|(?!{_LETTER})[^{GAP}]{_LETTER}"),
    (f"{GAP}+[^{GAP}\n]*|[^{GAP}\n]+|\n", f"[^{GAP}]{GAP}|\n"),
    ("(?s).+", "$^"),
]
"""Ways to cut a text into units, finest first, each with what a piece must not hold for the cuts to be safe.

Pieces of spaces alone may hold several of them.
"""
REMEMBERED = 50_000
"""From so many words on, a worker forgets those that it hasn't used since the last time."""
TEXTS_AT_ONCE = 1000
SHORT = 24
"""Words up to this many characters are searched side by side; longer ones one by one, with a moving window."""
WORDS_AT_ONCE = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Text pieces with their ids and ranks (low merges first), and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes_of: list[bytes]
    byte_ids: list[int]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair SentencePiece model with byte fallback; the encoder itself isn't used."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, ranks, surface, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            surface.append(bytes([value]))
        elif model.is_control(i):
            surface.append(b"")
        elif model.is_unknown(i):
            surface.append(" ⁇ ".encode())
        else:
            ids[piece], ranks[piece] = i, -model.get_score(i)
            surface.append(piece.replace(GAP, " ").encode())
    return Vocabulary(ids, ranks, surface, byte_ids)


class PieceTable:
    """The same search for many short words at once: position by position, over columns of characters."""

    def __init__(self, pieces: list[str], follows: Callable[[str, str], bool]):
        self.pieces, self.follows = pieces, follows
        self.length = np.array([len(p) for p in pieces], np.int64)
        self.longest = min(int(self.length.max(initial=1)), SHORT)
        self.power = np.multiply.accumulate(np.array([1] + [_MIX] * self.longest, np.uint64))
        hashes = np.zeros(len(pieces), np.uint64)
        for size in range(1, self.longest + 1):
            at = np.flatnonzero(self.length == size)
            if len(at):
                hashes[at] = self.prefixes([pieces[i] for i in at], size)[size]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.some = np.zeros(1 << 20, bool)  # tells most strings that are no piece at one look
        self.some[hashes * _MIX >> np.uint64(44)] = True
        # What is known of pairs of neighbours: the pair and, in the last bit, whether they fit.
        self.pairs = np.full(1 << 20, np.iinfo(np.uint64).max, np.uint64)

    @staticmethod
    def prefixes(words: list[str], width: int) -> np.ndarray:
        """Hashes of all prefixes, one row per length."""
        letters = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        out = np.zeros((width + 1, len(words)), np.uint64)
        for i in range(width):
            out[i + 1] = out[i] * _MIX + letters[:, i] + np.uint64(1)
        return out

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each right piece may follow its left one; -1 on the left is the start of the word."""
        pair = (left + 1).astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) << np.uint64(1)
        slot = pair * _MIX >> np.uint64(44)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> np.uint64(1) != pair >> np.uint64(1))
        if len(new):
            found, place = np.unique(pair[new], return_inverse=True)
            names = self.pieces
            fits = [
                self.follows(names[(p >> 32) - 1] if p >> 32 else "", names[(p & 0xFFFFFFFF) >> 1]) for p in found.tolist()
            ]
            known[new] = pair[new] | np.array(fits, np.uint64)[place]
            self.pairs[slot[new]] = known[new]
        return (known & np.uint64(1)).astype(bool)

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words in a row, and how many each has; ``words`` must go from long to short.

        A word with a character that no piece holds has none.
        """
        size = np.array([len(w) for w in words])
        width = int(size[0])
        prefix = self.prefixes(words, width)
        last = np.full((width + 1, len(words)), -1, np.int64)  # the piece that ends each prefix
        spelled = np.zeros(len(words), bool)
        for end in range(1, width + 1):
            open_words = np.arange(np.searchsorted(-size, -end, side="right"))
            for more in range(min(end, self.longest), 0, -1):
                key = prefix[end, open_words] - prefix[end - more, open_words] * self.power[more]
                maybe = np.flatnonzero(self.some[key * _MIX >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, key[maybe]), len(self.hashes) - 1)
                hit = self.hashes[at] == key[maybe]
                maybe, piece = maybe[hit], self.order[at[hit]]
                word = open_words[maybe]
                fits = self.fit(last[end - more, word], piece)
                last[end, word[fits]] = piece[fits]
                open_words = np.delete(open_words, maybe[fits])
                if not len(open_words):
                    break
            spelled[open_words] = True
        # Walk back from the ends; the last piece of a word goes to the last column.
        out = np.full((len(words), width), -1, np.int64)
        going, at = np.flatnonzero(~spelled), size[~spelled]
        column = width
        while len(going):
            column -= 1
            piece = last[at, going]
            out[going, column] = piece
            at = at - self.length[piece]
            going, at = going[at > 0], at[at > 0]
        return out[out >= 0], (out >= 0).sum(axis=1)


class Encoder:
    """Encodes and decodes texts with one vocabulary; answers for frequent words are remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.longest = max(map(len, vocabulary.ids), default=1)
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in vocabulary.ids.items()}
        # Finds all pieces that end at a character, the longest first; each knows which ones it may follow.
        self.pieces = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.pieces.add_word(piece, (len(piece) - 1, piece, {}))
        self.pieces.make_automaton()
        self.table = PieceTable(list(vocabulary.ids), self.follows)
        self.grown: dict[str, tuple[list, list] | None] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.last: tuple[pa.Array, pa.Array] | None = None
        self.unit = re.compile(next(pattern for pattern, joined in UNITS if not any(re.search(joined, p) for p in vocabulary.ids)))

    def growth(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows out of its first and of its last character, as (rank, part) lists.

        None if merging the characters of the piece doesn't lead to it.
        """
        if piece in self.grown:
            return self.grown[piece]
        parts, ranks = list(piece), self.v.ranks
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], inf))
            if parts[best] + parts[best + 1] not in ranks:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        found = None
        if len(parts) == 1:
            found = [(-1.0, piece)], [(-1.0, piece)]
        elif len(parts) == 2 and piece in ranks:
            whole = [(ranks[piece], piece)]
            found = self.growth(parts[0])[0] + whole, self.growth(parts[1])[1] + whole
        self.grown[piece] = found
        return found

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can come after ``left``, that is, no merge would join parts of both."""
        if (ends := self.growth(left) if left else ([], [])) is None or (begins := self.growth(right)) is None:
            return False
        ends, begins, i, j = ends[1], begins[0], 0, 0
        while left:
            across = self.v.ranks.get(ends[i][1] + begins[j][1], inf)
            next_left = ends[i + 1][0] if i + 1 < len(ends) else inf
            next_right = begins[j + 1][0] if j + 1 < len(begins) else inf
            # Of equal merges the leftmost comes first.
            if across < next_left and across <= next_right and across < inf:
                return False
            if next_left == next_right == inf:
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        return True

    def search(self, text: str) -> list[str]:
        """The pieces of ``text``; each is settled as soon as no later character can change it."""
        longest, window = self.longest, 4 * self.longest
        last = [""]  # last[i]: the piece that ends the prefix up to done + i
        found: list[str] = []
        done = 0  # where the settled pieces end
        next_end = 0
        for end, (more, piece, fits) in self.pieces.iter(text):
            if end < next_end:
                continue  # the piece that ends here is found
            while end > next_end:  # no piece holds these characters
                last.append(text[next_end])
                next_end += 1
            left = last[end - more - done]
            fit = fits.get(left)
            if fit is None:
                fit = fits[left] = self.follows(left, piece)
            if not fit:
                continue
            last.append(piece)
            next_end += 1
            if next_end - done > window:
                # Later pieces start within the window, so what all its paths share is settled.
                paths = {next_end - i for i in range(longest)}
                while len(paths) > 1:
                    at = max(paths)
                    paths.remove(at)
                    paths.add(at - len(last[at - done]))
                settled = paths.pop()
                if settled > done:
                    found += self.trace(last, settled - done)
                    del last[: settled - done]
                    done = settled
        last += text[next_end:]
        return found + self.trace(last, len(last) - 1)

    @staticmethod
    def trace(last: list[str], end: int) -> list[str]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= len(out[-1])
        return out[::-1]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of some words: those known from before come along, the others are searched for."""
        known, older, packed = self.words, self.older, self.packed
        short = []
        for word in words.difference(known):
            ids = older.get(word)
            if ids is not None:
                known[word] = ids
            elif len(word) <= SHORT and "\0" not in word:
                short.append(word)
            else:
                known[word] = self.searched(word)
        short.sort(key=len, reverse=True)
        ids = np.array(list(self.v.ids.values()), np.int32)
        for at in range(0, len(short), WORDS_AT_ONCE):
            some = short[at : at + WORDS_AT_ONCE]
            pieces, counts = self.table.search(some)
            data, ends = ids[pieces].tobytes(), np.cumsum(4 * counts).tolist()
            begin = 0
            for word, end in zip(some, ends):
                known[word] = data[begin:end] if end > begin else self.searched(word)
                begin = end

    def searched(self, word: str) -> bytes:
        return b"".join([self.packed.get(piece) or self.spelled(piece) for piece in self.search(word)])

    def spelled(self, character: str) -> bytes:
        return array("i", [self.v.byte_ids[b] for b in character.encode()]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; none for null and for an empty text."""
        split = [self.unit.findall(GAP + t.replace(" ", GAP)) if t else [] for t in texts]
        self.learn(set().union(*split))
        found = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if len(self.words) >= REMEMBERED:
            self.words, self.older = {}, self.words
        return found

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as a list array.

        Spark asks for the same batch again for every Python function that takes
        the ids, so the last answer is kept.
        """
        if self.last is None or not self.last[0].equals(texts):
            self.last = None
            ids, ends = bytearray(), [0]
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for found in self.encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist()):
                    ids += found
                    ends.append(len(ids) // 4)
            self.last = texts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return self.last[1]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.v.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_pieces(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of each whole text as array<int>; null and empty texts have none."""
    key = hash(tuple(vocabulary.ids))

    def run(texts: pa.Array) -> pa.Array:
        return kept_helper(key, lambda: Encoder(vocabulary)).encode_column(texts)

    return F.arrow_udf(run, "array<int>")(text)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece ids; null gives null.

    A text comes back as it was, but for U+2581, which comes back as a space.
    """
    surface = vocabulary.bytes_of

    def run(column: pa.Array) -> pa.Array:
        out = []
        values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        for i, valid in enumerate(column.is_valid()):
            part = values[offsets[i] : offsets[i + 1]].tolist()
            out.append(b"".join(map(surface.__getitem__, part)).decode("utf-8", "replace")[1:] if valid.as_py() else None)
        return pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(ids)
