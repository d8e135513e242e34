"""Packing tokenised documents into sequences of one length.

A document longer than a sequence fills as many as it can; what is left of it,
and every shorter document, waits in a pool. A sequence takes those waiting
pieces whose lengths add up closest to its capacity: subset sums are a bitset,
one bit a sum, that every length shifts and joins, and going back through its
states tells how often each length is used. If nothing adds up exactly, one more
piece is cut to fill the sequence.

Every task packs the documents of its partition while it reads them, so no
document moves. The last pieces of a partition, too few for a whole sequence,
fill ones whose lengths are powers of two: none needs padding.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Waiting tokens of a task from which it fills sequences, down to half of them.
POOL_TOKENS = 1 << 22
# Characters of texts that are tokenised at once, and of words that stay known.
TEXT_CHARS = 1 << 21
WORD_CHARS = 1 << 23
WORDS_AT_ONCE = 1 << 14
# Not the apostrophe, which may begin a token, nor what special tokens hold.
MARK_AFTER_LETTER = r"([A-Za-z])([!-&(-/:;=?@\[-`{}~])"
# Tokens of the pieces that a task hands over at once.
OUTPUT_TOKENS = 1 << 20


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokens:
    """Tokens of texts, word by word: the tokenizer never joins characters
    across white space, nor a letter with a mark after it, so each distinct
    word is tokenised once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def _of(self, words: list[str]) -> list[bytes]:
        """32-bit tokens of each word."""
        new = [word for word in words if word not in self.known]
        for first in range(0, len(new), WORDS_AT_ONCE):
            some = new[first : first + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(word) + 1 for word in some)])
            cuts = np.searchsorted([begin for begin, _ in found.offsets], begins)
            tokens = np.array(found.ids, np.uint32)
            self.known.update((word, tokens[i:j].tobytes()) for word, i, j in zip(some, cuts[:-1], cuts[1:]))
            self.chars += int(begins[-1])
        return [self.known[word] for word in words]

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The tokens of each text with the end of the document. A null text
        is empty."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + TEXT_CHARS, side="right")))
            yield from self._block(texts.slice(first, last - first))
            first = last

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self.chars > WORD_CHARS:
            self.known, self.chars = {}, 0
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), MARK_AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        tokens = self._of(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        flat = np.frombuffer(b"".join(tokens), np.uint32)
        begins = np.cumsum(lengths) - lengths
        order = coded.indices.to_numpy(zero_copy_only=False)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        for begin, end in zip(offsets[:-1], offsets[1:]):
            parts = [_gathered(flat, begins, lengths, order[at : min(end, at + TEXT_CHARS)]) for at in range(begin, end, TEXT_CHARS)]
            yield np.concatenate([*parts, np.array([END_OF_DOCUMENT], np.uint32)])


@lru_cache(1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The words that earlier tasks of this Python process have met."""
    return WordTokens(vocabulary)


def _gathered(flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that ``order`` names, one after the other."""
    sizes = lengths[order]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[order] - ends + sizes, sizes)
    return flat[places]


def closest_fill(counts: dict[int, int], lengths: Sequence[int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to
    ``capacity`` without exceeding it. ``lengths`` are those with a count, in
    ascending order; long ones are preferred."""
    within = (1 << capacity + 1) - 1
    reached, steps = 1, []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        left, times = min(counts[length], capacity // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & within
            left, times = left - times, times * 2
        if reached >> capacity:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return dict(taken)


class Pool:
    """Pieces of documents that wait for a sequence, by length."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        """``piece``: key, start, tokens, tokens of the document."""
        length = len(piece[2])
        if not self.pieces[length]:
            insort(self.lengths, length)
        self.pieces[length].append(piece)
        self.tokens += length

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths.remove(length)
        self.tokens -= length
        return piece

    def _chosen(self, capacity: int) -> dict[int, int]:
        """The closest fill with the longest piece that fits, or if that isn't
        exact, the closest one of all."""
        counts = {length: len(self.pieces[length]) for length in self.lengths}
        fitting = bisect_right(self.lengths, capacity)
        if fitting:
            longest = self.lengths[fitting - 1]
            counts[longest] -= 1
            others = self.lengths if counts[longest] else [n for n in self.lengths if n != longest]
            taken = closest_fill(counts, others, capacity - longest)
            taken[longest] = taken.get(longest, 0) + 1
            if sum(length * n for length, n in taken.items()) == capacity:
                return taken
            counts[longest] += 1
        return closest_fill(counts, self.lengths, capacity)

    def fill(self, capacity: int) -> Iterator[tuple]:
        """Pieces of exactly ``capacity`` tokens, which must be waiting."""
        for length, times in self._chosen(capacity).items():
            for _ in range(times):
                yield self.take(length)
                capacity -= length
        while capacity:
            key, start, tokens, size = self.take(self.lengths[-1])
            if len(tokens) > capacity:
                self.add((key, start + capacity, tokens[capacity:], size))
            yield key, start, tokens[:capacity], size
            capacity -= min(capacity, len(tokens))


def packed(documents: Iterator[tuple[object, np.ndarray]], capacity: int, pool_tokens: int) -> Iterator[list[tuple]]:
    """Sequences of pieces (key, start, tokens, tokens of the document) that
    hold every token of ``documents`` once."""
    pool = Pool()
    for key, tokens in documents:
        whole = len(tokens) // capacity * capacity
        for start in range(0, whole, capacity):
            yield [(key, start, tokens[start : start + capacity], len(tokens))]
        if whole < len(tokens):
            pool.add((key, whole, tokens[whole:].copy(), len(tokens)))
        if pool.tokens >= pool_tokens:
            while pool.tokens >= max(capacity, pool_tokens // 2):
                yield list(pool.fill(capacity))
    while pool.tokens:
        yield list(pool.fill(min(capacity, 1 << pool.tokens.bit_length() - 1)))


def pack_documents(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Sequences of ``capacity`` tokens made of the documents' texts, one row
    per piece: ``key``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (32-bit little-endian numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (tokens of the sequence before it).

    A document ends with the token ``END_OF_DOCUMENT``, so a null or empty text
    gives one token. Rows with equal or null keys are documents of their own.
    Texts of any length are taken whole. ``capacity`` must be a power of two;
    only the last sequences of a partition are shorter, powers of two as well."""
    vocabulary = vocabulary or default_vocabulary()
    key_ddl = f"key {df.schema[key].dataType.simpleString()}"
    schema = f"{key_ddl}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(vocabulary)
        # Sequences are numbered within the partition, whose number is above.
        first = TaskContext.get().partitionId() << 40
        key_type: list[pa.DataType] = []

        def documents() -> Iterator[tuple[pa.Scalar, np.ndarray]]:
            for batch in batches:
                key_type[:] = [batch.schema.field(0).type]
                yield from zip(batch.column(0), words.documents(batch.column(1)))

        def rows() -> Iterator[tuple]:
            for number, pieces in enumerate(packed(documents(), capacity, POOL_TOKENS), first):
                offset = 0
                for name, start, tokens, size in pieces:
                    yield name.as_py(), start, len(tokens), tokens.astype("<u4").tobytes(), size, number, offset
                    offset += len(tokens)

        for some in _grouped(rows(), lambda row: row[2], OUTPUT_TOKENS):
            types = [*key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    pieces = df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, schema)
    return pieces.withColumnRenamed("key", key)


def _grouped(rows: Iterator[tuple], size: Callable[[tuple], int], limit: int) -> Iterator[list[tuple]]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held
