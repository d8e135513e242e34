"""Language of texts from unigram models over a public piece vocabulary.

Each language has a probability for every piece of the vocabulary. A word can
be cut into pieces in many ways; a forward pass adds up the probabilities of
all of them. A text's score in a language is the product over its words.

Words are runs of letters, in lower case. Runs of more than ``LONGEST_WORD``
letters are scored in parts of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import hash_sums, range_hashes, text_blocks

LONGEST_WORD = 32
UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
_MARK = 0x2581  # begins a word in the vocabulary
_UNSEEN = 1e-7  # probability of a letter that no piece covers


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def word_ranges(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of all words, and the first word of each text (with the
    end of the last one)."""
    known = np.zeros(int(points.max(initial=0)) + 1, bool)
    present = np.flatnonzero(np.bincount(points, minlength=1)) if len(known) < 1 << 17 else np.unique(points)
    known[[p for p in present.tolist() if chr(p).isalpha()]] = True
    letter = np.concatenate([[False], known[points], [False]])
    begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    # Words that go on over the end of a text, or for too long, are cut.
    cuts = starts[1:-1][letter[starts[1:-1]] & letter[starts[1:-1] + 1]] if len(starts) > 2 else starts[:0]
    begin, end = np.sort(np.append(begin, np.unique(cuts))), np.sort(np.append(end, np.unique(cuts)))
    parts = np.maximum(1, -(-(end - begin) // LONGEST_WORD))
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(begin, parts) + part * LONGEST_WORD
        end = np.minimum(np.repeat(end, parts), begin + LONGEST_WORD)
    return begin, end, np.searchsorted(begin, starts)


@dataclass
class LanguageModel:
    """``chances[piece, language]`` of pieces in the order of their hashes."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    longest: int

    def word_scores(self, points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-probabilities of words by language, over all segmentations."""
        lengths = end - begin + 1
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = begin[order], lengths[order]
        # Each word in a row of its own, after the mark that begins it.
        first = np.cumsum(lengths) - lengths
        rows = np.full(lengths.sum(), _MARK, np.uint32)
        inner = np.ones(len(rows), bool)
        inner[first] = False
        rows[inner] = points[np.repeat(begin - first - 1, lengths)[inner] + np.flatnonzero(inner)]
        sums = hash_sums(rows)
        width = int(lengths.max(initial=1))
        forward = np.zeros((width + 1, len(begin), len(self.languages)))
        forward[0] = 1
        for stop in range(1, width + 1):
            words = int(np.searchsorted(-lengths, -stop, side="right"))  # those that long
            total = forward[stop - 1, :words] * _UNSEEN
            for size in range(1, min(stop, self.longest) + 1):
                at = first[:words] + stop - size
                sought = range_hashes(sums, at, at + size)
                place = np.minimum(np.searchsorted(self.hashes, sought), len(self.hashes) - 1)
                found = np.flatnonzero(self.hashes[place] == sought)
                total[found] += forward[stop - size, found] * self.chances[place[found]]
            forward[stop, :words] = total
        scores = np.empty((len(begin), len(self.languages)))
        scores[order] = np.log(forward[lengths, np.arange(len(begin))])
        return scores

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of texts by language, and their word counts."""
        scores, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for lo, hi, points, starts in text_blocks(pc.utf8_lower(pc.fill_null(texts, ""))):
            begin, end, first = word_ranges(points, starts)
            counts[lo:hi] = np.diff(first)
            full = lo + np.flatnonzero(np.diff(first))
            if len(full):
                _, sample, word = np.unique(range_hashes(hash_sums(points), begin, end), return_index=True, return_inverse=True)
                of_words = self.word_scores(points, begin[sample], end[sample])[word]
                scores[full] = np.add.reduceat(of_words, first[full - lo], axis=0)
        return scores, counts

    def predict(self, text: Column) -> Column:
        """A struct of ``language`` and ``score``, its posterior probability
        when all languages are equally likely. Texts without letters, and all
        texts if nothing was learned, are ``und`` with score 0."""
        model = self

        @F.arrow_udf("struct<language: string, score: double>")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array([*model.languages, UNKNOWN], object)
            for texts in batches:
                if not model.languages:
                    best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                else:
                    scores, counts = model.text_scores(texts)
                    best = np.where(counts > 0, scores.argmax(axis=1), len(model.languages))
                    score = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1) * (counts > 0)
                columns = [pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
                yield pa.StructArray.from_arrays(columns, ["language", "score"])

        return predicted.asNondeterministic()(text)  # not to be run again for each field


def language_sample(documents: DataFrame, per_language: int, key: str = "doc_id") -> DataFrame:
    """``(text, lang)`` of about ``per_language`` documents of each language,
    chosen by a hash of key and text."""
    documents = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = documents.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(key, F.length("text")), F.lit(1_000_003)) / 1_000_003
    return documents.join(F.broadcast(shares), "lang").where(place < F.col("_share")).select("text", "lang")


def fit_language(examples: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Piece probabilities from ``examples`` (``text``, ``lang``), a bounded
    sample. ``vocabulary`` is the path of a SentencePiece model, on the
    machine that calls this."""
    with open(vocabulary or default_vocabulary(), "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = "".join(c if c.isalpha() else " " for c in text.lower())
                own = counts.setdefault(lang, np.zeros(pieces.get_piece_size(), np.int64))
                own += np.bincount(np.array(pieces.encode(words), np.int64), minlength=len(own))
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(own[used])], ["lang", "piece", "n"])

    counted = examples.select("text", "lang").mapInArrow(count, "lang string, piece long, n long")
    rows = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(rows["lang"]))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    usable = [i for i, name in enumerate(names) if name.lower() == name and name.lstrip("▁").isalpha() or name == "▁"]
    counts = np.full((len(names), len(languages)), 0.1)
    np.add.at(counts, (rows["piece"], [languages.index(lang) for lang in rows["lang"]]), rows["n"])
    chances = counts[usable] / counts[usable].sum(axis=0)
    ends = np.cumsum([len(names[i]) for i in usable])
    points = np.frombuffer("".join(names[i] for i in usable).encode("utf-32-le"), np.uint32)
    hashes = range_hashes(hash_sums(points), np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    return LanguageModel(languages, hashes[order], chances[order], max(len(names[i]) for i in usable))
