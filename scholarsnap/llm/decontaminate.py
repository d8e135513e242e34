"""Benchmark passages in a training corpus.

A task builds the suffix array of its shard of the corpus, over words, and
looks up every suffix of the benchmark by binary search: word after word, the
range of corpus suffixes that agree so far narrows. The array is sorted only as
deep as some benchmark suffix still matches. Where a range outlasts the window
length, all its suffixes are verbatim matches, and the depth at which the last
range closes is the longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .marks import unpacked
from .storage import stored

# Benchmark characters that are sent to the tasks at once; more take more passes.
BLOCK_CHARS = 1 << 26
# Bytes of text in one suffix array.
SHARD_BYTES = 1 << 23
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
RESULT = "struct<n_words: long, spans: array<struct<start: long, stop: long>>, items: array<string>, longest: long>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all other characters
    beyond ASCII."""
    return (text or "").encode().translate(_WORDS).split()


@dataclass
class Passages:
    """Benchmark items as word numbers, and their suffixes that are long
    enough to hold a window."""

    numbers: dict[bytes, int]
    words: np.ndarray
    names: list[str]
    item: np.ndarray  # of each suffix
    start: np.ndarray
    stop: np.ndarray  # end of the suffix's item
    window: np.ndarray  # words to match: an item shorter than a window counts whole


def passages(items: list[tuple[str, str | None]], window: int) -> Passages:
    numbers: dict[bytes, int] = {}
    words: list[int] = []
    rows = []
    for n, (_, text) in enumerate(items):
        begin = len(words)
        words.extend(numbers.setdefault(w, len(numbers) + 1) for w in words_of(text))
        need = min(window, len(words) - begin)
        rows.extend((n, i, len(words), need) for i in range(begin, len(words) - need + 1) if need)
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return Passages(numbers, np.array([*words, 0], np.int64), [name for name, _ in items], *columns)


def search(shard: list[bytes], wanted: Passages) -> list[dict]:
    """Words, matched word ranges, items and longest match of each text."""
    number = wanted.numbers.get
    texts = [text.translate(_WORDS).split() for text in shard]
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(counts + 1)])  # a zero after each text
    ids = np.zeros(first[-1] + 1, np.int64)
    for begin, words in zip(first, texts):
        ids[begin : begin + len(words)] = [number(w, 0) for w in words]
    covered = np.zeros(len(ids) + 1, np.int64)
    longest = np.zeros(len(texts), np.int64)
    items: list[set[int]] = [set() for _ in texts]

    # A corpus suffix can match if it begins with enough known words.
    gaps = np.flatnonzero(ids == 0)
    known = gaps[np.searchsorted(gaps, np.arange(len(ids)))] - np.arange(len(ids))
    suffixes = np.flatnonzero(known >= wanted.window.min(initial=1 << 60))
    rank = np.zeros(len(suffixes), np.int64)
    live, live_rank = np.arange(len(wanted.start)), np.zeros(len(wanted.start), np.int64)
    depth, base, widest = 0, len(wanted.numbers) + 1, wanted.window.max(initial=0)
    while len(live) and len(suffixes):
        keys = rank * base + ids[np.minimum(suffixes + depth, len(ids) - 1)]
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        sought = live_rank * base + wanted.words[wanted.start[live] + depth]
        low, high = np.searchsorted(keys, sought), np.searchsorted(keys, sought, side="right")
        live, low, high = (x[high > low] for x in (live, low, high))
        depth += 1
        for low_, high_, items_ in _ranges(live, low, high, wanted, depth):
            found = suffixes[low_:high_]
            np.add.at(covered, found, 1)
            np.add.at(covered, found + depth, -1)
            for text in np.unique(np.searchsorted(first, found, side="right") - 1):
                items[text].update(items_)
        rank = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        live_rank = rank[low]
        inside = np.zeros(len(suffixes) + 1, np.int64)
        complete = wanted.window[live] <= depth
        np.add.at(inside, low[complete], 1)
        np.add.at(inside, high[complete], -1)
        matched = suffixes[np.cumsum(inside[:-1]) > 0]
        longest[np.searchsorted(first, matched, side="right") - 1] = depth
        np.add.at(inside, low[~complete], 1)
        np.add.at(inside, high[~complete], -1)
        inside = np.cumsum(inside[:-1]) > 0
        suffixes, rank = suffixes[inside], rank[inside]
        more = wanted.start[live] + depth < wanted.stop[live]
        live, live_rank = live[more], live_rank[more]
        if depth == widest and len(live):
            longer = ~_go_on_before(ids, suffixes, rank, live, live_rank, wanted)
            live, live_rank = live[longer], live_rank[longer]

    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    own = np.searchsorted(begins, first)
    return [
        {
            "n_words": int(counts[i]),
            "spans": [{"start": int(a - first[i]), "stop": int(b - first[i])} for a, b in zip(begins[j:k], ends[j:k])],
            "items": [wanted.names[n] for n in sorted(items[i])],
            "longest": int(longest[i]),
        }
        for i, (j, k) in enumerate(zip(own[:-1], own[1:]))
    ]


def _go_on_before(ids, suffixes, rank, live, live_rank, wanted: Passages) -> np.ndarray:
    """Benchmark suffixes that are preceded by the same word as all corpus
    suffixes they match. They only repeat the end of longer matches, so a
    passage of any length is followed from its first word alone."""
    groups = np.flatnonzero(np.diff(rank, prepend=-1))
    before = np.where(suffixes > 0, ids[suffixes - 1], 0)
    least, greatest = np.minimum.reduceat(before, groups), np.maximum.reduceat(before, groups)
    first_of_item = np.diff(wanted.item, prepend=-1) != 0
    own = np.where(first_of_item, -1, wanted.words[wanted.start - 1])[live]
    group = np.searchsorted(rank[groups], live_rank)
    return (least[group] == own) & (greatest[group] == own)


def _ranges(live, low, high, wanted: Passages, depth: int) -> Iterator[tuple[int, int, set[int]]]:
    """Ranges in which a whole window has just matched, with the items that
    hold that window."""
    now = wanted.window[live] == depth
    if not now.any():
        return
    low, high, item = low[now], high[now], wanted.item[live[now]]
    order = np.argsort(low, kind="stable")
    starts = np.flatnonzero(np.diff(low[order], prepend=-1))
    for group in np.split(order, starts[1:]):
        yield low[group[0]], high[group[0]], set(item[group].tolist())


def _search_column(wanted: Passages) -> Column:
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ("items", pa.list_(pa.string())),
            ("longest", pa.int64()),
        ]
    )

    @F.arrow_udf(RESULT)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, shard, size = [], [], 0
            for text in pc.fill_null(texts, "").cast(pa.binary()):
                shard.append(text.as_py())
                size += len(shard[-1])
                if size >= SHARD_BYTES:
                    rows += search(shard, wanted)
                    shard, size = [], 0
            yield pa.array(rows + search(shard, wanted), kind)

    return matches.asNondeterministic()  # not to be run again for a filter


def _merged(a: Column, b: Column) -> Column:
    """Matches of one text in two parts of a benchmark."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans,
        F.array().cast("array<struct<start: long, stop: long>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["stop"], s["stop"]).alias("stop"),
            )),
        )).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(
        a["n_words"].alias("n_words"),
        joined.alias("spans"),
        F.array_union(a["items"], b["items"]).alias("items"),
        F.greatest(a["longest"], b["longest"]).alias("longest"),
    )


def find_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 10,
    item: str = "item_id",
    block_chars: int = BLOCK_CHARS,
    name: str = "matches",
) -> DataFrame:
    """``df`` with a struct: the text's number of words, the word ranges
    inside a benchmark passage of ``window`` words (or inside a whole shorter
    item), the items, and the longest verbatim match in words.

    Null texts have no words; long texts are searched whole. The benchmark's size is measured first: what
    exceeds ``block_chars`` is searched in further passes over the corpus."""
    benchmark = benchmark.select(F.col(item).cast("string").alias("name"), F.col("text").alias("text"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // block_chars
    for n in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == n)
        wanted = passages([tuple(row) for row in part.orderBy("name", "text").collect()], window)
        found = _search_column(wanted)(F.col(text))
        if n:
            df = stored(df.withColumn("_found", found), "searched-texts")
            df = df.withColumn(name, _merged(F.col(name), F.col("_found"))).drop("_found")
        else:
            df = df.withColumn(name, found)
    return df


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """``df`` without the rows that hold a benchmark passage."""
    rows = df.select(F.struct("*").alias("record"), F.col(text).alias("text"))
    found = find_passages(rows, benchmark, "text", window)
    return found.where(F.size("matches.spans") == 0).select(*unpacked("record", df))
