"""Rebuild abstract text from a word -> positions index.

The index is a ``map<string, array<int>>``. Each (word, position) pair is
placed by position; pairs at an equal position keep the order of their words
in the index; gaps close up and words are joined by one space.

Each pair becomes a struct whose first field packs ``position * 2^31 +
entry index`` into one ``long``, so that ``sort_array`` orders pairs with a
single primitive comparison per step (the packed values are unique, so the
word is never compared). No lambda refers to anything but its own
variables: when the optimizer substitutes an expensive expression for the
index column (a JSON parse, say), it is still evaluated once per row, not
once per word. Both numbers are ints, so every pair fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry indexes occupy the low bits of a packed pair.
_INDEX_BITS = 31
_INDEX_SPAN = 1 << _INDEX_BITS


def resolve_repeated_keys(index: Column) -> Column:
    """A map parsed from a JSON object that repeats a key keeps every entry;
    a JSON parser keeps the key at its first place with its last value. This
    returns the map with that rule applied: entries sorted by key and place
    put the first and the last of each key next to another key's."""
    keys = F.map_keys(index)
    has_repeat = F.size(F.array_distinct(keys)) < F.size(keys)
    entries = F.transform(
        F.map_entries(index), lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"), e["value"].alias("value"))
    )
    # Values may be maps, which have no order, so only key and place compare.
    entries = F.array_sort(entries, lambda a, b: _compare(a["key"], b["key"], _compare(a["at"], b["at"])))
    n = F.size(entries)
    none = F.array(F.lit(None).cast("string"))
    sorted_keys = F.transform(entries, lambda e: e["key"])
    before = F.concat(none, F.slice(sorted_keys, 1, n - 1))
    after = F.concat(F.slice(sorted_keys, 2, n), none)
    firsts = F.filter(F.arrays_zip(entries.alias("e"), before.alias("other")), _differs)
    lasts = F.filter(F.arrays_zip(entries.alias("e"), after.alias("other")), _differs)
    resolved = F.array_sort(
        F.transform(
            F.arrays_zip(firsts.alias("first"), lasts.alias("last")),
            lambda p: F.struct(
                p["first"]["e"]["at"].alias("at"),
                p["first"]["e"]["key"].alias("key"),
                p["last"]["e"]["value"].alias("value"),
            ),
        ),
        lambda a, b: _compare(a["at"], b["at"]),
    )
    unique = F.map_from_arrays(F.transform(resolved, lambda e: e["key"]), F.transform(resolved, lambda e: e["value"]))
    return F.when(has_repeat, unique).otherwise(index)


def _compare(a: Column, b: Column, equal: Column | None = None) -> Column:
    return F.when(a < b, -1).when(a > b, 1).otherwise(F.lit(0) if equal is None else equal)


def _differs(pair: Column) -> Column:
    return ~pair["e"]["key"].eqNullSafe(pair["other"])


def rebuild_abstract(index: Column | str) -> Column:
    """Abstract text from an inverted index with unique keys; null for a
    null or empty index, '' when every position list is empty."""
    idx = F.col(index) if isinstance(index, str) else index
    pairs = F.flatten(
        F.transform(
            F.map_entries(idx),
            lambda e, i: F.transform(
                F.filter(F.coalesce(e["value"], F.array().cast("array<int>")), lambda p: p.isNotNull()),
                lambda p: F.struct(
                    (p.cast("long") * F.lit(_INDEX_SPAN) + i.cast("long")).alias("at"), e["key"].alias("word")
                ),
            ),
        )
    )
    words = F.transform(F.sort_array(pairs), lambda x: x["word"])
    return F.when(idx.isNotNull() & (F.size(idx) > 0), F.array_join(words, " "))
