"""Lookups over loaded tables: exact keywords, folded names, multi-valued
IDs, numeric ranges, word search and paging.

Each lookup is a filter over a searchable view. Scalar predicates
(``==``, ``isin``, ranges) reach the Parquet scan as pushed filters when
the view is read from a written table; array predicates use the
higher-order functions ``exists`` / ``array_contains`` and stay in the JVM.
Parameter lists are turned into literals (they are a handful of values
typed by a user, not data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarsnap.functions.keywords import cap_keyword, search_key
from scholarsnap.functions.text import tokens
from scholarsnap.session import run_dir
from scholarsnap.sinks.sorted import SortedTable

MAX_PAGE_SIZE = 10_000


def _distinct(values: Sequence[str]) -> list[str]:
    out: list[str] = []
    for v in values:
        if v not in out:
            out.append(v)
    return out


def lookup_exact(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose keyword or boolean ``column`` equals one of ``values``
    exactly (case and white space matter). Repeated values add no row."""
    vals = _distinct(list(values))
    if not vals:
        return df.limit(0)
    return df.where(F.col(column).isin(vals))


# Identifier fields that institutions and venues can be looked up by.
IDENTIFIERS = ("catalog", "wikidata", "wikipedia")


def lookup_identifiers(records: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """``(field, value, id, display_name)`` per record and identifier that
    equals one of ``values`` exactly, or per searchable identifier if none are
    given. Over-long identifiers never match; '' matches ''."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), cap_keyword(f).alias("value")) for f in IDENTIFIERS])
    found = records.select(F.inline(fields), "id", "display_name").where(F.col("value").isNotNull())
    if values is None:
        return found
    return found.where(F.col("value").isin([v for v in dict.fromkeys(values) if v is not None]))


def lookup_name(venues: DataFrame, term: str) -> DataFrame:
    """Venues whose folded display name or publisher equals the folded term;
    over-long values have no key and never match; padding matters."""
    key = search_key(F.lit(term))
    by_name = F.coalesce(F.col("name_key") == key, F.lit(False))
    by_pub = F.coalesce(F.col("publisher_key") == key, F.lit(False))
    matched = (
        F.when(by_name & by_pub, "both").when(by_name, "display_name").when(by_pub, "publisher")
    )
    return venues.where(by_name | by_pub).withColumn("matched", matched)


def works_citing(works: DataFrame, work: str) -> DataFrame:
    """Works whose references contain ``work``, with how often."""
    n = F.size(F.filter("referenced_works", lambda r: r == F.lit(work)))
    return works.where(F.array_contains("referenced_works", work)).select("id", n.cast("int").alias("n_times"))


def works_by_author(works: DataFrame, author: str) -> DataFrame:
    """Works with ``author`` among their authorships; ``position`` is the
    1-based index of the first such authorship, counting authorships whose
    author is null."""
    all_authors = F.transform("authorships", lambda a: a["author"]["id"])
    pos = F.array_position(all_authors, F.lit(author))
    return works.where(F.array_contains("author_ids", author)).select(
        "id", pos.cast("int").alias("position"), "publication_year"
    )


def works_by_institution(works: DataFrame, institution: str, author: str | None = None) -> DataFrame:
    """Works with an authorship affiliated with ``institution`` and, when
    given, ``author`` among their authors. The two conditions may hold in
    different authorships."""
    cond = F.array_contains("institution_ids", institution)
    if author is not None:
        cond = cond & F.array_contains("author_ids", author)
    return works.where(cond).select("id", "publication_year")


def works_by_concept(works: DataFrame, concept: str) -> DataFrame:
    """Works tagged with ``concept``; ``score`` is the greatest score among its
    tags with that ID."""
    tags = F.filter("concepts", lambda c: c["id"] == F.lit(concept))
    score = F.array_max(F.transform(tags, lambda c: c["score"]))
    return works.where(F.exists("concepts", lambda c: c["id"] == F.lit(concept))).select("id", score.alias("score"))


def concepts_under_ancestor(
    concepts: DataFrame, ancestor: str, min_level: int | None = None, max_level: int | None = None
) -> DataFrame:
    """Concepts listing ``ancestor`` in their stored ancestors, within the
    level bounds given (a null level fails any bound)."""
    cond = F.exists("ancestors", lambda a: a["id"] == F.lit(ancestor))
    cond = cond & range_condition(F.col("level"), min_level, max_level)
    return concepts.where(cond).select("id", "display_name", "level")


def range_condition(c: Column, lo=None, hi=None) -> Column:
    """Inclusive bounds for a filter; a null value fails any bound (the
    comparison is null, and a filter drops null) and passes when no bound is
    given. Plain comparisons reach the Parquet scan as pushed filters."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def filter_ranges(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Rows meeting every ``column: (lo, hi)`` bound (either may be None)."""
    cond = F.lit(True)
    for column, (lo, hi) in bounds.items():
        cond = cond & range_condition(F.col(column), lo, hi)
    return df.where(cond)


def match_text(df: DataFrame, text_columns: Sequence[str], query: str, mode: str = "any") -> DataFrame:
    """Records whose tokens contain at least one (``any``) or every (``all``)
    distinct query token; ``n_matched`` counts the distinct query tokens
    found. An empty query matches nothing."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    toks = F.array_distinct(F.flatten(F.array(*[tokens(F.col(c)) for c in text_columns])))
    wanted = F.array_distinct(tokens(F.lit(query)))
    n = F.size(F.array_intersect(toks, wanted))
    need = F.greatest(F.size(wanted), F.lit(1)) if mode == "all" else F.lit(1)
    return df.select("id", n.cast("int").alias("n_matched"), need.alias("need")).where("n_matched >= need").drop("need")


def _order() -> list[Column]:
    return [F.col("cited_by_count").desc_nulls_last(), F.col("id").asc()]


def page_by_number(works: DataFrame, page_size: int, page: int) -> DataFrame:
    """Page ``page`` (0-based) of works ordered by citation count (nulls
    last), then ID. The first pages are a top-k; deeper ones are read from a
    ranking that is stored first. For many pages, store one with ``rank_works``
    and read them with ``ranked_page``."""
    _check_page_size(page_size)
    start = page * page_size
    works = works.select("id", "cited_by_count")
    if start + page_size > MAX_PAGE_SIZE:
        ranking = rank_works(works, run_dir(works.sparkSession, "ranked-works"))
        return ranked_page(ranking, page_size, page)
    rows = works.orderBy(*_order()).offset(start).limit(page_size)
    w = Window.orderBy(*_order())
    return rows.withColumn("rank", (F.row_number().over(w) + F.lit(start)).cast("bigint")).select(
        "rank", "id", "cited_by_count"
    )


def rank_works(works: DataFrame, path: str) -> SortedTable:
    """The order of all works, stored at ``path`` for reading any page."""
    return SortedTable(works.sparkSession, path).write(works.select("id", "cited_by_count"), _order())


def ranked_page(ranking: SortedTable, page_size: int, page: int) -> DataFrame:
    """Page ``page`` (0-based) of a stored ranking, from the files that hold
    it."""
    _check_page_size(page_size)
    rows = ranking.slice(page * page_size + 1, (page + 1) * page_size)
    return rows.select("rank", "id", "cited_by_count")


def link_works(works: DataFrame, path: str) -> SortedTable:
    """Every link of the works to other records, stored by target at ``path``:
    ``(target, kind, id, n_times, position, score, publication_year)``.

    ``kind`` is 'work', 'author', 'institution' or 'concept'; a work's links of
    one kind to one target are one row with their number, the first position
    (from 1, of authorships for authors and institutions) and the greatest
    score."""

    def link(kind: str, target: Column, at: Column, score: Column | None = None) -> Column:
        score = F.lit(None).cast("double") if score is None else score.cast("double")
        return F.struct(F.lit(kind).alias("kind"), target.alias("target"), at.alias("at"), score.alias("score"))

    authors = F.transform("authorships", lambda a, at: link("author", a["author"]["id"], at))
    institutions = F.transform("authorships", lambda a, at: F.transform(a["institutions"], lambda i: link("institution", i["id"], at)))
    concepts = F.transform("concepts", lambda c, at: link("concept", c["id"], at, c["score"]))
    references = F.transform("referenced_works", lambda w, at: link("work", w, at))
    institutions = F.flatten(F.filter(institutions, lambda of_one: of_one.isNotNull()))
    links = F.concat(*[F.coalesce(part, F.array()) for part in (references, authors, institutions, concepts)])
    rows = works.select("id", "publication_year", F.inline(links)).where(F.col("target").isNotNull())
    rows = rows.groupBy("target", "kind", "id").agg(
        F.count(F.lit(1)).cast("int").alias("n_times"),
        (F.min("at") + 1).alias("position"),
        F.max("score").alias("score"),
        F.first("publication_year").alias("publication_year"),
    )
    # A target of very many works fills several parts, as the order goes on.
    return SortedTable(works.sparkSession, path).write(rows, [F.col(c) for c in ("target", "kind", "id")], "target")


def page_after(works: DataFrame, page_size: int, last_count: int | None, last_id: str) -> DataFrame:
    """The ``page_size`` works after the key ``(last_count, last_id)`` in the
    same order, for deep pages. ``rank`` adds the number of works ordered
    before the key, counted by one aggregate."""
    _check_page_size(page_size)
    cnt, wid = F.col("cited_by_count"), F.col("id")
    if last_count is None:
        after = cnt.isNull() & (wid > F.lit(last_id))
        before_or_at = cnt.isNotNull() | (wid <= F.lit(last_id))
    else:
        after = cnt.isNull() | (cnt < F.lit(last_count)) | ((cnt == F.lit(last_count)) & (wid > F.lit(last_id)))
        before_or_at = (cnt > F.lit(last_count)) | ((cnt == F.lit(last_count)) & (wid <= F.lit(last_id)))
    base = works.select("id", "cited_by_count")
    offset = base.where(before_or_at).count()
    rows = base.where(after).orderBy(*_order()).limit(page_size)
    w = Window.orderBy(*_order())
    return rows.withColumn("rank", (F.row_number().over(w) + F.lit(offset)).cast("bigint")).select(
        "rank", "id", "cited_by_count"
    )


def _check_page_size(k: int) -> None:
    if not 1 <= k <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must be within 1..{MAX_PAGE_SIZE}")
