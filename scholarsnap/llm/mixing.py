"""Mixing sources to target weights.

A source's target is its weight's share of all words, at most ``max_copies``
times its own. Within a source long documents get fewer copies on average, so
that a few of them don't stand for the whole: one of 16 times the length half as
many. The whole copies of that average are certain. The rest of it is the
probability of one more copy, for which Pareto order sampling draws: documents
are ranked by random odds divided by their inclusion odds, and the first ones are
taken until the next would exceed the missing words; then the largest documents
that fit fill the gap. Rows alike in key, source and size, such as repeated ones
and those without a key, share a rank; where not all of them fit, as many as do
are taken.

The ranks of a source are summed in buckets first. Only the bucket in which the
sample ends is looked at row by row, so no task gets a whole source.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
BUCKETS = 1 << 12
SEED = 17
# Documents are alike in length if it has as many binary digits; with each digit
# more, the average number of copies falls by this factor.
LENGTHS = 64
FADING = 2**-0.25
# Share of a target that needn't be filled up.
TOLERANCE = 1e-3


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3) -> dict[str | None, float]:
    """Words that each source gives to the mix. Sources take the weights in
    turn by the order of their names, null last; what a source can't give is
    shared among the others by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    given: dict[str | None, float] = {}
    open_, rest = set(names), float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weight[name] for name in open_)
        full = {name for name in open_ if unit * weight[name] > max_copies * sizes[name]}
        if not full:
            return given | {name: unit * weight[name] for name in open_}
        given |= {name: float(max_copies * sizes[name]) for name in full}
        open_ -= full
        rest -= sum(max_copies * sizes[name] for name in full)
    return given


def average_copies(words: dict[int, int], target: float, max_copies: int = 3) -> list[float]:
    """How often a mix takes a document of each length on average, so that
    ``words`` (by length) add up to ``target``."""
    copies = [0.0] * LENGTHS
    open_, rest = sorted(length for length, n in words.items() if n), target
    while open_:
        unit = rest / sum(words[length] * FADING**length for length in open_)
        # The shortest ones get the most, so they reach the limit first.
        if unit * FADING ** open_[0] < max_copies:
            for length in open_:
                copies[length] = unit * FADING**length
            break
        copies[open_[0]] = float(max_copies)
        rest -= max_copies * words[open_.pop(0)]
    return copies


def _length(size: Column) -> Column:
    """Binary digits of a document's size, less one; those of an empty one
    count as one."""
    return F.length(F.bin(F.greatest(size, F.lit(1)))) - 1


def _rank(key: str) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1. It depends on
    the key, the source and the size only."""
    chance = (F.shiftrightunsigned(F.xxhash64(key, "source", "size", F.lit(SEED)), 11) + 0.5) * 2.0**-53
    included = F.get("_chances", _length(F.col("size")))
    odds = chance * (1 - included)
    return odds / (odds + (1 - chance) * included)


def _planned(df: DataFrame, plan: pa.Table) -> DataFrame:
    """``df`` beside its source's line of the plan."""
    lines = F.broadcast(df.sparkSession.createDataFrame(plan))
    return df.join(lines, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _lines(rows: list[dict]) -> pa.Table:
    numbers = ("source_size", "target", "_missing", "_bucket", "_cut", "_gap")
    lists = ("_wholes", "_chances", "_fillers")
    columns = [("_source", pa.string()), *((name, pa.float64()) for name in numbers), *((name, pa.list_(pa.float64())) for name in lists)]
    return pa.Table.from_pylist(rows, pa.schema([*columns, ("_parts", pa.map_(pa.float64(), pa.int64()))]))


def mixing_plan(sized: DataFrame, key: str, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3) -> pa.Table:
    """How the mix takes documents, a line for each source, from ``sized``
    (``key``, ``source``, ``size``), which is read several times.

    Only numbers of sources are collected; there are as many as a list of
    weights can serve."""
    words: dict[str | None, dict[int, int]] = {}
    for name, length, size in sized.groupBy("source", _length(F.col("size"))).agg(F.sum("size")).collect():
        words.setdefault(name, {})[length] = size
    sums = {name: sum(of_source.values()) for name, of_source in words.items()}
    wanted = targets(sums, weights, max_copies)
    plan = {}
    for name, of_source in words.items():
        copies = average_copies(of_source, wanted[name], max_copies)
        wholes = [float(int(n)) for n in copies]
        missing = max(0.0, wanted[name] - sum(wholes[length] * n for length, n in of_source.items()))
        plan[name] = {"_source": name, "source_size": sums[name], "target": wanted[name], "_wholes": wholes}
        plan[name] |= {"_chances": [n - whole for n, whole in zip(copies, wholes)], "_missing": missing}
        plan[name] |= {"_cut": -1.0, "_bucket": -1.0, "_gap": missing, "_fillers": [], "_parts": {}}

    def ranked() -> DataFrame:
        rows = _planned(sized.where("size > 0"), _lines(list(plan.values()))).where("_missing >= 1")
        rows = rows.where(F.get("_chances", _length(F.col("size"))) > 0)
        return rows.withColumn("_rank", _rank(key)).withColumn("_of", F.floor(F.col("_rank") * BUCKETS).cast("double"))

    in_order = Window.partitionBy("source")
    sums_of = ranked().groupBy("source", "_missing", "_of").agg(F.sum("size").alias("_words"))
    upto = sums_of.withColumn("_upto", F.sum("_words").over(in_order.orderBy("_of")))
    for row in upto.where("_upto > _missing AND _upto - _words <= _missing").collect():
        plan[row["source"]] |= {"_bucket": row["_of"], "_cut": row["_of"] / BUCKETS, "_gap": row["_missing"] - row["_upto"] + row["_words"]}

    def take(source: str | None, rank: float, size: int, rows: int) -> None:
        """Takes as many of the rows of one rank as fit."""
        line = plan[source]
        fitting = min(rows, int(line["_gap"] // size))
        if fitting == rows:
            line["_fillers"].append(rank)
        elif fitting:
            line["_parts"][rank] = fitting
        line["_gap"] -= fitting * size

    last = ranked().where("_of = _bucket").groupBy("source", "_gap", "_rank", "size").agg(F.count("*").alias("_rows"))
    upto = last.withColumn("_upto", F.sum(F.col("size") * F.col("_rows")).over(in_order.orderBy("_rank", "size")))
    for row in upto.where("_upto > _gap AND _upto - size * _rows <= _gap").collect():
        plan[row["source"]] |= {"_cut": row["_rank"], "_gap": row["_gap"] - row["_upto"] + row["size"] * row["_rows"]}
        take(row["source"], row["_rank"], row["size"], row["_rows"])

    while True:
        fitting = ranked().where((F.col("_gap") > F.col("target") * TOLERANCE) & (F.col("size") <= F.col("_gap")))
        fitting = fitting.where((F.col("_rank") >= F.col("_cut")) & ~F.array_contains("_fillers", F.col("_rank")))
        best = fitting.groupBy("source").agg(F.max(F.struct("size", "_rank")).alias("best")).collect()
        if not best:
            break
        ranks = F.broadcast(sized.sparkSession.createDataFrame([row["best"]["_rank"] for row in best], "double").toDF("_best"))
        alike = fitting.join(ranks, F.col("_rank") == F.col("_best")).groupBy("source", "_rank", "size").count()
        for row in alike.collect():
            take(*row)
    return _lines(list(plan.values()))


def with_copies(sized: DataFrame, plan: pa.Table, key: str, order: Column | None = None) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often
    the mix takes the document. Where only some of the rows alike in key,
    source and size fit, the first by ``order`` are taken."""
    rows = _planned(sized, plan).withColumn("_rank", _rank(key))
    drawn = (F.col("size") > 0) & (F.get("_chances", _length(F.col("size"))) > 0) & (F.col("_missing") >= 1) & ((F.col("_rank") < F.col("_cut")) | F.array_contains("_fillers", F.col("_rank")))
    rows = rows.withColumn("_drawn", drawn)
    if any(plan["_parts"].to_pylist()):
        part = F.try_element_at("_parts", F.col("_rank"))
        alike = Window.partitionBy("source", "_rank").orderBy(F.lit(0) if order is None else order)
        some = rows.where(part.isNotNull()).withColumn("_drawn", F.row_number().over(alike) <= part)
        rows = rows.where(part.isNull()).unionByName(some)
    rows = rows.withColumn("copies", F.get("_wholes", _length(F.col("size"))).cast("int") + F.col("_drawn").cast("int"))
    rows = rows.withColumn("source_size", F.col("source_size").cast("long"))
    return rows.drop("_wholes", "_chances", "_missing", "_bucket", "_cut", "_gap", "_fillers", "_parts", "_rank", "_drawn")


def mix(df: DataFrame, sized: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often it takes
    each. ``sized`` holds ``key``, ``source`` and ``size`` of all of them."""
    plan = mixing_plan(sized, key)
    rows = df.select(F.struct("*").alias("_row"), key, F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    taken = with_copies(rows, plan, key, F.xxhash64(F.col("_row")[text])).where("copies > 0")
    return taken.select(*[F.col("_row")[name].alias(name) for name in df.columns if name != "copies"], "copies")
