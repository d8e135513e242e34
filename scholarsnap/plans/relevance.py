"""The most relevant records for each of many text queries (BM25).

A query is answered from the records that hold its rarest word and from the answer
to its other words: a record without the rarest word can't be among the best unless
it is among the best for the others. So frequent words are looked at once for all
queries that end in the same ones, and not again for each query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarsnap.functions.text import tokens
from scholarsnap.operators.joins import checked_broadcast
from scholarsnap.session import written

# How soon repeats of a word stop counting, and how far long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Scores that agree to so many decimals are ties.
DECIMALS = 6
# Records and word lists that a task compares at a time.
SHARD_RECORDS, BLOCK_LISTS = 50_000, 500_000


def _best_of_shard(records: pd.DataFrame, lists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` records for each word list, of those that hold its first word.

    ``records`` has ``id``, ``words`` (numbers) and ``parts``, what each word adds to
    a score; ``lists`` has ``list`` and ``words``, the rarest first."""
    found: list[tuple] = []
    if len(records) and len(lists):
        records = records.sort_values("id", na_position="first", ignore_index=True)
        words, parts = np.concatenate(records["words"].to_numpy()), np.concatenate(records["parts"].to_numpy())
        places = np.repeat(np.arange(len(records)), records["words"].str.len())
        order = np.argsort(words, kind="stable")
        known, starts = np.unique(words[order], return_index=True)
        held = dict(zip(known.tolist(), zip(np.split(places[order], starts[1:]), np.split(parts[order], starts[1:]))))
        for number, wanted in zip(lists["list"], lists["words"]):
            if wanted[0] not in held:
                continue
            holders, first = held[wanted[0]]
            scores = np.zeros(len(holders))
            # From the last word on, so that lists with the same end agree to the last bit.
            for word in wanted[:0:-1]:
                if word in held:
                    others, adds = held[word]
                    at = np.minimum(np.searchsorted(others, holders), len(others) - 1)
                    scores += np.where(others[at] == holders, adds[at], 0.0)
            scores += first
            if len(holders) > k:
                ranks = np.rint(scores * 10**DECIMALS).astype("int64") * len(records) - holders
                best = np.argpartition(ranks, -k)[-k:]
                holders, scores = holders[best], scores[best]
            found.append((np.full(len(holders), number), holders, scores))
    numbers, holders, scores = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
    return pd.DataFrame({"list": numbers, "id": records["id"].to_numpy()[np.asarray(holders, "int64")], "score": scores})


def rank_text(
    records: DataFrame, queries: DataFrame, k: int = 10, text_columns: Sequence[str] = ("display_name", "abstract")
) -> DataFrame:
    """The ``k`` records (``id`` and text columns) with the highest score for each
    distinct ``query``, best first; ties go to the smaller ID. Records without any
    word of a query aren't ranked for it; null and empty queries find nothing.

    Records are dealt to shards, and each shard gives its best ``k`` for every list of
    words that a query ends in, if the words are put from rare to frequent. The lists
    of a query grow with the square of its length."""
    words = F.flatten(F.array(*[tokens(c) for c in text_columns])).alias("words")
    held = written(records.select("id", words).where(F.size("words") > 0), "record-words")
    n_records, mean_length = held.agg(F.count("*"), F.avg(F.size("words"))).first()

    asked = queries.select("query").distinct().select("query", F.explode(F.array_distinct(tokens("query"))).alias("word"))
    asked = written(asked, "query-words")
    sought = checked_broadcast(written(asked.select("word").distinct(), "sought-words"))
    holders = held.select(F.explode(F.array_distinct("words")).alias("word")).join(sought, "word", "left_semi")
    n = F.count("*")
    weight = F.log(1 + (F.lit(n_records) - n + 0.5) / (n + 0.5)) * (SATURATION + 1)
    weighted = holders.groupBy("word").agg(n.alias("n"), weight.alias("weight"))
    weighted = written(weighted.withColumn("number", F.monotonically_increasing_id()), "weighted-words")

    rare_first = F.array_sort(F.collect_list(F.struct("n", "number")))["number"]
    asked = asked.join(weighted, "word").groupBy("query").agg(rare_first.alias("words"))
    ends = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, F.size("words")))
    asked = written(asked.select("query", F.explode(ends).alias("words")), "query-ends")
    lists = written(asked.select("words").distinct().withColumn("list", F.monotonically_increasing_id()), "word-lists")

    found = held.repartition("id").select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    found = found.join(sought, "word", "left_semi").groupBy("id", "length", "word").agg(n.alias("times"))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    part = F.col("weight") * F.col("times") / (F.col("times") + damping)
    found = found.join(checked_broadcast(weighted), "word").groupBy("id", "number").agg(F.sum(part).alias("part"))
    pairs = F.collect_list(F.struct("number", "part"))
    found = found.groupBy("id").agg(pairs.alias("pairs")).select("id", F.col("pairs.number").alias("words"), F.col("pairs.part").alias("parts"))

    spark = records.sparkSession
    n_shards, n_blocks = n_records // SHARD_RECORDS + 1, lists.count() // BLOCK_LISTS + 1
    shard, block = F.pmod(F.xxhash64("id"), F.lit(n_shards)), F.pmod("list", F.lit(n_blocks))
    found = found.withColumn("shard", shard).crossJoin(F.broadcast(spark.range(n_blocks).toDF("block")))
    dealt = lists.withColumn("block", block).crossJoin(F.broadcast(spark.range(n_shards).toDF("shard")))
    best = found.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInPandas(
        partial(_best_of_shard, k=k), f"list bigint, id {held.schema['id'].dataType.simpleString()}, score double"
    )

    best_first = [F.round("score", DECIMALS).desc(), "id"]
    of_list = F.row_number().over(Window.partitionBy("list").orderBy(*best_first))
    best = written(best.withColumn("rank", of_list).where(F.col("rank") <= k).drop("rank"), "best-of-lists")
    scores = asked.join(lists, "words").join(best, "list").groupBy("query", "id").agg(F.max("score").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "id", "score")
