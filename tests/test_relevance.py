"""Ranked text queries against the formula in plain Python, and what they look at."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd

from scholarsnap.plans import relevance


def best(texts: dict[str, str], query: str, k: int) -> list[tuple]:
    words = {key: Counter(text.split()) for key, text in texts.items()}
    mean = sum(w.total() for w in words.values()) / len(words)
    scores = {}
    for word in set(query.lower().split()):
        n = sum(word in w for w in words.values())
        for key, w in words.items():
            if word in w:
                part = 2.2 * w[word] / (w[word] + 1.2 * (0.25 + 0.75 * w.total() / mean))
                scores[key] = scores.get(key, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * part
    ranked = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k]
    return [(query, rank, key, round(scores[key], 9)) for rank, key in enumerate(ranked, 1)]


def test_best_records_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(relevance, "SHARD_RECORDS", 40)
    monkeypatch.setattr(relevance, "BLOCK_LISTS", 5)
    texts = {f"W{i:03}": " ".join(w for n, w in enumerate("abcdefg", 1) for _ in range(i * n % 7 % n)) + " x" for i in range(300)}
    queries = ["a", "x", "x b", "B x", "g f x", "c d e", "x g", "b c d e f g x", "none", "none c", "", None]
    records = spark.createDataFrame([(key, text, None) for key, text in texts.items()], "id string, display_name string, abstract string")
    got = relevance.rank_text(records, spark.createDataFrame([(q,) for q in queries], "query string"), k=4).collect()
    expected = [row for query in queries if query for row in best(texts, query, 4)]
    assert sorted((*row[:3], round(row[3], 9)) for row in got) == sorted(expected)


def test_a_list_looks_only_at_holders_of_its_rarest_word():
    rare, frequent = 1, 2
    records = pd.DataFrame({"id": [f"W{i}" for i in range(50)]})
    records["words"] = [np.array([frequent, rare] if i in (7, 30) else [frequent]) for i in range(50)]
    records["parts"] = [np.array([0.5, 2.0] if i in (7, 30) else [0.5]) for i in range(50)]
    lists = pd.DataFrame({"list": [0, 1], "words": [np.array([rare, frequent]), np.array([frequent])]})
    got = relevance._best_of_shard(records, lists, 10)
    assert got[got["list"] == 0][["id", "score"]].values.tolist() == [["W30", 2.5], ["W7", 2.5]]
    assert (got["list"] == 1).sum() == 10
