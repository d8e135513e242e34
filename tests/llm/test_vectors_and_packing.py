"""Clusters, hard negatives and packed sequences against plain versions of the
same rules. All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scholarsnap.llm import jobs
from scholarsnap.llm.clustering import hilbert_keys, possible
from scholarsnap.llm.negatives import product
from scholarsnap.llm.packing import closest_fill, default_vocabulary, pack_documents, packed

EMBEDDINGS = "vec_id long, embedding array<float>, label int, chunk string, row string, cluster string"


def vector(seed: int, width: int = 64) -> list[float]:
    around = random.Random(seed % 6)
    near = random.Random(seed)
    return [around.uniform(-0.5, 0.5) + near.gauss(0, 0.15) for _ in range(width)]


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """A folder of odd embeddings and one without any."""
    rows = [(i, vector(i), i % 6 % 4) for i in range(700)]
    rows += [(i, vector(6), 2) for i in range(700, 1000)]  # many alike
    rows += [(1000, None, 1), (1001, [None, *vector(1, 63)], 1), (1002, [math.nan, *vector(1, 63)], 1), (1003, vector(3), None)]
    rows += [(1004, [math.inf, *vector(1, 63)], 1), (1100, [-math.inf, *vector(1, 63)], 1)]
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], EMBEDDINGS)
    folders = []
    for kind in ("odd", "empty"):
        folder = str(tmp_path_factory.mktemp(f"embeddings-{kind}"))
        (table if kind == "odd" else table.limit(0)).write.parquet(f"{folder}/embeddings.parquet")
        folders.append(folder)
    return rows, *folders


def whole(values: list[float], scale: int) -> np.ndarray:
    return np.floor(np.array(values, np.float32).astype(float) * scale).astype(np.int64)


def usable(values: list[float] | None) -> bool:
    return values is not None and all(x is not None and math.isfinite(x) for x in values)


def test_clusters_by_brute_force(spark, embeddings):
    rows, odd, empty = embeddings
    points = {i: whole(v, 1024) for i, v, _ in rows if usable(v)}
    starts = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = np.array([points[i] for i in starts])

    def nearest() -> dict[int, tuple[int, int]]:
        found = {}
        for i, point in points.items():
            distances = ((point - centroids) ** 2).sum(1)
            found[i] = (int(distances.argmin()), int(distances.min()))
        return found

    for _ in range(10):
        members = defaultdict(list)
        for i, (cluster, _) in nearest().items():
            members[cluster].append(points[i])
        for cluster, of_cluster in members.items():
            centroids[cluster] = sum(of_cluster) // len(of_cluster)
    expected = nearest()
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    got = jobs.cluster_embeddings(spark, odd).collect()
    assert sorted(tuple(row) for row in got) == sorted(
        (i, c, d, inertia[c], inertia.total(), digests[c]) for i, (c, d) in expected.items()
    )
    assert jobs.cluster_embeddings(spark, empty).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 1), (2, 3), (3, 2), (4, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = [row.tobytes() for row in hilbert_keys(cells, bits)]
    steps = np.diff(cells[sorted(range(len(keys)), key=keys.__getitem__)], axis=0)
    assert len(set(keys)) == len(keys) and (np.abs(steps).sum(1) == 1).all()


def test_boxes_rule_out_no_nearest_centroid():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-9, 9, (400, 5, 3)), rng.integers(-20, 20, (6, 3))
    found = possible(vectors.min(1), vectors.max(1), centroids)
    distances = ((vectors[:, :, None] - centroids) ** 2).sum(3)
    tied = (distances == distances.min(2, keepdims=True)).any(1)
    assert (found >= tied).all() and not found.all()


@pytest.mark.parametrize("largest", [100, 1 << 28])
@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 133), (129, 65, 97), (5, 0, 5)])
def test_product_is_exact(shape, largest):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    assert (product(a, b) == a @ b).all()


def test_hard_negatives_by_brute_force(spark, embeddings):
    rows, odd, empty = embeddings
    items = [(i, (label + 1) % 10 if i % 7 == 0 else label, whole(v, 256)) for i, v, label in rows if usable(v) and label is not None]
    expected = []
    for anchor, label, of_anchor in items:
        if anchor % 100:
            continue
        ranked = sorted((-int(of_anchor @ v), i, other) for i, other, v in items if i != anchor)
        for best, positive in [(-s, i) for s, i, other in ranked if other == label][:5]:
            hard = [(i, -s) for s, i, other in ranked if other != label and 80 * best <= -100 * s <= 100 * best]
            expected += [(anchor, positive, n, i, best, score) for n, (i, score) in enumerate(hard[:5], 1)]
    assert len(expected) > 100
    assert sorted(tuple(row) for row in jobs.hard_negatives(spark, odd).collect()) == sorted(expected)
    assert jobs.hard_negatives(spark, empty).count() == 0


def test_fill_comes_closest_to_capacity():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(rng.randrange(1, 5))}
        capacity = rng.randrange(1, 100)
        taken = closest_fill(counts, sorted(counts), capacity)
        choices = itertools.product(*(range(n + 1) for n in counts.values()))
        sums = [sum(length * n for length, n in zip(counts, choice)) for choice in choices]
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= capacity)
        assert all(n <= counts[length] for length, n in taken.items())


@pytest.mark.parametrize("pool", [1, 500, 1 << 20])
def test_sequences_are_full(pool):
    rng = random.Random(4)
    documents = [(i, np.arange(n, dtype=np.uint32)) for i, n in enumerate([rng.randrange(1, 200) for _ in range(300)] + [37] * 200)]
    sizes = [sum(len(piece[2]) for piece in pieces) for pieces in packed(iter(documents), 64, pool)]
    assert sum(sizes) == sum(len(tokens) for _, tokens in documents)
    assert all(size.bit_count() == 1 for size in sizes) and sum(size < 64 for size in sizes) <= 6


TEXTS = [
    "The old mill, where nobody sings (today); don't.", None, "", " \t\n", "ÉCLAIR é Á. İx ﬁn ẞ", "a\x1cb\x85c d e",
    "<|endoftext|>. x<|startoftext|>y <|ENDOFTEXT|>", "'s 'll. we'll, x'", "日本語 12½ 🙂🙂!", "w" * 50_000, "moss " * 9_000, "a,b;" * 5_000,
]


def test_packed_pieces_hold_every_token_once(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    documents = dict(enumerate(TEXTS * 3))
    rows = [(i, text, "x", "y") for i, text in documents.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, tokens string, start string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.pack_sequences(spark, str(tmp_path)).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in documents.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(pieces.pop(i), key=lambda row: row["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : at].tobytes())
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at.bit_count() == 1
    assert pack_documents(table.limit(0)).count() == 0


def test_rows_without_keys_are_packed_one_by_one(spark):
    table = spark.createDataFrame([(None, "moss"), (None, "moss"), ("a", None)], "name string, text string")
    assert [row["name"] for row in pack_documents(table, key="name").orderBy("name").collect()] == [None, None, "a"]
