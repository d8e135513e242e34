"""The streaming load of small files. Its records are made up for the test."""

from __future__ import annotations

import json
import os

from scholarsnap.streaming.new_files import read_new_lines, read_stream_output, start_stream_load


def load(spark, scratch, **options):
    lines = read_new_lines(spark, f"{scratch}/landing", "text", **options)
    start_stream_load(lines, spark.createDataFrame([("W3",)], "id string"), f"{scratch}/out", f"{scratch}/seen").awaitTermination()
    return sorted(r["id"] for r in read_stream_output(spark, f"{scratch}/out").collect())


def land(scratch, numbers):
    import gzip

    for i in numbers:
        os.makedirs(f"{scratch}/landing/works/d{i}", exist_ok=True)
        with gzip.open(f"{scratch}/landing/works/d{i}/part.gz", "wt") as f:
            f.write(json.dumps({"id": f"https://example.org/W{i}"}) + "\n")


def test_many_small_files_take_one_batch(spark, scratch):
    land(scratch, range(200))
    assert len(load(spark, scratch)) == 199
    assert os.listdir(f"{scratch}/out/records") == ["batch=0"]
    land(scratch, [200])
    assert len(load(spark, scratch)) == 200
    assert len(os.listdir(f"{scratch}/out/records")) == 2


def test_batches_are_limited_by_size(spark, scratch):
    land(scratch, range(4, 9))
    assert load(spark, scratch, batch_bytes=1) == [f"W{i}" for i in range(4, 9)]
    assert len(os.listdir(f"{scratch}/out/records")) == 5
