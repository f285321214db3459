"""Incremental refresh and the two streams must equal the batch results,
also after a rerun or a restart."""

import collections
import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from arrcraft.plans import jobs
from arrcraft.schemas import ARR_SNAPSHOT
from arrcraft.sources.tables import read_table, version


def rows(df):
    return collections.Counter(tuple(r) for r in df.select(*[f.name for f in ARR_SNAPSHOT.fields]).collect())


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


def _split_lines(sf, target, parts=4):
    table = pq.read_table(f"{sf}/subscription_lines.parquet")
    n = table.num_rows
    # Reverse order, uneven pieces: arrival order must not matter.
    idx = list(range(n))[::-1]
    bounds = [0, n // 7, n // 3, n // 2, n]
    for i in range(parts):
        pq.write_table(table.take(idx[bounds[i]:bounds[i + 1]]), f"{target}/part-{i:03d}.parquet")


def test_streaming_snapshot_with_restart(spark, sf, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for name in ["subscriptions", "products"]:
        shutil.copy(f"{sf}/{name}.parquet", src / f"{name}.parquet")
    staging = tmp_path / "incoming"
    staging.mkdir()
    _split_lines(sf, str(staging))
    files = sorted(os.listdir(staging))
    work = str(tmp_path / "work")
    lines = src / "subscription_lines.parquet"
    lines.mkdir()
    for f in files[:2]:
        shutil.copy(staging / f, lines / f)
    jobs.streaming_arr_snapshot(spark, str(src), work, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(staging / f, lines / f)
    out = jobs.streaming_arr_snapshot(spark, str(src), work, max_files_per_trigger=1)
    assert rows(out) == rows(jobs.arr_snapshot(spark, sf))
