"""What jobs write: chunk files, quarantine tables, upsert state."""

import glob
import os

import pyarrow.parquet as pq

from postlake.operators import dimensions
from postlake.plans import analytics, archive


def test_chunk_files(spark, sf001, tmp_path):
    out = str(tmp_path / "chunks")
    manifest = {(r.collection_id, r.chunk): r for r in analytics.chunk_manifest(spark, sf001, output=out).collect()}
    folders = glob.glob(f"{out}/collection_id=*/chunk=*")
    assert len(folders) == len(manifest)
    for folder in folders:
        coll = folder.split("collection_id=")[1].split("/")[0]
        chunk = int(folder.split("chunk=")[1])
        rows = 0
        for f in glob.glob(f"{folder}/*.parquet"):
            t = pq.ParquetFile(f).read()
            assert t.column_names == sorted(t.column_names)
            times = [c for c in t.column("created_at").to_pylist()]
            assert times == sorted(times, key=lambda s: s.replace("Z", ""))
            rows += t.num_rows
        assert rows == manifest[(coll, chunk)].rows


def test_user_dimension_merge_order(spark, odd):
    users = spark.read.parquet(f"{odd}/raw_users.parquet")
    log = spark.read.parquet(f"{odd}/page_log.parquet")
    parts = [dimensions.user_snapshot_rows(users, b) for b in archive.page_batches(log, 4)]

    def run(order):
        state = None
        for i in order:
            state = dimensions.merge_user_snapshots(state, parts[i])
        return sorted(map(tuple, dimensions.user_dimension(state).collect()))

    first = run([0, 1, 2, 3])
    assert first == run([2, 0, 3, 1]) == run([0, 0, 1, 2, 3, 3])
