"""Upserts and streams end in the same table whatever the split, order or restarts."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from poolspeed.plans import tapes
from poolspeed.plans.expected_sql import ALL
from poolspeed.streaming import tape_streams as TS
from tests.frames import assert_same, duck


def tape_parts(root, n_parts, order="arrival", seed=0):
    """The tape table cut into ``n_parts`` deliveries (arrival or random order)."""
    table = pq.read_table(os.path.join(root, "pool_tapes.parquet"))
    if order == "arrival":
        table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    else:
        import numpy as np
        rng = np.random.default_rng(seed)
        table = table.take(rng.permutation(table.num_rows))
    step = -(-table.num_rows // n_parts)
    return [table.slice(i * step, step) for i in range(n_parts)]


def deliver(folder, parts, start=0):
    """Write delivery files into ``folder``; returns their paths."""
    paths = []
    for i, part in enumerate(parts, start):
        p = os.path.join(folder, f"delivery_{i:03d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    return paths


def split_tapes(root, n_parts, order="arrival", seed=0):
    folder = tempfile.mkdtemp(prefix="tapes-")
    return folder, deliver(folder, tape_parts(root, n_parts, order, seed))


@pytest.mark.parametrize("order", ["arrival", "random"])
def test_pool_state_upsert_any_split_and_order(spark, odd, order):
    folder, paths = split_tapes(odd, 4, order)
    batches = [spark.read.parquet(p) for p in paths]
    out = tempfile.mkdtemp(prefix="state-")
    # Load in reverse, then replay one batch as after a restart.
    tapes.pool_state_upsert(spark, odd, out_dir=out, batches=batches[::-1])
    result = tapes.pool_state_upsert(spark, odd, out_dir=out, batches=[batches[1]])
    assert_same(result, duck(odd, ALL["pool_state_upsert"]))


def test_pool_state_upsert_reads_snapshot_and_later_changes(spark, odd):
    folder, paths = split_tapes(odd, 5, "random", seed=3)
    batches = [spark.read.parquet(p) for p in paths]
    out = tempfile.mkdtemp(prefix="state-")
    tapes.pool_state_upsert(spark, odd, out_dir=out, batches=batches[:3], snapshot_every=2)
    result = tapes.pool_state_upsert(spark, odd, out_dir=out, batches=batches[3:] + batches[:1],
                                     snapshot_every=2)
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["upto=2", "upto=4", "upto=6"]
    assert_same(result, duck(odd, ALL["pool_state_upsert"]))
    # Without snapshots the same deliveries give the same table.
    plain = tempfile.mkdtemp(prefix="state-")
    again = tapes.pool_state_upsert(spark, odd, out_dir=plain, batches=batches, snapshot_every=100)
    assert not os.path.exists(os.path.join(plain, "snapshots"))
    assert_same(again, duck(odd, ALL["pool_state_upsert"]))


STREAMS = ["tape_stream_ingest", "stream_pool_state", "tape_stream_projection",
           "stream_issuer_speed_window"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_in_many_batches_matches_batch_result(spark, odd, name):
    folder, _ = split_tapes(odd, 5)
    out = tempfile.mkdtemp(prefix="stream-")
    result = getattr(TS, name)(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert_same(result, duck(odd, ALL[name]))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_after_stop(spark, odd, name):
    """Stop after part of the deliveries, then resume from the checkpoint."""
    parts = tape_parts(odd, 6)
    folder = tempfile.mkdtemp(prefix="tapes-")
    deliver(folder, parts[:3])
    out = tempfile.mkdtemp(prefix="stream-")
    fn = getattr(TS, name)
    fn(spark, folder, out_dir=out, max_files_per_trigger=2)
    deliver(folder, parts[3:], start=3)
    result = fn(spark, folder, out_dir=out, max_files_per_trigger=2)
    assert_same(result, duck(odd, ALL[name]))


@pytest.mark.parametrize("seed", [7, 8])
def test_issuer_window_in_random_file_order(spark, odd, seed):
    """On-time rows count even if their month was emitted before their file came."""
    folder, _ = split_tapes(odd, 6, order="random", seed=seed)
    result = TS.stream_issuer_speed_window(spark, folder, out_dir=tempfile.mkdtemp(prefix="stream-"),
                                           max_files_per_trigger=1)
    assert_same(result, duck(odd, ALL["stream_issuer_speed_window"]))


def test_late_rows_are_dropped_and_counted(spark, odd):
    folder, _ = split_tapes(odd, 3)
    out = tempfile.mkdtemp(prefix="stream-")
    TS.stream_issuer_speed_window(spark, folder, out_dir=out, max_files_per_trigger=1)
    dropped = sum(r["n_dropped"] for r in TS.dropped_rows(spark, out).collect())
    cols, rows = duck(odd, "SELECT count(*) FROM pool_tapes "
                           "WHERE received_at >= as_of + INTERVAL 4 MONTH")
    assert dropped == rows[0][0]


def test_issuer_months_are_emitted_once_their_window_closes(spark, odd):
    """Months emitted mid-stream are already final and never emitted twice."""
    import datetime as dt
    parts = tape_parts(odd, 6)
    folder = tempfile.mkdtemp(prefix="tapes-")
    deliver(folder, parts[:3])
    out = tempfile.mkdtemp(prefix="stream-")
    TS.stream_issuer_speed_window(spark, folder, out_dir=out, max_files_per_trigger=1)
    seen = max(max(p.column("received_at").to_pylist()) for p in parts[:3])
    early = spark.read.parquet(f"{out}/emitted").drop("batch")
    months = {r["as_of"] for r in early.select("as_of").distinct().collect()}
    assert months

    def cutoff(m):
        y, mo = divmod(m.month - 1 + 4, 12)
        return dt.datetime(m.year + y, mo + 1, 1)

    assert all(cutoff(m) <= seen for m in months)
    deliver(folder, parts[3:], start=3)
    final = TS.stream_issuer_speed_window(spark, folder, out_dir=out, max_files_per_trigger=1)
    cols, rows = duck(odd, ALL["stream_issuer_speed_window"])
    assert_same(early, (cols, [r for r in rows if r[cols.index("as_of")] in months]))
    emitted = spark.read.parquet(f"{out}/emitted")
    assert emitted.count() == emitted.select("issuer", "as_of").distinct().count()
    assert_same(final, (cols, rows))


def test_pool_state_stream_in_random_arrival_order(spark, odd):
    folder, _ = split_tapes(odd, 5, order="random", seed=7)
    out = tempfile.mkdtemp(prefix="stream-")
    result = TS.stream_pool_state(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert_same(result, duck(odd, ALL["stream_pool_state"]))
