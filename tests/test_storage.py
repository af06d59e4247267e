"""Stored tables survive empty books, vanished rows, stopped writes and split inputs."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from poolspeed.plans import projections, tapes
from poolspeed.plans.expected_sql import ALL
from poolspeed.streaming import tape_streams
from tests.frames import assert_same, duck


def folder_with(root, change):
    """A copy of the tables (as links) whose tapes are ``change`` of the given ones."""
    out = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(root):
        if name != "pool_tapes.parquet":
            os.symlink(os.path.join(root, name), os.path.join(out, name))
    pq.write_table(change(pq.read_table(os.path.join(root, "pool_tapes.parquet"))),
                   os.path.join(out, "pool_tapes.parquet"))
    return out


@pytest.fixture(scope="module")
def no_tapes(tiny):
    return folder_with(tiny, lambda t: t.slice(0, 0))


@pytest.mark.parametrize("job", [projections.psa_projection_run, projections.model_book_projection,
                                 projections.audit_stamp,
                                 tapes.tape_dedup_latest, tapes.tape_ingest])
def test_empty_book_gives_no_rows(spark, no_tapes, job):
    assert job(spark, no_tapes, out_dir=tempfile.mkdtemp(prefix="out-")).count() == 0


def test_results_vanish_with_their_pools(spark, tiny):
    out = tempfile.mkdtemp(prefix="out-")
    assert projections.psa_projection_run(spark, tiny, out_dir=out).count() > 0

    def without_ages(t):
        return t.set_column(t.schema.get_field_index("age"), t.schema.field("age"),
                            pc.if_else(pc.is_valid(t["pool_id"]), None, t["age"]))

    assert projections.psa_projection_run(spark, folder_with(tiny, without_ages), out_dir=out).count() == 0
    projections.psa_projection_run(spark, tiny, out_dir=out)
    left = tapes.read_quarantine(spark, f"{out}/ingest/2026-12-01/quarantine")
    assert_same(left.selectExpr("count(*) AS n"), duck(tiny, f"""
        SELECT count(*) AS n FROM ({ALL['pool_validate']}) WHERE status <> 'OK' AND as_of = '2026-12-01'"""))


def test_leftovers_of_stopped_writes_are_ignored(spark, odd):
    out = tempfile.mkdtemp(prefix="state-")
    for folder in ("changes/batch=1/_temporary", "snapshots/upto=7/_temporary"):
        os.makedirs(os.path.join(out, folder))
    tapes.pool_state_upsert(spark, odd, out_dir=out)
    assert_same(tapes.pool_state_upsert(spark, odd, out_dir=out), duck(odd, ALL["pool_state_upsert"]))


def test_records_do_not_depend_on_how_they_were_delivered(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "pool_tapes.parquet"))
    parts = [rows.where(f"pmod(xxhash64(file_name, line_no), 3) = {k}") for k in range(3)]
    out = tempfile.mkdtemp(prefix="records-")
    result = tapes.tape_dedup_latest(spark, odd, out_dir=out, deliveries=[parts[2], parts[0], parts[1], parts[0]])
    assert_same(result, duck(odd, ALL["tape_dedup_latest"]))


@pytest.mark.parametrize("name", ["tape_stream_ingest", "stream_pool_state", "tape_stream_projection",
                                  "stream_issuer_speed_window"])
def test_streams_read_a_table_of_part_files(spark, odd, name):
    root = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(os.path.join(odd, "pool_tapes.parquet")).repartition(3).write.parquet(
        os.path.join(root, "pool_tapes.parquet"))
    out = tempfile.mkdtemp(prefix="stream-")
    assert_same(getattr(tape_streams, name)(spark, root, out_dir=out), duck(odd, ALL[name]))


def test_replayed_batch_emits_its_issuer_months_again(spark, odd):
    """A stop between a batch's output and its commit makes the stream repeat the batch."""
    root = tempfile.mkdtemp(prefix="tapes-")
    rows = pq.read_table(os.path.join(odd, "pool_tapes.parquet"))
    pq.write_table(rows, os.path.join(root, "all.parquet"))
    out = tempfile.mkdtemp(prefix="stream-")
    tape_streams.stream_issuer_speed_window(spark, root, out_dir=out)
    emitted = spark.read.parquet(f"{out}/emitted").count()
    for name in os.listdir(f"{out}/_checkpoint/commits"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    result = tape_streams.stream_issuer_speed_window(spark, root, out_dir=out)
    assert spark.read.parquet(f"{out}/emitted").count() == emitted > 0
    assert_same(result, duck(odd, ALL["stream_issuer_speed_window"]))
