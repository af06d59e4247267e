"""Jobs that write tables replace their output on rerun and never append."""

import glob
import os
import tempfile

import pytest

from poolspeed.plans import models, projections, scenarios, tapes
from poolspeed.plans.expected_sql import ALL, RECORDS
from tests.frames import assert_same, duck


@pytest.mark.parametrize("job", [tapes.tape_ingest, projections.psa_projection_run,
                                 projections.model_book_projection, projections.audit_stamp,
                                 models.model_registry_load, scenarios.scenario_load])
def test_rerun_replaces_output(spark, odd, job):
    out = tempfile.mkdtemp(prefix="write-")
    first = job(spark, odd, out_dir=out)
    n_first = first.count()
    files = sorted(glob.glob(os.path.join(out, "**", "*.parquet"), recursive=True))
    second = job(spark, odd, out_dir=out)
    assert second.count() == n_first
    assert_same(second, duck(odd, ALL[job.__name__]))
    assert len(sorted(glob.glob(os.path.join(out, "**", "*.parquet"), recursive=True))) == len(files)


def test_ingest_quarantines_invalid_records(spark, odd):
    out = tempfile.mkdtemp(prefix="write-")
    tapes.tape_ingest(spark, odd, out_dir=out)
    bad = tapes.read_quarantine(spark, f"{out}/quarantine")
    good = tapes.read_clean(spark, f"{out}/clean")
    assert bad.where("status = 'OK'").count() == 0 and bad.where("detail IS NULL").count() == 0
    assert good.where("status <> 'OK'").count() == 0
    _, rows = duck(odd, f"WITH {RECORDS} SELECT count(*) FROM records")
    assert bad.count() + good.count() == rows[0][0]


def test_registry_writes_rejected_keys_with_detail(spark, odd):
    out = tempfile.mkdtemp(prefix="write-")
    reg = models.model_registry_load(spark, odd, out_dir=out)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == reg.where("status <> 'OK'").count()
    assert rejected.where("detail IS NULL").count() == 0
