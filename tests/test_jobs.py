"""Whole jobs over a small inventory whose results are worked out by hand."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from inventory_builder import inventory, rows, write_tables
from stowage.plans import batch
from stowage.session import checkpoint_root, materialize, stage_scope


@pytest.fixture()
def source(spark, scratch):
    inv = inventory(
        spark,
        photo=[(1, "scan", 4), (2, "scan", 6), (3, "", 0)],
        disk=[(10, "Norvale", 1, 5, 2), (11, "Tarnby", 2, 100, 3)],
        ram=[(100, 8, "Norvale")],
        pod=[(1, 10), (1, 10), (1, 11), (None, 10), (2, 99)],
        rod=[(100, 10)],
    )
    return write_tables(inv, os.path.join(scratch, "tables"))


def _stages(spark):
    folder = os.path.join(checkpoint_root(spark), "stages")
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


def test_nightly_report_writes_every_analysis(spark, source):
    before = _stages(spark)
    assert dict(rows(batch.nightly_inventory_report(spark, source), "report", "n_rows")) == {
        "avg_photo_size": 2, "total_ram": 2, "cost_by_description": 2, "photos_fitting_disk": 5,
        "photos_fitting_disk_and_ram": 3, "company_exclusive": 2, "disk_has_at_least": 2, "disks_with_most_data": 2,
        "conflicting_disks": 2, "most_available_disks": 2, "close_photos": 4}
    assert _stages(spark) == before


def test_stages_of_jobs_side_by_side_are_kept_apart(spark):
    def job(n):
        with stage_scope(spark):
            first = materialize(spark.range(n))
            with stage_scope(spark):
                materialize(spark.range(1))
            return first.count()

    before = _stages(spark)
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(job, range(1, 13))) == list(range(1, 13))
    assert _stages(spark) == before


def test_close_photos_leaves_no_stage(spark, source):
    before = _stages(spark)
    assert rows(batch.close_photos(spark, source), "photo_id", "rank", "close_photo_id") == [
        (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert _stages(spark) == before
