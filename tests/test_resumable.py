"""Batched profile writing survives stops without losing or duplicating cells."""

from __future__ import annotations

import os

from tessera.plans import mobility
from tessera.plans.common import output


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stop_and_resume_equals_profile(spark, sf0001):
    first = mobility.cell_profile_resumable_write(spark, sf0001, batch_size=7,
                                                  batches_per_job=3, stop_after=4)
    partial = first.count()
    again = mobility.cell_profile_resumable_write(spark, sf0001, batch_size=7, batches_per_job=3,
                                                  stop_after=2)
    whole = mobility.cell_profile_resumable_write(spark, sf0001, batch_size=7, batches_per_job=3)
    rerun = mobility.cell_profile_resumable_write(spark, sf0001, batch_size=7, batches_per_job=3)
    want = _rows(mobility.cell_mobility_profile(spark, sf0001))
    assert 0 < partial < len(want)
    assert partial < again.count() <= len(want)
    assert _rows(whole) == want
    assert _rows(rerun) == want


def test_batches_share_jobs_and_files(spark, sf0001):
    """One cell in each batch gives over 300 batches, but neither a file nor a job for each."""
    rows = mobility.cell_profile_resumable_write(spark, sf0001, batch_size=1, batches_per_job=200)
    assert _rows(rows) == _rows(mobility.cell_mobility_profile(spark, sf0001))
    files = [f for _, _, names in os.walk(output(spark, sf0001, "cell_profile_waves_1")) for f in names]
    assert len([f for f in files if f.endswith(".csv")]) <= 16
