"""Resumable search: a stopped run continues the numbering with the same parameters."""

from __future__ import annotations

import json

import pytest

from tessera.learn import params
from tessera.plans import tuning


def test_search_resumes_without_repeating_trials(spark, sf0001):
    first = tuning.hyperparameter_search(spark, sf0001, model="cat", target=1, seed=42)
    assert [r.trial for r in first.collect()] == [0]
    resumed = tuning.hyperparameter_search(spark, sf0001, model="cat", target=2, seed=42)
    rows = sorted(resumed.collect(), key=lambda r: r.trial)
    assert [r.trial for r in rows] == [0, 1]
    assert all(r.state == "COMPLETE" and r.score <= 0 for r in rows)
    for r in rows:
        want = params.sample_params("cat", 42, r.trial)
        assert r.params == {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in want.items()}
    again = tuning.hyperparameter_search(spark, sf0001, model="cat", target=2, seed=42)
    assert again.count() == 2  # target already met: nothing new runs


def test_upsert_fails_without_complete_trial(spark, odd):
    with pytest.raises(ValueError):
        tuning.best_params_upsert(spark, odd, model="cat")
