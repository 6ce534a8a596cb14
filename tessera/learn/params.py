"""Search spaces of the three booster presets and their mapping to MLlib.

The three members are gradient-boosted regression trees configured like three
well-known boosting libraries.  Their tuned parameters are kept in those
libraries' vocabularies (so that journals and parameter stores stay readable)
and mapped onto ``GBTRegressor`` when a model is built:

* trees and depth map directly; ``num_leaves`` caps the depth at
  ``floor(log2(num_leaves))``;
* MLlib fits each later tree to twice the residual under squared loss, so the
  step size is half the learning rate;
* row and column sampling map to ``subsamplingRate`` and a fractional
  ``featureSubsetStrategy``; minimum leaf sizes to ``minInstancesPerNode``;
* split penalties (``gamma``, ``min_split_gain``) are thresholds on what a split takes off
  the sum of squared errors, half of it for ``gamma``.  ``minInfoGain`` is one on the mean,
  and MLlib's residuals are doubled, so their squares count four times.  The penalty is
  therefore divided by the number of fitting rows and multiplied by 8 or 4.  This is exact
  at the root of a tree; below it MLlib's threshold is the milder one;
* L1 and L2 penalties, random scores and the like keep a booster from fitting noise.  They
  have no counterpart in MLlib and are kept in the journal only.  In their place every split
  must take off more than chance does: the best of m random splits takes about 2 ln(m) times
  the variance of the labels off the sum of squared errors.  This is doubled, for the nodes
  that are split hold about half of the rows on average.
"""

from __future__ import annotations

import hashlib
import json
import math
import random
from dataclasses import dataclass

MODELS = ("xgb", "lgbm", "cat")
CHANCE_GAIN = 32.0  # 2 * 2 ln(m) for about 3,000 possible splits: some 100 columns of 32 bins
# Split penalty of a model and the factor that turns it into a gain of doubled residuals.
SPLIT_PENALTIES = {"xgb": ("gamma", 8.0), "lgbm": ("min_split_gain", 4.0)}


@dataclass(frozen=True)
class Param:
    name: str
    kind: str  # "int", "float" or "choice"
    low: float | None = None
    high: float | None = None
    choices: tuple[str, ...] = ()

    def contains(self, text: str | None) -> bool:
        if text is None:
            return False
        if self.kind == "choice":
            return text in self.choices
        try:
            value = float(text)
        except ValueError:
            return False
        if math.isnan(value):
            return False
        if self.kind == "int" and value != math.floor(value):
            return False
        return self.low <= value <= self.high

    def draw(self, rng: random.Random):
        if self.kind == "int":
            return rng.randint(int(self.low), int(self.high))
        if self.kind == "float":
            return rng.uniform(self.low, self.high)
        return rng.choice(self.choices)


def _i(name, lo, hi):
    return Param(name, "int", lo, hi)


def _f(name, lo, hi):
    return Param(name, "float", lo, hi)


# Inclusive search bounds per model.
SEARCH_SPACES: dict[str, tuple[Param, ...]] = {
    "xgb": (_i("n_estimators", 50, 300), _i("max_depth", 2, 6), _f("learning_rate", 0.05, 0.2),
            _f("subsample", 0.6, 0.9), _f("colsample_bytree", 0.6, 0.9), _f("gamma", 0, 1),
            _f("reg_alpha", 0, 0.5), _f("reg_lambda", 0.5, 2)),
    "lgbm": (_i("n_estimators", 50, 300), _i("max_depth", 2, 6), _f("learning_rate", 0.05, 0.2),
             _i("num_leaves", 7, 63), _f("subsample", 0.6, 0.9), _f("colsample_bytree", 0.6, 0.9),
             _f("reg_alpha", 0, 0.5), _f("reg_lambda", 0.5, 2), _i("min_child_samples", 5, 30),
             _f("min_split_gain", 0, 0.1)),
    "cat": (_i("iterations", 50, 300), _i("depth", 2, 6), _f("learning_rate", 0.05, 0.2),
            _f("l2_leaf_reg", 1, 10), _f("bagging_temperature", 0, 2),
            _f("colsample_bylevel", 0.6, 0.9), _f("random_strength", 0.1, 1),
            _i("min_data_in_leaf", 1, 20),
            Param("grow_policy", "choice", choices=("Depthwise", "SymmetricTree"))),
}


def sample_params(model: str, seed: int, trial: int) -> dict:
    """Parameters of one trial, a pure function of (seed, model, trial number).

    A resumed search therefore proposes exactly what an uninterrupted one would.
    """
    digest = hashlib.sha256(f"{seed}:{model}:{trial}".encode()).hexdigest()
    rng = random.Random(int(digest[:16], 16))
    return {p.name: p.draw(rng) for p in SEARCH_SPACES[model]}


def _num(params: dict, key: str, default=None):
    value = params.get(key, default)
    return None if value is None else float(value)


def gbt_settings(model: str, params: dict, n_rows: int = 1, label_variance: float = 0.0) -> dict:
    """``GBTRegressor`` keyword arguments for a member's tuned parameters.

    ``n_rows`` is the number of fitting rows, over which split penalties are spread, and
    ``label_variance`` the population variance of their labels.
    """
    if model == "cat":
        trees, depth = _num(params, "iterations", 100), _num(params, "depth", 6)
        colsample = _num(params, "colsample_bylevel", 1.0)
        subsample, min_leaf = 1.0, _num(params, "min_data_in_leaf", 1)
    else:
        trees, depth = _num(params, "n_estimators", 100), _num(params, "max_depth", 6)
        colsample = _num(params, "colsample_bytree", 1.0)
        subsample = _num(params, "subsample", 1.0)
        min_leaf = _num(params, "min_child_samples", 1) if model == "lgbm" else 1.0
        if model == "lgbm" and params.get("num_leaves") is not None:
            depth = min(depth, math.floor(math.log2(float(params["num_leaves"]))))
    lr = _num(params, "learning_rate", 0.1)
    penalty, factor = SPLIT_PENALTIES.get(model, (None, 0.0))
    return {
        "maxIter": int(trees), "maxDepth": max(1, int(depth)), "stepSize": lr / 2.0,
        "subsamplingRate": float(subsample),
        "featureSubsetStrategy": "all" if colsample >= 1.0 else repr(float(colsample)),
        "minInstancesPerNode": max(1, int(min_leaf)),
        "minInfoGain": (factor * _num(params, penalty, 0.0)
                        + 4.0 * CHANCE_GAIN * label_variance) / max(1, n_rows),
    }


def to_json(params: dict) -> str:
    return json.dumps(params, sort_keys=False)


def from_json(text: str) -> dict:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError("parameters must be a JSON object")
    return value
