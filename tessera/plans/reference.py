"""Reference SQL of the jobs, for checking them against an independent engine."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Job name to a DuckDB query over views named after the input tables."""
    from tessera.plans import features_sql, mobility_sql, modelling_sql

    out: dict[str, str] = {}
    for module in (mobility_sql, features_sql, modelling_sql):
        out.update(module.QUERIES)
    return out
