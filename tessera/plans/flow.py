"""The whole flow, from raw inputs to the scored submission, as one job.

Each step is a job of its own that replaces what its last run wrote.  The feature table is
made from the written cell profile and distance features, and scoring loads the model that
training has saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.learn import journal
from tessera.plans import features, mobility, modelling, tuning


def end_to_end_cost_of_living(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole flow and return the submission (hex_id, cost_of_living)."""
    mobility.ping_preparation(spark, tables_dir)
    profile = mobility.cell_mobility_profile(spark, tables_dir)
    anchor_rows = features.cell_anchor_features(spark, tables_dir)
    features.feature_rows(spark, tables_dir, profile, anchor_rows)
    features.feature_table_build(spark, tables_dir)
    tuned = journal.best_trials(journal.parse_trials(modelling.journal_rows(spark, tables_dir)))
    for row in tuned.select("model").collect():
        tuning.best_params_upsert(spark, tables_dir, row["model"])
    modelling.ensemble_cv_training(spark, tables_dir)
    return modelling.ensemble_predictions(spark, tables_dir).select("hex_id", "cost_of_living")
