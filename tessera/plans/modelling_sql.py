"""Reference SQL (DuckDB dialect) of the model-table and journal jobs.

The feature table has one row per labelled or scoring cell and per pair of
its address rows (the census-matched addresses and the anchor features both
come from the address table, and census keys are unique), and one row for a
cell without address.  These queries rebuild exactly that multiplicity.
"""

from __future__ import annotations

ROWS = """
WITH cells AS (
  SELECT hex_id, cost_of_living, TRUE AS train FROM train_cells
  UNION ALL SELECT hex_id, CAST(cost_of_living AS DOUBLE), FALSE FROM test_cells),
feature_rows AS (
  SELECT c.hex_id, c.cost_of_living, c.train
  FROM cells c LEFT JOIN addresses a1 ON c.hex_id = a1.hex_id
  LEFT JOIN addresses a2 ON c.hex_id = a2.hex_id),
fit AS (SELECT hex_id, cost_of_living FROM feature_rows WHERE train),
ranked AS (
  SELECT hex_id, cost_of_living, row_number() OVER (ORDER BY hex_id) - 1 AS i,
         count(*) OVER () AS n FROM fit),
folded AS (
  SELECT hex_id, cost_of_living,
         CAST(CASE WHEN n // 5 = 0 THEN i
                   WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
                   ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
  FROM ranked)"""

# Number of feature columns of the feature table besides key, label and flag.
FEATURE_COUNT = 58

TRAIN_TEST_SPLIT = ROWS + f"""
SELECT hex_id, CASE WHEN train THEN 'fit' ELSE 'score' END AS role,
       CASE WHEN train THEN cost_of_living END AS label, CAST({FEATURE_COUNT} AS INTEGER) AS features
FROM feature_rows WHERE train IS NOT NULL"""

CV_FOLD_ASSIGNMENT = ROWS + """
SELECT hex_id, fold FROM folded"""

CV_BASELINE_RMSE = ROWS + """,
sums AS (SELECT fold, sum(cost_of_living) AS s, count(cost_of_living) AS k FROM folded GROUP BY fold),
pred AS (SELECT fold, (sum(s) OVER () - s) / (sum(k) OVER () - k) AS p FROM sums)
SELECT f.fold, CAST(count(*) AS BIGINT) AS "rows",
       sqrt(avg(pow(f.cost_of_living - p.p, 2))) AS rmse,
       -sqrt(avg(pow(f.cost_of_living - p.p, 2))) AS neg_rmse
FROM folded f JOIN pred p USING (fold) GROUP BY f.fold"""

MEAN_BASELINE_PREDICTIONS = ROWS + """
SELECT hex_id, (SELECT avg(cost_of_living) FROM fit) AS cost_of_living
FROM feature_rows WHERE NOT train"""

TRIAL_HISTORY_SUMMARY = """
SELECT regexp_replace(study_name, '_study$', '') AS model,
       CAST(count(*) AS BIGINT) AS trials,
       CAST(count(*) FILTER (WHERE state = 'COMPLETE') AS BIGINT) AS complete,
       CAST(count(*) FILTER (WHERE state = 'FAIL') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state = 'RUNNING') AS BIGINT) AS running,
       max(value) FILTER (WHERE state = 'COMPLETE' AND NOT isnan(value)) AS best_score,
       max(datetime_complete) AS last_finished
FROM trial_log GROUP BY 1"""

QUERIES = {
    "train_test_split": TRAIN_TEST_SPLIT,
    "cv_fold_assignment": CV_FOLD_ASSIGNMENT,
    "cv_baseline_rmse": CV_BASELINE_RMSE,
    "mean_baseline_predictions": MEAN_BASELINE_PREDICTIONS,
    "trial_history_summary": TRIAL_HISTORY_SUMMARY,
}
