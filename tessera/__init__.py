"""Spark-native feature engineering and gradient-boosted regression for hexagonal map cells.

Subpackages:

* ``sources`` — declared table schemas, readers and sinks.
* ``functions`` — column expressions: hex cell ids, ellipsoidal distances,
  text folding and first-occurrence rewrites, epoch/timestamp conversion.
* ``operators`` — ``DataFrame -> DataFrame`` operators: mobility, anchor
  distances, cleaning, fuzzy matching and feature-table assembly.
* ``learn`` — MLlib preprocessing, gradient-boosted ensemble, cross-validation
  and the resumable hyperparameter search.
* ``plans`` — runnable jobs of ``(spark, tables_dir)`` over the input tables.
* ``streaming`` — Structured Streaming versions of the ping jobs.
"""

__version__ = "0.1.0"
