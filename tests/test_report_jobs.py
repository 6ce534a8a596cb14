"""Reports and encodings against hand-worked rows and plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import assembly
from tessera.plans import features
from tessera.plans.modelling import one_hot_rows


def _encoded(spark, fitted, encoded):
    rows = spark.createDataFrame(
        [(f"f{i}", 0.5, True, v) for i, v in enumerate(fitted)]
        + [(f"s{i}", None, False, v) for i, v in enumerate(encoded)],
        "hex_id string, cost_of_living double, train boolean, city string")
    found = defaultdict(dict)
    for r in one_hot_rows(rows).where("not train").collect():
        found[r.hex_id][r.category] = r.indicator
    order = sorted({c for row in found.values() for c in row}, key=lambda c: (c is None, c or ""))
    return [[found[f"s{i}"][c] for c in order] for i in range(len(encoded))]


def test_two_categories_keep_the_second(spark):
    assert _encoded(spark, ["a", "b"], ["a", "b", "z"]) == [[0], [1], [0]]
    assert _encoded(spark, ["a", None], ["a", None, "z"]) == [[0], [1], [0]]


def test_null_is_a_category_and_unseen_values_are_zeros(spark):
    assert _encoded(spark, ["a", "b", None], ["a", None, "z"]) == [[1, 0, 0], [0, 0, 1], [0, 0, 0]]


def test_encoding_without_text_columns_is_empty(spark):
    rows = spark.createDataFrame([("a", 0.5, True, 1.0)],
                                 "hex_id string, cost_of_living double, train boolean, size double")
    assert one_hot_rows(rows).count() == 0


def test_missing_values_count_null_and_nan_by_flag(spark):
    rows = spark.createDataFrame(
        [("a", 0.1, True, float("nan"), "x"), ("b", 0.2, True, None, None), ("c", 0.3, True, 1.0, "y")],
        "hex_id string, cost_of_living double, train boolean, size double, city string")
    got = {(r.column, r.train): (r.rows, r.missing, r.missing_share)
           for r in assembly.missingness(rows).collect()}
    assert got == {("size", True): (3, 2, 2 / 3), ("city", True): (3, 1, 1 / 3),
                   ("size", False): (0, 0, None), ("city", False): (0, 0, None)}


def test_repeated_cells_are_listed_with_their_addresses(spark):
    rows = spark.createDataFrame([("a", True, 1.0), ("a", True, 1.0), ("a", True, 2.0), ("b", True, 1.0)],
                                 "hex_id string, train boolean, size double")
    addresses = spark.createDataFrame([("a",), ("a",), ("b",)], "hex_id string")
    assert [tuple(r) for r in assembly.key_copies(rows, addresses).collect()] == [("a", True, 3, 2, 2)]


def test_coverage_of_cells_with_and_without_inputs(spark):
    cells = spark.createDataFrame([("a", True), ("b", False)], "hex_id string, train boolean")
    got = assembly.cell_coverage(
        cells, spark.createDataFrame([("a",), ("a",)], "hex_id string"),
        spark.createDataFrame([("a", None), ("a", 3.0)], "hex_id string, pop_density_km2 double"),
        spark.createDataFrame([("a", 4)], "hex_id string, devices_count bigint"),
        spark.createDataFrame([("a", "Quito")], "hex_id string, closest_city string"))
    assert sorted(map(tuple, got.collect())) == [("a", True, 2, True, 4, "Quito"),
                                                 ("b", False, 0, False, 0, None)]


def test_district_costs_equal_a_plain_grouping(spark, odd):
    labels = [tuple(r) for r in features.tables(spark, odd).train_cells.select(
        "hex_id", "cost_of_living").collect()]
    places = defaultdict(list)
    for r in features.census_rows(spark, odd).select("hex_id", "province", "county", "district").collect():
        places[r.hex_id].append(tuple(r)[1:])
    groups = defaultdict(list)
    for cell, label in labels:
        for place in places.get(cell) or [(None, None, None)]:
            groups[place].append(label)
    got = {(r.province, r.county, r.district): (r.cells, r.mean_label)
           for r in features.district_cost_summary(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for place, (cells, mean) in got.items():
        known = [x for x in groups[place] if x is not None]
        assert cells == len(groups[place])
        assert mean == (pytest.approx(sum(known) / len(known)) if known else None)


def test_repeated_side_keys_stop_the_feature_table(spark, odd):
    assert features.side_table_key_check(spark, odd).where(F.col("copies") > 1).count()
    with pytest.raises(ValueError, match="repeated join keys"):
        features.feature_table_build(spark, odd, unique_keys=True)
