"""Geography, cleaning, fuzzy matching and assembly operators on hand-checkable rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata

import pytest

from tessera.functions.grid import with_hex_cell
from tessera.functions.timecols import epoch_to_ntz
from tessera.operators import assembly, cleaning, geo, matching
from tessera.plans import features as feature_jobs

ANCHORS = [geo.Anchor("Cuenca", -2.90, -79.00, 1), geo.Anchor("Guayaquil", -2.19, -79.89, 2),
           geo.Anchor("Quito", -0.22, -78.51, 3)]


def _points(spark, rows):
    return spark.createDataFrame(rows, "hex_id string, lat double, lon double")


@pytest.mark.parametrize("exact", [False, True])
def test_distances_between_anchors(spark, exact):
    pts = _points(spark, [("c", -2.90, -79.00), ("g", -2.19, -79.89), ("bad", None, 1.0),
                          ("junk", 95.0, 1.0)])
    got = {r.hex_id: r for r in geo.anchor_distances(pts, ANCHORS, exact=exact).collect()}
    tol = 0.002 if not exact else 1e-4
    assert got["c"].cuenca_km == 0.0
    assert abs(got["c"].guayaquil_km - 126.3332) < tol
    assert abs(got["c"].quito_km - 301.3156) < tol
    assert abs(got["g"].quito_km - 266.5290) < tol
    assert abs(got["g"].cuenca_km - got["c"].guayaquil_km) < 1e-9  # symmetric
    # Spherical distances are off by far more than the tolerance.
    assert abs(got["c"].quito_km - 302.9383) > 1.0
    assert got["bad"].quito_km is None and got["junk"].cuenca_km is None


def test_nearest_anchor_ties_and_missing(spark):
    tie = [geo.Anchor("B", 0.0, 1.0, 2), geo.Anchor("A", 0.0, -1.0, 1), geo.Anchor("Z", 50.0, 0.0, 3)]
    pts = _points(spark, [("mid", 0.0, 0.0), ("none", None, None), ("onz", 50.0, 0.0)])
    got = {r.hex_id: r.closest_city for r in
           geo.cell_anchor_features(pts, geo.load_anchors(spark.createDataFrame(
               [(a.name, a.lat, a.lon, a.priority) for a in tie],
               "name string, lat double, lon double, priority int"))).collect()}
    assert got == {"mid": "A", "none": "Z", "onz": "Z"}


def test_cell_id_and_epoch(spark):
    df = spark.createDataFrame([(-3.0, -80.2, 1700000000)], "lat double, lon double, t bigint")
    row = with_hex_cell(df).withColumn("ts", epoch_to_ntz("t")).first()
    assert row.hex_id == "8:-9457:-417"
    assert row.ts == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_province_lookup_is_strict(spark):
    ok = spark.createDataFrame([("h1", "EC-P"), ("h2", None)], "hex_id string, iso3166_2_lvl4 string")
    assert [r.province for r in cleaning.province_from_code(ok).orderBy("hex_id").collect()] == [
        "Pichincha", None]
    bad = spark.createDataFrame([("h3", "EC-??")], "hex_id string, iso3166_2_lvl4 string")
    with pytest.raises(Exception, match="EC-\\?\\?"):
        cleaning.province_from_code(bad).collect()


def test_rewrite_rules_first_occurrence_only(spark):
    # Invented address values that exercise each rule.
    rows = [("1", None, "x", "Ibarra Ibarra"), ("2", None, "Sangolqui Sangolqui", "San Miguel De Ibarra"),
            ("3", None, None, "Parroquia Durán"), ("4", None, None, "El Parroquia Santo Domingo")]
    df = spark.createDataFrame(rows, "hex_id string, province string, county string, district string")
    got = {r.hex_id: (r.county, r.district) for r in cleaning.rewrite_names(df).collect()}
    assert got == {"1": ("x", "San Miguel De Ibarra Ibarra"),
                   "2": ("Rumiñahui Sangolqui", "San Miguel De San Miguel De Ibarra"),
                   "3": (None, "Eloy Alfaro"),
                   "4": (None, "El Parroquia Santo Domingo De Los Colorados")}


def test_census_ratios(spark):
    df = spark.createDataFrame([("a", 3, 1), ("b", 0, 0), ("c", None, 2)],
                               "district string, sewer_y bigint, sewer_n bigint")
    out = cleaning.census_ratios(df)
    assert out.columns == ["district", "sewer_y"]
    assert [r.sewer_y for r in out.orderBy("district").collect()] == [0.75, None, None]
    with pytest.raises(ValueError):
        cleaning.census_ratios(df.drop("sewer_n"))


def test_price_summary_golden_and_strict_cast(spark):
    df = spark.createDataFrame([("Quito", "4"), ("Quito", "-"), ("Cuenca", "2"), ("Cuenca", "3"),
                                ("Guayaquil", "-")], "city string, bread string")
    got = {r.city: r.bread for r in cleaning.price_summary(df).collect()}
    assert got == {"Quito": 3.5, "Cuenca": 2.5, "Guayaquil": 3.0}
    neg = spark.createDataFrame([("X", "-3.5")], "city string, bread string")
    assert cleaning.cast_prices(neg).first().bread == -3.5
    bad = spark.createDataFrame([("X", "1,200.5")], "city string, bread string")
    with pytest.raises(Exception, match="bread"):
        cleaning.cast_prices(bad).collect()


def _fold(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s.lower())
                if unicodedata.category(c)[0] in "LN" or c == " ")
    return " ".join(s.split())


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _score(a, b):
    def one(x, y):
        n = max(len(x), len(y))
        return 100.0 if n == 0 else 100.0 * (1 - _lev(x, y) / n)
    fa, fb = _fold(a), _fold(b)
    return max(one(fa, fb), one(" ".join(sorted(fa.split(" "))), " ".join(sorted(fb.split(" ")))))


def _brute_best(name, vocab, threshold=87.0):
    """Highest score, ties to the smallest entry by code point."""
    scored = sorted(((-_score(name, v), v) for v in vocab))
    top = scored[0]
    return (top[1], -top[0]) if -top[0] > threshold else None


def test_fuzzy_golden(spark):
    names = spark.createDataFrame([("f", "Guayaqil"), ("f", "Kito")], "field string, value string")
    vocab = spark.createDataFrame([("f", "Guayaquil"), ("f", "Quito")], "field string, value string")
    got = {r.original: (r.corrected, round(r.score, 1)) for r in
           matching.best_matches(names, vocab).collect()}
    assert got == {"Guayaqil": ("Guayaquil", 88.9)}


def test_frequent_bigrams_stay_out_of_the_join(spark):
    # All made-up names share the frequent bigrams of "an an an"; few share the rare ones.
    words = [f"an an an {a}{b}{a}" for a in "bcdfghjk" for b in "lmpqrstv"]
    entries = matching._forms(spark.createDataFrame([("f", w) for w in words],
                                                    "field string, value string"), "v_")
    postings = matching._postings(entries, "v_", matching._bigram_counts(entries), 0.13)
    assert postings.groupBy("block").count().agg({"count": "max"}).first()[0] <= 8


def test_fuzzy_matches_brute_force(spark):
    rng = random.Random(7)
    # Place names and their corrupted variants below are made up for the test.
    base = ["San Miguel De Ibarra", "Santo Domingo", "Rumiñahui", "Mejía", "Eloy Alfaro",
            "Pichincha", "Los Ríos", "Alto Lloyó", "La Bove", "El Oro", "Nueva Loja", "Tena"]
    vocab = base + ["SAN MIGUEL DE IBARRA", "Alto Lloya", "Oro El"]

    def mutate(s):
        ops = rng.choice(["typo", "case", "space", "accent", "same", "swap"])
        if ops == "typo" and len(s) > 2:
            i = rng.randrange(len(s))
            return s[:i] + rng.choice("aeiouxz") + s[i + 1:]
        if ops == "case":
            return s.upper()
        if ops == "space":
            return "  " + s.replace(" ", "  ") + " "
        if ops == "accent":
            return unicodedata.normalize("NFC", s.replace("i", "í"))
        if ops == "swap":
            return " ".join(reversed(s.split(" ")))
        return s

    names = sorted({mutate(rng.choice(base)) for _ in range(150)} | {"", "Zz", "x"})
    nd = spark.createDataFrame([("f", n) for n in names], "field string, value string")
    vd = spark.createDataFrame([("f", v) for v in vocab], "field string, value string")
    got = {r.original: (r.corrected, r.score) for r in matching.best_matches(nd, vd).collect()}
    for n in names:
        want = _brute_best(n, vocab)
        if want is None:
            assert n not in got, n
        else:
            assert got[n][0] == want[0], n
            assert abs(got[n][1] - want[1]) < 1e-9, n


def test_fallback_join_golden(spark):
    census = spark.createDataFrame(
        [("P", "C", "C", 10.0), ("P", "C", "D1", 20.0), ("P", "C", "D2", None)],
        "province string, county string, district string, pop_density_km2 double")
    addr = spark.createDataFrame(
        [("1", "P", "C", "D1", "n"), ("2", "P", "C", "D2", "n"), ("3", "P", "C", None, "n"),
         ("4", "P", "Z", "D9", "n")],
        "hex_id string, province string, county string, district string, neighbourhood string")
    got = {r.hex_id: (r.district, r.pop_density_km2)
           for r in matching.census_fallback_join(addr, census).collect()}
    assert got == {"1": ("D1", 20.0), "2": ("C", 10.0), "3": ("C", 10.0), "4": ("Z", None)}


def test_tagged_union_casts_strictly(spark):
    train = spark.createDataFrame([("a", 0.5)], "hex_id string, cost_of_living double")
    test = spark.createDataFrame([("b", None), ("c", "0.25")], "hex_id string, cost_of_living string")
    got = sorted(tuple(r) for r in assembly.tagged_union(train, test).collect())
    assert got == [("a", 0.5, True), ("b", None, False), ("c", 0.25, False)]
    bad = spark.createDataFrame([("d", "n/a")], "hex_id string, cost_of_living string")
    with pytest.raises(Exception, match="n/a"):
        assembly.tagged_union(train, bad).collect()


def test_city_join_suffixes_clashes(spark):
    left = spark.createDataFrame([("h", "Q")], "hex_id string, closest_city string")
    right = spark.createDataFrame([("Q", 1.0, 2.0), ("Q", 3.0, 4.0)],
                                  "city string, hex_id double, v double")
    out = assembly.join_on_city(left, right)
    assert out.columns == ["hex_id", "closest_city", "hex_id_right", "v"]
    assert out.count() == 2  # repeated right keys multiply rows


def test_jobs_read_csv_tables(spark, sf0001, scratch):
    folder = os.path.join(scratch, "csv_tables")
    for name in ("prices", "census"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.option(
            "header", True).csv(os.path.join(folder, f"{name}.csv"))
    from_csv = sorted(tuple(r) for r in feature_jobs.price_summary(spark, folder).collect())
    from_parquet = sorted(tuple(r) for r in feature_jobs.price_summary(spark, sf0001).collect())
    assert from_csv == from_parquet
    assert (feature_jobs.census_ratios(spark, folder).count()
            == feature_jobs.census_ratios(spark, sf0001).count())
