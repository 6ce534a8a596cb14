"""Properties checked over many generated inputs in one Spark job each."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import fold, replace_first, strip_prefix
from tessera.learn.validation import fold_of_rank

ALPHABET = "aIbrá ñ-Ib"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_replace_first_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.o for r in df.select(replace_first("t", "Ib", "San Ib").alias("o")).collect()]
    assert got == [t.replace("Ib", "San Ib", 1) for t in texts]
    pre = [r.o for r in df.select(strip_prefix("t", "a ").alias("o")).collect()]
    assert pre == [t[2:] if t.startswith("a ") else t for t in texts]


def test_fold_is_idempotent_and_case_blind(spark):
    rng = random.Random(3)
    words = ["Ñandú", "SAN  miguel", " Los Ríos ", "El-Oro", "CAÑAR", "zamora chinchipe"]
    texts = [rng.choice(words) + rng.choice(["", " ", "!!"]) for _ in range(50)]
    df = spark.createDataFrame([(t, t.upper()) for t in texts], "t string, u string")
    rows = df.select(fold("t").alias("a"), fold("u").alias("b"),
                     fold(fold("t")).alias("c")).collect()
    assert all(r.a == r.b == r.c for r in rows)
    assert all("  " not in r.a and r.a == r.a.strip() for r in rows)


def test_fold_blocks_have_expected_sizes(spark):
    n_values = list(range(1, 31))
    df = spark.createDataFrame([(n, i) for n in n_values for i in range(n)], "n int, i int")
    parts = [df.where(F.col("n") == n).select("n", fold_of_rank(F.col("i"), n, 5).alias("f"))
             for n in n_values]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {(r.n, r.f): r["count"] for r in union.groupBy("n", "f").count().collect()}
    out = {n: [counts.get((n, k), 0) for k in range(5)] for n in n_values}
    for n, sizes in out.items():
        q, r = divmod(n, 5)
        assert sizes == [q + 1] * r + [q] * (5 - r), n
