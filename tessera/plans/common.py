"""Shared pieces of the runnable jobs: table access, output folders and schemas."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators import geo
from tessera.operators.mobility import index_pings
from tessera.session import job_dir
from tessera.sources.tables import Tables

PROFILE_SCHEMA = T.StructType([
    T.StructField("hex_id", T.StringType()),
    T.StructField("devices_count", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
])


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def indexed_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_pings(tables(spark, tables_dir).pings)


def output(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_dir(spark, tables_dir, name)


def anchors(spark: SparkSession, tables_dir: str) -> list[geo.Anchor]:
    return geo.load_anchors(tables(spark, tables_dir).anchors)


def anchor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return geo.cell_anchor_features(t.addresses.select("hex_id", "lat", "lon"),
                                    anchors(spark, tables_dir))


def anchor_features_schema(anchor_list: list[geo.Anchor]) -> T.StructType:
    fields = [T.StructField("hex_id", T.StringType()), T.StructField("lat", T.DoubleType()),
              T.StructField("lon", T.DoubleType())]
    fields += [T.StructField(a.column, T.DoubleType()) for a in anchor_list]
    fields.append(T.StructField("closest_city", T.StringType()))
    return T.StructType(fields)


FORMAT_VERSION = 6  # bump when stored intermediate results change meaning


def fingerprint(spark: SparkSession, tables_dir: str, params: dict | None = None) -> str:
    """Digest of the input files (names, sizes, times) and of ``params``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        listing.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    text = "\n".join(sorted(listing)) + json.dumps(params or {}, sort_keys=True)
    return hashlib.sha256(f"{text}|{FORMAT_VERSION}".encode()).hexdigest()[:16]
