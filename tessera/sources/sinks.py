"""Sinks: whole-table replacement, appends and atomic swaps on Hadoop paths.

Every output the jobs write is either replaced whole on rerun (``overwrite``)
or appended in finished units whose completion is recorded separately, so a
lost executor or a restarted driver never leaves a half-written table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header in every part file; nulls are empty fields."""
    df.write.mode(mode).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("mode", "FAILFAST").csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty if it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, replacing any previous one."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Contents of a small marker file written by ``touch``."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [n for n in list_names(spark, path) if n.startswith("v") and n[1:].isdigit()]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of a versioned table, if any.

    A version counts as finished once Spark's job commit has written its
    ``_SUCCESS`` marker, so a version cut short by a failure is never read.
    """
    for name in sorted(_versions(spark, path), reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def publish_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a small table as a whole by publishing a new numbered version.

    The rows are written to a fresh folder ``v<n+1>``; readers switch to it only
    when its commit marker exists, so they see the old table or the new one,
    never a partial one.  Older versions stay as history.
    """
    spark = df.sparkSession
    numbers = [int(n[1:]) for n in _versions(spark, path)]
    folder = f"{path.rstrip('/')}/v{(max(numbers) + 1 if numbers else 1):08d}"
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(folder)
    elif fmt == "json":
        df.write.mode("errorifexists").json(folder)
    else:
        df.write.mode("errorifexists").option("header", True).csv(folder)
    return folder
