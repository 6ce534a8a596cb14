"""Structured Streaming jobs over ping files as they arrive.

``index_stream`` appends indexed pings with the file sink, whose commit log
makes every input row land exactly once across restarts.

``track_dwells`` keeps dwell times and the cell profile current under late
data.  A late ping can split, merge or shorten visits, so an append-only log of
first answers would be wrong.  But it never changes what lies before the visit
that it falls into or follows.  Each micro-batch therefore recomputes a device's
dwells from the start of that visit only:

* If all new pings of a device are later than its others, the start of its last
  visit and its pings at its latest time are all that is needed.  These few rows
  per device are the ``tails``, the state carried from batch to batch.
* If some are late, the visit before the earliest is looked up in the stored
  dwells, newest days first, and the device's pings since then are read again.

The new dwells are appended, with a ``cut`` per device: dwells of earlier batches
that begin at or after it no longer count.  All tables are written by batch id and
a batch reads only what earlier ones wrote, so a batch that is replayed replaces
its own rows.  Progress lives in the streaming checkpoint; a restart resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import epoch_to_ntz, ntz_to_epoch
from tessera.operators import mobility
from tessera.session import checkpoint_dir
from tessera.sources import sinks
from tessera.sources.tables import SCHEMAS

DAY_S = 86400
DWELLS = "device_id bigint, hex_id string, t bigint, dwell_s bigint"
TAILS = "device_id bigint, hex_id string, t bigint, first_t bigint, last_t bigint"
CUTS = "device_id bigint, cut_t bigint, cut_hex string"


def ping_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                batch_bytes: int | None = None) -> DataFrame:
    """Raw pings read as a stream, oldest file first.

    With ``batch_bytes`` a batch takes as many files as fit, whatever their number.
    A backlog of small files then costs no more batches than its size asks for.
    """
    limit = (("maxBytesPerTrigger", batch_bytes) if batch_bytes
             else ("maxFilesPerTrigger", files_per_batch))
    return spark.readStream.schema(SCHEMAS["pings"]).option(*limit).parquet(source)


def index_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                 batch_bytes: int | None = None) -> DataFrame:
    """Append every arriving ping, indexed, to the Parquet table ``target``."""
    query = (mobility.index_pings(ping_stream(spark, source, batch_bytes=batch_bytes)).writeStream
             .format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.parquet(target)


def _earlier(spark: SparkSession, root: str, table: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of a table that batches before ``batch_id`` wrote."""
    if not sinks.path_exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], f"{schema}, batch bigint, day bigint")
    return (spark.read.schema(f"{schema}, batch bigint, day bigint").option("basePath", f"{root}/{table}")
            .parquet(f"{root}/{table}").where(F.col("batch") < batch_id))


def _write(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Store the rows of a batch by day, replacing those of an earlier attempt."""
    day = F.floor(F.col("t") / DAY_S) if "t" in rows.columns else F.lit(0)
    (rows.withColumn("day", day).write.mode("overwrite").partitionBy("day")
     .parquet(f"{root}/{table}/batch={batch_id}"))


def _valid(dwells: DataFrame, cuts: DataFrame) -> DataFrame:
    """The stored dwells that no later batch has replaced."""
    later = Window.partitionBy("device_id").orderBy(F.desc("batch")).rowsBetween(
        Window.unboundedPreceding, -1)
    limits = cuts.select("device_id", "batch", F.min(F.struct("cut_t", "cut_hex")).over(later)
                         .alias("cut")).where("cut is not null")
    begun = F.struct(F.col("t").alias("cut_t"), F.col("hex_id").alias("cut_hex"))
    return (dwells.join(limits, ["device_id", "batch"], "left")
            .where(F.col("cut").isNull() | (begun < F.col("cut"))).drop("cut"))


def _visits_before(late: DataFrame, dwells: DataFrame, cuts: DataFrame) -> DataFrame:
    """``(device_id, t, hex_id)``: the last visit of each device that began before its ``since``.

    Days are searched from the latest back, twice as many at each step, until every device
    has its visit.  Each has one, for ``late`` lists only devices with earlier pings.
    """
    cuts = cuts.join(late.select("device_id"), "device_id", "left_semi")
    found, days = None, 1
    end = late.agg(F.max("since")).first()[0]
    while end is not None:
        last_day = end // DAY_S
        part = dwells.where(F.col("day").between(last_day - days + 1, last_day))
        near = (_valid(part.join(late, "device_id").where("t < since"), cuts)
                .groupBy("device_id").agg(F.max(F.struct("t", "hex_id")).alias("visit"))
                .select("device_id", "visit.t", "visit.hex_id").checkpoint())
        found = near if found is None else found.unionByName(near)
        late = late.join(near.select("device_id"), "device_id", "left_anti").checkpoint()
        end = None if late.isEmpty() else (last_day - days + 1) * DAY_S - 1
        days *= 2
    return found


def _store_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    indexed = mobility.index_pings(batch)
    visitors = indexed.where("hex_id is not null").select("hex_id", "device_id").distinct()
    visitors.write.mode("overwrite").parquet(f"{root}/visitors/batch={batch_id}")
    _write(indexed.select("device_id", "hex_id", ntz_to_epoch("timestamp").alias("t"))
           .where("device_id is not null and hex_id is not null and t is not null"),
           root, "pings", batch_id)
    new = spark.read.schema("device_id bigint, hex_id string, t bigint").parquet(
        f"{root}/pings/batch={batch_id}").drop("day")

    # Batches write their state in turn to two folders, so a replay finds what it started from.
    before = f"{root}/tails/{(batch_id + 1) % 2}"
    tails = (spark.read.schema(TAILS).parquet(before) if batch_id
             else spark.createDataFrame([], TAILS))
    known = tails.groupBy("device_id").agg(F.min("first_t").alias("first_t"),
                                           F.max("last_t").alias("last_t"))
    touched = (new.groupBy("device_id").agg(F.min("t").alias("since"))
               .join(known, "device_id", "left").checkpoint())
    late = touched.where("since <= last_t").select("device_id", "since", "first_t")
    context = tails.join(touched.where("since > last_t").select("device_id"), "device_id").select(
        "device_id", "hex_id", "t")
    oldest = late.agg(F.min("since")).first()[0]
    if oldest is not None:
        again = (_earlier(spark, root, "pings", "device_id bigint, hex_id string, t bigint", batch_id)
                 .where(F.col("day") >= oldest // DAY_S).join(late, "device_id")
                 .where("t >= since").select("device_id", "hex_id", "t"))
        context = context.unionByName(again)
        inside = late.where("since > first_t").select("device_id", "since").checkpoint()
        if not inside.isEmpty():
            context = context.unionByName(_visits_before(
                inside, _earlier(spark, root, "dwells", DWELLS, batch_id),
                _earlier(spark, root, "cuts", CUTS, batch_id)))

    context = context.checkpoint()
    start = F.min(F.struct("t", "hex_id"))
    cuts = context.unionByName(new).groupBy("device_id").agg(start.alias("cut")).select(
        "device_id", F.col("cut.t").alias("cut_t"), F.col("cut.hex_id").alias("cut_hex"))
    _write(cuts, root, "cuts", batch_id)
    points = context.unionByName(new)
    dwells = mobility.dwell_times(points.withColumn("timestamp", epoch_to_ntz("t")))
    _write(dwells.select("device_id", "hex_id", ntz_to_epoch("entered").alias("t"), "dwell_s"),
           root, "dwells", batch_id)

    made = spark.read.schema(DWELLS).parquet(f"{root}/dwells/batch={batch_id}").drop("day")
    ends = (points.groupBy("device_id").agg(F.max("t").alias("last_t"))
            .join(touched.select("device_id", F.least("first_t", "since").alias("first_t")), "device_id"))
    visits = (made.join(ends, "device_id").where("t < last_t").groupBy("device_id", "first_t", "last_t")
              .agg(F.max(F.struct("t", "hex_id")).alias("visit"))
              .select("device_id", "visit.hex_id", "visit.t", "first_t", "last_t"))
    latest = points.join(ends, "device_id").where("t = last_t").select(*visits.columns)
    kept = tails.join(touched.select("device_id"), "device_id", "left_anti")
    (kept.unionByName(visits).unionByName(latest).write.mode("overwrite")
     .parquet(f"{root}/tails/{batch_id % 2}"))


def track_dwells(spark: SparkSession, source: str, root: str, files_per_batch: int = 1,
                 stop_after_batches: int | None = None, batch_bytes: int | None = None) -> None:
    """Run the dwell-tracking stream over all available files, then stop.

    ``stop_after_batches`` ends the run early (a controlled stop); the next run
    resumes from the checkpoint.
    """
    checkpoint_dir(spark)
    stream = ping_stream(spark, source, files_per_batch, batch_bytes)
    seen = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise _Stop()
        _store_batch(batch, batch_id, root)
        seen["n"] += 1

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:  # the controlled stop surfaces as a query failure
        if stop_after_batches is None or "_Stop" not in str(err):
            raise


class _Stop(Exception):
    pass


def current_dwells(spark: SparkSession, root: str) -> DataFrame:
    """Dwell rows of all pings so far."""
    every = 1 << 62
    return _valid(_earlier(spark, root, "dwells", DWELLS, every),
                  _earlier(spark, root, "cuts", CUTS, every)).select(
        "device_id", "hex_id", epoch_to_ntz("t").alias("entered"), "dwell_s")


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and median dwell of each cell for all pings so far."""
    seen = (spark.read.schema("hex_id string, device_id bigint").parquet(f"{root}/visitors")
            if sinks.path_exists(spark, f"{root}/visitors")
            else spark.createDataFrame([], "hex_id string, device_id bigint"))
    medians = mobility.cell_median_dwell(current_dwells(spark, root))
    return (mobility.cell_visitors(seen).join(medians, "hex_id", "left")
            .select("hex_id", "devices_count", "duration_s"))
