"""Structured Streaming jobs over landing folders of daily export rows and receipts.

Each job reads new files as they land (declared schema, never inferred),
keeps its progress in a checkpoint folder, and writes every micro-batch to
folders named after its batch id. A batch replayed after a failure replaces its
own earlier, partial output, so a job can be stopped and restarted any number
of times without losing or duplicating rows.

Runs use ``Trigger.AvailableNow``: process what has landed, then stop. Run
the job again (same checkpoint) to pick up files that landed since.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishcast.functions.parsing import parse_cn_date
from dishcast.operators.cleaning import trimmed_labels, typed_temperatures, valid_dish_rows, with_series_key
from dishcast.operators.history import DAILY_NONNULL, DAILY_ROWS, DAILY_SUM, DEFAULT_HORIZONS, daily_totals, stat_columns
from dishcast.operators.tickets import item_ids_strict, opened_at
from dishcast.streaming.batch_sums import add_sums, read_sums

SERIES = ("store_id", "dish_id")
FRAME = (*SERIES, "feature_day")
# Receipts count only when exported before the end of the second day after opening.
TICKET_LATENESS_DAYS = 3


def _landing(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# Typed ingest with quarantine -----------------------------------------------

def typed_daily_rows(rows: DataFrame) -> DataFrame:
    """Per-dish rows typed for the daily table: key, day, trimmed labels, temperatures."""
    typed = typed_temperatures(trimmed_labels(with_series_key(rows)))
    return typed.select(
        "store_id", "dish_id", "day", "day_weather", "night_weather", "day_temp", "night_temp",
        "wind", "is_workday", "is_holiday", "amount", "exported_at",
    )


def ingest_daily_files(spark: SparkSession, landing: str, schema: T.StructType, output: str,
                       quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stream landed per-dish rows into a typed daily table and a quarantine table.

    Rows that are header lines or have no valid day go to ``quarantine`` with
    their reason; all others go, typed, to ``output``. Each micro-batch is
    read once and written to both tables under a folder named after its batch
    id, replacing that folder if the batch is replayed after a failure, so
    every row lands exactly once. Read the tables with :func:`read_ingested`.
    """
    src = _landing(spark, landing, schema, max_files_per_trigger)
    reason = (
        F.when(F.coalesce(F.col("date_text") == F.lit("date"), F.lit(False)), F.lit("header"))
        .when(F.col("date_text").isNull(), F.lit("day_null"))
        .when(parse_cn_date("date_text").isNull(), F.lit("day_malformed"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", reason).persist()
        try:
            good = typed_daily_rows(tagged.where(F.col("reason").isNull()))
            good.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
            bad = tagged.where(F.col("reason").isNotNull())
            bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
        finally:
            tagged.unpersist()

    _run(src.writeStream.foreachBatch(write), checkpoint)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`ingest_daily_files`, without its batch folders' ids."""
    return spark.read.parquet(path).drop("batch_id")


# Lagged features kept up to date ---------------------------------------------

def frame_sums(rows: DataFrame, keys: Sequence[str], horizons: Sequence[int], gap_days: int) -> DataFrame:
    """What ``rows`` add to the frames of each feature day: one row per (keys, feature_day), all horizons side by side.

    A row of day D belongs to the frames of D+gap+1 … D+gap+N. Only daily
    totals are moved, each series to one task, and fanned out there.
    """
    daily = daily_totals(rows, keys, "day", "amount").repartition(*keys)
    offsets = F.sequence(F.lit(1 + gap_days), F.lit(max(horizons) + gap_days))
    fanned = daily.select("*", F.explode(offsets).alias("_offset")).withColumn("feature_day", F.date_add("day", F.col("_offset")))
    sums = []
    for n in sorted(horizons):
        inside = F.col("_offset") <= n + gap_days
        sums += [F.sum(F.when(inside, F.col(DAILY_SUM))).alias(f"total_{n}"), F.sum(F.when(inside, F.col(DAILY_NONNULL))).alias(f"nonnull_{n}")]
    in_shortest = F.when(F.col("_offset") <= min(horizons) + gap_days, F.col(DAILY_ROWS))
    return fanned.groupBy(*keys, "feature_day").agg(*sums, F.sum(in_shortest).alias("rows"))


def stream_lagged_features(spark: SparkSession, landing: str, schema: T.StructType, output: str,
                           checkpoint: str, horizons: Sequence[int] = DEFAULT_HORIZONS, gap_days: int = 1,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep lagged per-dish sums and counts current as export rows stream in.

    Each valid row adds to the frames of the feature days D+2 … D+N+1 it
    belongs to. Every micro-batch is read once: its valid rows go to
    ``output/rows`` and their sums by series and feature day to
    ``output/frames``, both under its batch id, so a replayed batch replaces
    itself and a row never shows without its frames for longer than a batch
    takes. The sums add up to the frames whatever the order of days: no state
    is kept, and no row is ever too late.
    """
    src = _landing(spark, landing, schema, max_files_per_trigger)
    rows = valid_dish_rows(src).select(*SERIES, "day", "amount")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(output, "rows", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(path)
        add_sums(frame_sums(stored, SERIES, horizons, gap_days), os.path.join(output, "frames"), batch_id, FRAME)

    _run(rows.writeStream.foreachBatch(write), checkpoint)


def current_lagged_features(spark: SparkSession, output: str, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """The feature table as of the last completed micro-batch.

    Each (series, feature day) adds up the latest fold and the batches since; rows
    get the features of their day, and rows whose shortest frame is empty
    are left out, as in the batch computation.
    """
    summed = read_sums(spark, os.path.join(output, "frames"), FRAME).where(F.col("rows") > 0)
    features = summed.select(*SERIES, F.col("feature_day").alias("day"), *[
        c for n in sorted(horizons) for c in (
            F.col(f"total_{n}").alias(f"sum_{n}d"), F.try_divide(f"total_{n}", f"nonnull_{n}").alias(f"mean_{n}d"))])
    rows = spark.read.parquet(os.path.join(output, "rows"))
    out = rows.join(features, [*SERIES, "day"])
    return out.select(*SERIES, "day", "amount", *stat_columns(horizons))


# Receipt demand ----------------------------------------------------------------

def stream_ticket_units(spark: SparkSession, landing: str, schema: T.StructType, output: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Add the units of each receipt that counts to the daily sums in ``output``.

    A receipt counts when its open time parses, its item list is all ids, and
    it was exported before the end of the second day after opening. The ids of
    counted receipts are kept as stream state in ``checkpoint``, without a time
    limit, so a copy is dropped however late it comes and no receipt is lost to
    another one's date. The state grows by one id for each receipt; for long
    streams choose the RocksDB state store, which keeps it on disk.
    """
    src = _landing(spark, landing, schema, max_files_per_trigger)
    t = src.select(
        "ticket_id", "store_id", "exported_at", F.to_date(opened_at("opened")).alias("day"),
        item_ids_strict("items").alias("dish_ids"),
    )
    on_time = F.col("exported_at") < F.date_add("day", TICKET_LATENESS_DAYS).cast("timestamp_ntz")
    counted = t.where(F.col("day").isNotNull() & F.col("dish_ids").isNotNull() & on_time)
    once = counted.select("ticket_id", "store_id", "day", "dish_ids").dropDuplicates(["ticket_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        units = batch.select("store_id", F.explode("dish_ids").alias("dish_id"), "day")
        add_sums(units.groupBy(*SERIES, "day").agg(F.count(F.lit(1)).alias("units")), output, batch_id, (*SERIES, "day"))

    _run(once.writeStream.foreachBatch(write), checkpoint)


def daily_units_view(spark: SparkSession, output: str) -> DataFrame:
    """Units per (store, dish, day) over the receipts streamed so far, each ticket once."""
    return read_sums(spark, output, (*SERIES, "day"))
