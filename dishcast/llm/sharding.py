"""Contiguous shards of nearly equal weight, from prefix sums over partitions.

Rows are range-partitioned and sorted once, and stored. From then on a row is
known by its partition and its place there. Weights are added up by partition,
running totals over these few sums tell where each partition begins, and the
cuts lie at equal steps of the total. Only the partitions that hold a cut, at
most one for each shard, are looked at row by row; all other rows follow from
their partition. Rows themselves are moved only for the first sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishcast.tables import fresh_dir

SHARDS = 16


def _shard(doubled: str, shards: int) -> Column:
    """The shard of a doubled running weight; all rows of a table without weight are in shard 0."""
    return F.least(F.expr(f"coalesce({doubled} * {shards} div nullif(2 * total, 0), 0)"), F.lit(shards - 1))


def contiguous_shards(rows: DataFrame, weight: str, order: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0) to every row.

    Shards follow one another in ascending ``order``, nulls first, and a row
    belongs to the shard in which its middle falls. So a shard's weight is off
    an equal share by no more than half a row at either end; a row that weighs
    more than a share can leave shards empty. Rows equal in ``order`` are all
    kept and may fall into neighbouring shards, in any order among themselves.
    A null weight counts as 0. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "shards")
    kept = rows.drop("shard", "slot")
    own = kept.select(
        F.struct(*[F.col(f"`{name}`") for name in kept.columns]).alias("row"),
        F.coalesce(F.col(f"`{weight}`").cast("long"), F.lit(0)).alias("weight"),
        F.monotonically_increasing_id().alias("tie"),  # spreads equal rows over partitions
    )
    keys = [*(F.col(f"row.`{name}`") for name in order), F.col("tie")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = own.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    ranged.select("row", "weight", F.monotonically_increasing_id().alias("place")).write.parquet(path)
    stored = spark.read.parquet(path).select(
        "row", "weight", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("at")
    )
    spans = _spans(stored, shards)
    own_span = (F.col("s.part") == F.col("r.part")) & (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("end"))
    # One span for each partition and cut.
    placed = stored.alias("r").join(F.broadcast(spans.alias("s")), own_span)
    return placed.select("row.*", F.col("shard").cast("int"), (F.col("first_slot") + F.col("at") - F.col("begin")).alias("slot"))


def _spans(stored: DataFrame, shards: int) -> DataFrame:
    """(part, begin, end, shard, first_slot): runs of rows of one partition that fall into one shard."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy("part").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    parts = sums.select(
        "part",
        "weight",
        F.coalesce(F.sum("weight").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("weight").over(Window.partitionBy()).alias("total"),
    ).withColumns({"low": _shard("2 * before", shards), "high": _shard("2 * (before + weight)", shards)})
    whole = parts.where("low = high").select("part", "rows_before", F.lit(0).cast("long").alias("begin"), F.col("low").alias("shard"))

    cut = parts.where("low <> high").select("part", "before", "rows_before", "total")
    running = F.sum("weight").over(Window.partitionBy("part").orderBy("at"))
    rows = stored.select("part", "at", "weight").join(F.broadcast(cut), "part")
    middles = rows.withColumn("middle", 2 * (F.col("before") + running) - F.col("weight"))
    split = (
        middles.withColumn("shard", _shard("middle", shards))
        .groupBy("part", "rows_before", "shard")
        .agg(F.min("at").alias("begin"))
    )

    spans = whole.unionByName(split)
    number = F.col("rows_before") + F.col("begin")
    return spans.select(
        "part",
        "begin",
        F.lead("begin", 1, 1 << 33).over(Window.partitionBy("part").orderBy("begin")).alias("end"),
        "shard",
        (number - F.min(number).over(Window.partitionBy("shard"))).alias("first_slot"),
    )


def write_shards(rows: DataFrame, path: str, weight: str, order: Sequence[str], shards: int = SHARDS) -> None:
    """Write each shard to its own folder ``shard=<number>`` below ``path``, which must not exist yet."""
    contiguous_shards(rows, weight, order, shards).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of ``documents`` with nearly equal bytes, in order of their ids.

    A document weighs the UTF-8 bytes of its text and one more, so empty and
    null texts count too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return contiguous_shards(sizes, "size", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


CONTIGUOUS_SHARDS_SQL = """
WITH sized AS (
  SELECT doc_id, CAST(strlen(COALESCE(text, '')) + 1 AS BIGINT) AS size FROM documents),
placed AS (
  SELECT *, 2 * SUM(size) OVER (ORDER BY doc_id) - size AS middle, 2 * SUM(size) OVER () AS total FROM sized),
dealt AS (
  SELECT doc_id, size, CAST(middle * 16 // total AS INTEGER) AS shard FROM placed)
SELECT *, ROW_NUMBER() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM dealt
"""
