"""Line deduplication with levelled sorted runs of line counts.

Documents come in batches. A batch's line keys are counted, keys already known
to be frequent are taken out by a merge anti-join with the settled run, and
the rest is added as a new sorted run. When a level has enough runs they are
compacted into one run of the next level, and keys that reach the limit move
to the settled run. The last compaction leaves every frequent key there, so
the result does not depend on how documents are dealt to batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.words import NOT_SPACE, find_words, slices
from dishcast.operators.sizing import broadcast_if_small
from dishcast.tables import fresh_dir

#: Runs of one level that are compacted into one.
RUNS_PER_LEVEL = 2
BATCHES = 4
#: Frequent keys (16 bytes each) that are broadcast at most; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
_KEY = ["h1", "h2"]
_NOT_BREAK = np.arange(256) != 10


def line_keys(data: np.ndarray, offsets: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Text number, line number and two hashes of every line key of ``min_length`` characters or more.

    A key is the line without ASCII white space at its ends and with A-Z in
    lower case. Empty keys never come out.
    """
    lines = find_words(data, offsets, _NOT_BREAK)
    breaks = np.flatnonzero(data == 10)
    text = np.repeat(np.arange(len(offsets) - 1), lines.counts())
    place = np.searchsorted(breaks, lines.starts) - np.searchsorted(breaks, offsets)[text]
    for edge, step, at in ((lines.starts, 1, 0), (lines.ends, -1, -1)):
        rest = np.arange(len(edge))
        while len(rest := rest[(lines.starts[rest] < lines.ends[rest]) & ~NOT_SPACE[lines.data[edge[rest] + at]]]):
            edge[rest] += step
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    kept = np.flatnonzero(characters[lines.ends] - characters[lines.starts] >= max(min_length, 1))
    lines.starts, lines.ends = lines.starts[kept], lines.ends[kept]
    return text[kept], place[kept], lines.hashes(), lines.hashes(seed=1)


class LineRuns:
    """Sorted runs of (h1, h2, n) by level, and the settled run of frequent keys, as tables in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str, least: int):
        self.spark, self.folder, self.least = spark, folder, least
        self.levels: dict[int, list[str]] = {}
        self.settled: list[str] = []
        self.written = 0

    def _write(self, keys: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written}"
        keys.repartition(*_KEY).sortWithinPartitions(*_KEY).write.parquet(path)
        return path

    def frequent(self) -> DataFrame:
        """Keys that reached the limit so far."""
        if not self.settled:
            return self.spark.createDataFrame([], "h1 bigint, h2 bigint")
        return self.spark.read.parquet(*self.settled).select(*_KEY)

    def add(self, counts: DataFrame) -> None:
        """Add a batch's (h1, h2, n), leaving out keys that are settled, and compact full levels."""
        new = counts.join(self.frequent(), _KEY, "left_anti") if self.settled else counts
        self.levels.setdefault(0, []).append(self._write(new))
        level = 0
        while len(self.levels.get(level, [])) >= RUNS_PER_LEVEL:
            self.compact(self.levels.pop(level), level + 1)
            level += 1

    def compact(self, runs: list[str], level: int) -> None:
        """Merge runs into one of ``level``; keys that reach the limit go to the settled run."""
        merged = self._write(self.spark.read.parquet(*runs).groupBy(*_KEY).agg(F.sum("n").alias("n")))
        self.levels.setdefault(level, []).append(merged)
        self.settled.append(self._write(self.spark.read.parquet(merged).where(F.col("n") >= self.least).select(*_KEY)))

    def close(self) -> None:
        """Compact all levels into one, after which the settled run is complete."""
        runs = [run for level in sorted(self.levels) for run in self.levels[level]]
        if len(runs) > 1 or not self.settled:
            self.compact(runs, max(self.levels, default=0) + 1)


def drop_frequent_lines(documents: DataFrame, *, min_documents: int = 10, min_length: int = 1, batches: int = BATCHES) -> DataFrame:
    """Drop every line whose key is found in at least ``min_documents`` documents, from all of them.

    Returns the documents' columns with the kept lines as ``text``, and
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these two names
    are replaced. Keys shorter than ``min_length`` characters never count. Each
    row is a document; a null text is one empty line. A text that loses all its
    lines becomes empty.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "line-runs")
    rows = documents.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    row_key = F.xxhash64("doc_id", "text")  # equal rows lose the same lines
    kind = documents.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"]):
                text, place, *hashes = line_keys(data, offsets, min_length)
                owner = [batch[name].take(pa.array(text + row)) for name in ("row_key", "doc_id")]
                yield pa.record_batch(
                    [*owner, pa.array(place.astype(np.int32)), *(pa.array(h.view(np.int64)) for h in hashes)],
                    ["row_key", "doc_id", "at", *_KEY],
                )

    lines = rows.select(row_key.alias("row_key"), "doc_id", "text").mapInArrow(
        keys, f"row_key bigint, doc_id {kind}, at int, h1 bigint, h2 bigint"
    )
    lines.withColumn("batch", F.pmod("row_key", F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    stored = spark.read.schema("row_key bigint, at int, h1 bigint, h2 bigint, batch bigint, doc_id " + kind).parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_documents)
    for batch in range(batches):
        own = stored.where(F.col("batch") == batch)
        # A row's first line with a key stands for the row; equal rows count as often as they come.
        once = own.groupBy("row_key", "doc_id", "at", *_KEY).count().groupBy("row_key", "doc_id", *_KEY).agg(F.max("count").alias("n"))
        runs.add(once.groupBy(*_KEY).agg(F.sum("n").alias("n")))
    runs.close()

    frequent = broadcast_if_small(runs.frequent().distinct(), BROADCAST_KEYS)
    dropped = stored.join(frequent, _KEY, "left_semi").groupBy("row_key", "doc_id").agg(F.collect_set("at").alias("dropped"))
    left = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("l"), row_key.alias("own_key"))
    same = (F.col("own_key") == F.col("r.row_key")) & F.col("l.doc_id").eqNullSafe(F.col("r.doc_id"))
    joined = left.join(dropped.alias("r"), same, "left")
    parts = F.split("l.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "r.dropped")
    text = F.when(F.col("r.dropped").isNull(), F.col("l.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    )
    return joined.select(
        *(text.alias("text") if name == "text" else F.col(f"l.`{name}`") for name in rows.columns),
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("r.dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` without lines found in ten or more of them."""
    kept = drop_frequent_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


KEPT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, UNNEST(string_split(COALESCE(text, ''), chr(10))) AS line,
         UNNEST(range(len(string_split(COALESCE(text, ''), chr(10))))) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
frequent AS (
  SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING COUNT(DISTINCT doc_id) >= 10)
SELECT doc_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE key IN (SELECT key FROM frequent)) AS n_dropped,
       sha256(COALESCE(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE key NOT IN (SELECT key FROM frequent)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
