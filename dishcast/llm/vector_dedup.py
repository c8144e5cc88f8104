"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors with a cosine above the threshold lie close in every random
projection. Within a label, vectors are sorted by a first projection and cut
into blocks, and only blocks whose ranges come close are compared. There every
projection is sorted again; a pair collides when one vector falls into the
window around the other, and pairs that collide often enough are verified
exactly. The count is calibrated from the binomial distribution so that a pair
right at the threshold is missed with a probability of at most 1 in 10,000.

Equal vectors are first merged into one with a count, and a pair of blocks
returns sums and one link for each vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.components import connected_components
from dishcast.llm.vectors import usable_vectors
from dishcast.operators.sizing import materialize

PROJECTIONS = 24
BLOCK_ROWS = 1024
MISSED = 1e-4
#: Half the window, in standard deviations of a projected difference at the threshold.
WINDOW = 1.6
#: The first projection leaves out pairs this many standard deviations apart (6 in 100,000 at the threshold).
REACH = 4.0


def needed_collisions(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The most collisions that a pair at the threshold has with a probability of 1 - ``missed``."""
    one = math.erf(window / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * one**count * (1 - one) ** (projections - count)
        if below > missed:
            return count
    return projections


def directions(length: int) -> np.ndarray:
    return np.random.default_rng(length).normal(size=(length, PROJECTIONS))


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two sets of unit vectors with a cosine of at least ``least``, by collision counts."""
    spread = math.sqrt(2 * (1 - least))
    axes = directions(left.shape[1])
    ours, theirs = left @ axes, right @ axes
    counts = np.zeros((len(left), len(right)), np.uint8)
    for k in range(PROJECTIONS):
        order = np.argsort(theirs[:, k])
        values = theirs[order, k]
        low = np.searchsorted(values, ours[:, k] - WINDOW * spread, "left").astype(np.uint16)
        high = np.searchsorted(values, ours[:, k] + WINDOW * spread, "right").astype(np.uint16)
        rank = np.empty(len(right), np.uint16)
        rank[order] = np.arange(len(right))
        counts += (rank[None, :] - low[:, None]) < (high - low)[:, None]  # wraps below the window
    i, j = np.nonzero(counts >= needed_collisions())
    near = np.concatenate([np.einsum("ij,ij->i", left[i[k : k + 65536]], right[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[near >= least], j[near >= least]


def _smallest_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches over links within one pair of blocks."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, *, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``least``.

    Takes (vec_id, embedding, label) and returns one row for each: (vec_id,
    n_links, component_id, kept). Rows without a label and vectors that are
    null, zero, or hold null or non-finite components link with nothing; only
    vectors of equal length are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units: list[bytes | None] = [None] * batch.num_rows
            first = np.zeros(batch.num_rows)
            for length, (own, matrix) in usable_vectors(batch["vector"])[1].items():
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
                matrix = matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True)) + 0.0
                first[own] = matrix @ directions(length)[:, 0]
                for row, unit in zip(own.tolist(), matrix):
                    units[row] = unit.tobytes()
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(units, pa.binary()), pa.array(first)], ["vec_id", "label", "unit", "first"])

    units = rows.mapInArrow(normalise, "vec_id bigint, label string, unit binary, first double")
    units = materialize(units.withColumn("class", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(), F.sha2("unit", 256))))
    # One row for each different vector of a label, under its smallest id.
    classes = units.where(F.col("class").isNotNull()).groupBy("label", "class").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.min("first").alias("first")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["label", "length", "low", "high", "vec_ids", "copies", "units"]
        for batch in batches:
            ids, copies, first = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "copies", "first"))
            labels = np.array(batch["label"].to_pylist(), object)
            lengths = np.array([len(u) for u in batch["unit"].to_pylist()]) // 8
            data = batch["unit"].to_pylist()
            new = np.flatnonzero((labels[1:] != labels[:-1]) | (lengths[1:] != lengths[:-1])) + 1
            for start, end in zip([0, *new], [*new, len(ids)]):
                for at in range(start, end, BLOCK_ROWS):
                    own = slice(at, min(at + BLOCK_ROWS, end))
                    row = [labels[at], int(lengths[at]), float(first[own].min()), float(first[own].max()), ids[own].astype("<i8").tobytes(), copies[own].astype("<i8").tobytes(), b"".join(data[own])]
                    yield pa.record_batch([pa.array([x]) for x in row], names)

    ordered = classes.withColumn("length", F.length("unit")).repartitionByRange("label", "length", "first").sortWithinPartitions("label", "length", "first")
    blocks = ordered.select("label", "vec_id", "copies", "first", "unit").mapInArrow(
        pack, "label string, length bigint, low double, high double, vec_ids binary, copies binary, units binary"
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    reach = REACH * math.sqrt(2 * (1 - least))
    bounds = blocks.select("label", "length", "block", "low", "high")
    pairs = bounds.alias("a").join(bounds.alias("b"), ["label", "length"]).where(
        (F.col("a.block") <= F.col("b.block")) & (F.col("b.low") <= F.col("a.high") + reach) & (F.col("a.low") <= F.col("b.high") + reach)
    ).select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))
    load = lambda side: blocks.select(F.col("block").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("vec_ids", "copies", "units")), *(["length"] if side == "left" else []))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                read = lambda side, what, kind: np.frombuffer(row[f"{side}_{what}"], kind)
                left, right = (read(s, "units", "<f8").reshape(-1, row["length"]) for s in ("left", "right"))
                i, j = linked_pairs(left, right, least)
                ids, copies, same = read("left", "vec_ids", "<i8"), read("left", "copies", "<i8"), row["left"] == row["right"]
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(ids)
                    ids, copies = np.append(ids, read("right", "vec_ids", "<i8")), np.append(copies, read("right", "copies", "<i8"))
                by_id = np.argsort(ids)
                place = np.argsort(by_id)
                ids, copies, i, j = ids[by_id], copies[by_id], place[i], place[j]
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                linked = np.flatnonzero(links)
                yield pa.record_batch(
                    [ids[linked], links[linked].astype(np.int64), ids[_smallest_reached(len(ids), i, j)][linked]], ["vec_id", "links", "smallest"]
                )

    found = materialize(
        pairs.join(load("left"), "left").join(load("right"), "right").mapInArrow(compare, "vec_id bigint, links bigint, smallest bigint")
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("smallest").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    merged = (
        classes.select("label", "class", "vec_id", "copies")
        .join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return (
        units.select("vec_id", "label", "class")
        .join(merged, ["label", "class"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("vec_id"))
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings`` with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
