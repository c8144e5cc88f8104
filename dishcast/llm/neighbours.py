"""Nearest neighbours with a vantage-point tree for each shard of the vectors.

A shard is a bounded run of rows, packed with its tree into one row of an index
table. Queries are packed into blocks, and every block searches every shard, spread
over all tasks.
A subtree is skipped when the triangle inequality, stretched by a factor,
places it beyond the nearest found so far: factor one is exact, larger factors
skip more. Shards return their nearest, which are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishcast.llm.vectors import usable_vectors
from dishcast.operators.sizing import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 256
LEAF_ROWS = 512
_NODE = np.dtype([("end", "<i4"), ("middle", "<i4"), ("right", "<i4"), ("near", "<f8", 2), ("far", "<f8", 2)])
_ROUNDING = 1e-9


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision; equal points give equal distances."""
    return np.sqrt(((queries[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' order in the tree, and its nodes in preorder.

    A node covers a range of rows: its vantage point, then the nearer half,
    then the farther half, each with its smallest and largest distance.
    """
    order, nodes = np.arange(len(vectors)), []
    stack = [(0, len(vectors), -1)]
    while stack:
        start, end, parent = stack.pop()
        if parent >= 0:
            nodes[parent]["right"] = len(nodes)
        node = np.zeros((), _NODE)
        node["end"], node["middle"] = end, -1
        nodes.append(node)
        if end - start <= LEAF_ROWS:
            continue
        rest = order[start + 1 : end]
        away = distances(vectors[order[start]][None], vectors[rest])[0]
        half = len(rest) // 2
        by_distance = np.argsort(away, kind="stable")
        order[start + 1 : end], away = rest[by_distance], away[by_distance]
        node["middle"] = start + 1 + half
        node["near"], node["far"] = (away[0], away[half - 1]), (away[half], away[-1])
        stack += [(start + 1 + half, end, len(nodes) - 1), (start + 1, start + 1 + half, -1)]
    return order, np.array(nodes, _NODE)


class Search:
    """The nearest of one shard for a block of queries."""

    def __init__(self, queries, query_ids, vectors, ids, nodes, count: int, factor: float):
        self.queries, self.query_ids, self.vectors, self.ids, self.nodes = queries, query_ids, vectors, ids, nodes
        self.count, self.factor = count, factor
        self.away = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)
        self.squares = [(side**2).sum(axis=1) for side in (queries, vectors)]
        self.measured = 0

    def near(self, active: np.ndarray, start: int, end: int) -> np.ndarray:
        """Which rows may be among the nearest, from one matrix product with room for its rounding."""
        both = self.squares[0][active][:, None] + self.squares[1][start:end]
        least = both * (1 - _ROUNDING) - 2 * (self.queries[active] @ self.vectors[start:end].T)
        return ~(least > (self.away[active, -1] ** 2 * (1 + _ROUNDING))[:, None])  # overflowing values count as near

    def take_leaf(self, active: np.ndarray, start: int, end: int) -> None:
        """Measure those rows of a leaf that may be among the nearest of a query."""
        near = self.near(active, start, end)
        some = near.any(axis=1)
        active, near = active[some], near[some]
        query, row = np.nonzero(near)
        away = np.full(near.shape, np.inf)
        away[query, row] = np.sqrt(((self.queries[active[query]] - self.vectors[start + row]) ** 2).sum(axis=1))
        self.measured += len(row)
        self.keep(active, start, end, away)

    def take(self, active: np.ndarray, row: int) -> np.ndarray:
        """Measure a vantage point."""
        away = distances(self.queries[active], self.vectors[row : row + 1])
        self.measured += away.size
        better = away[:, 0] <= self.away[active, -1]
        self.keep(active[better], row, row + 1, away[better])
        return away[:, 0]

    def keep(self, active: np.ndarray, start: int, end: int, away: np.ndarray) -> None:
        """Keep the nearest of those found and rows ``start`` to ``end``; ties go to the smaller id."""
        ids = np.broadcast_to(self.ids[start:end], away.shape)
        every = np.concatenate([self.away[active], np.where(ids == self.query_ids[active][:, None], np.inf, away)], axis=1)
        ids = np.concatenate([self.found[active], ids], axis=1)
        best = np.lexsort((ids, every), axis=1)[:, : self.count]
        self.away[active] = np.take_along_axis(every, best, axis=1)
        self.found[active] = np.take_along_axis(ids, best, axis=1)

    def visit(self, number: int, start: int, active: np.ndarray) -> None:
        node = self.nodes[number]
        if node["middle"] < 0:
            self.take_leaf(active, start, int(node["end"]))
            return
        away = self.take(active, start)
        middle = int(node["middle"])
        halves = {True: (number + 1, start + 1, node["near"]), False: (int(node["right"]), middle, node["far"])}
        inside = away <= (node["near"][1] + node["far"][0]) / 2
        for first in (True, False):  # each query's own half comes first, then the other where it may hold more
            own = inside == first
            for side, which in ((first, own), (not first, own)):
                child, at, (low, high) = halves[side]
                least = np.maximum(np.maximum(low - away, away - high), 0) * self.factor
                reach = which & ~(least > self.away[active, -1] * (1 + _ROUNDING) + _ROUNDING)
                if reach.any():
                    self.visit(child, at, active[reach])


def _pack(ids: np.ndarray, vectors: np.ndarray, nodes: bytes = b"") -> list[pa.Array]:
    return [
        pa.array([vectors.shape[1]], pa.int32()),
        pa.array([ids.astype("<i8").tobytes()], pa.binary()),
        pa.array([vectors.astype("<f8").tobytes()], pa.binary()),
        pa.array([nodes], pa.binary()),
    ]


def _packer(rows: int, count: int | None):
    """Pack usable vectors of equal length into rows of at most ``rows``, with a tree if ``count`` is given."""

    def emit(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        nodes = b""
        if count is not None:
            # Of equal vectors only the smallest ids can be among the nearest.
            by_id = np.argsort(ids, kind="stable")
            ids, vectors = ids[by_id], np.ascontiguousarray(vectors[by_id] + 0.0)
            whole = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
            _, group, sizes = np.unique(whole, return_inverse=True, return_counts=True)
            place = np.argsort(group, kind="stable")
            rank = np.empty(len(ids), np.int64)
            rank[place] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, vectors = ids[rank <= count], vectors[rank <= count]
            order, tree = build_tree(vectors)
            ids, vectors, nodes = ids[order], vectors[order], tree.tobytes()
        return pa.record_batch(_pack(ids, vectors, nodes), ["length", "ids", "vectors", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            for at in range(0, batch.num_rows, rows):
                for length, (own, vectors) in usable_vectors(batch["vector"].slice(at, rows))[1].items():
                    waiting.setdefault(length, []).append((keys[at + own], vectors))
                    if sum(len(k) for k, _ in waiting[length]) >= rows:
                        parts = waiting.pop(length)
                        ids, vectors = np.concatenate([k for k, _ in parts]), np.concatenate([v for _, v in parts])
                        yield emit(ids[:rows], vectors[:rows])
                        if len(ids) > rows:
                            waiting[length] = [(ids[rows:], vectors[rows:])]
        for parts in waiting.values():
            yield emit(np.concatenate([k for k, _ in parts]), np.concatenate([v for _, v in parts]))

    return run


_PACKED = "length int, ids binary, vectors binary, nodes binary"


def search_pairs(index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every shard with every block of queries of the same length, spread over the session's shuffle partitions.

    Shards are dealt to slots and each slot gets all queries. While there are
    fewer shards than tasks, the queries of a shard are shared out as well.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(index.count(), 1)
    slots, parts = min(tasks, 4 * shards), -(-tasks // shards)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    drawn = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    keys = ["length", "slot", "part"]
    left = index.withColumn("slot", drawn("ids", slots)).withColumn("part", numbers(parts))
    right = blocks.withColumn("part", drawn("query_ids", parts)).withColumn("slot", numbers(slots))
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, *, count: int = 10, factor: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest other rows of each query row: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Vectors that are null, zero, or hold null or non-finite
    components take no part, and only vectors of equal length are compared.
    A query with fewer candidates gets all of them. Rows without an id are left out.
    """
    rows = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("key"), F.col(vector_column).alias("vector"))
    asked = vectors.where(is_query & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("key"), F.col(vector_column).alias("vector"))
    index = materialize(rows.mapInArrow(_packer(SHARD_ROWS, count), _PACKED))
    blocks = asked.mapInArrow(_packer(QUERY_ROWS, None), _PACKED).select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["length"]
                query_ids = np.frombuffer(row["query_ids"], "<i8")
                one = Search(
                    np.frombuffer(row["queries"], "<f8").reshape(-1, width),
                    query_ids,
                    np.frombuffer(row["vectors"], "<f8").reshape(-1, width),
                    np.frombuffer(row["ids"], "<i8"),
                    np.frombuffer(row["nodes"], _NODE),
                    count,
                    factor,
                )
                one.visit(0, 0, np.arange(len(query_ids)))
                there = np.isfinite(one.away)
                yield pa.record_batch(
                    [np.repeat(query_ids, there.sum(axis=1)), one.found[there], one.away[there]], ["query_id", "vec_id", "score"]
                )

    # The stated queries against all rows, a block of queries and a shard of rows at a time.
    found = search_pairs(index, blocks).select("length", "ids", "vectors", "nodes", "query_ids", "queries").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every row whose vec_id is divisible by 100."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
