"""A linear demand model for every series.

Rows of a series that agree in all features are first merged, partly before the
shuffle, into one with their number and mean label. Lagged features are the same
for all rows of a day, so even a series with a large share of the table brings no
more rows to its fit than it has days. Features are scaled by their own spread,
and a slight penalty keeps features that move together from cancelling out; the
fit is never worse than the mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.model.demand import non_null_rows
from dishcast.sinks.tables import write_partitioned

PENALTY = 1e-3


def fit_series_models(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "amount",
                      penalty: float = PENALTY) -> DataFrame:
    """(keys, rows, intercept, weights): one least-squares model for each series with a usable row.

    Rows with a null feature or label are left out. A feature that never
    changes within a series has weight 0.
    """
    columns = [f"x{i}" for i in range(len(features) + 1)]  # the label comes last
    usable = non_null_rows(rows, [*keys, *features, label]).select(
        *keys, *[F.col(c).cast("double").alias(x) for c, x in zip([*features, label], columns)])
    merged = usable.groupBy(*keys, *columns[:-1]).agg(F.avg(columns[-1]).alias(columns[-1]), F.count(F.lit(1)).alias("rows"))
    size = len(features)

    def solve(series: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        """The models of series that begin at rows ``starts``."""
        n, x = series["rows"].to_numpy(), np.column_stack([series[c].to_numpy() for c in columns])
        total = np.add.reduceat(n, starts)
        share = (n / np.repeat(total, np.diff([*starts, len(n)])))[:, None]
        means = np.add.reduceat(x * share, starts)
        x -= np.repeat(means, np.diff([*starts, len(n)]), axis=0)
        spreads = np.stack([np.add.reduceat(x * x[:, [i]] * share, starts) for i in range(size)], axis=1)
        own, target = spreads[:, :, :size], spreads[:, :, size]
        scale = np.sqrt(own[:, range(size), range(size)])
        fixed = scale <= 1e-9 * (1 + np.abs(means[:, :size]))
        scale[fixed] = np.inf
        scaled = own / scale[:, :, None] / scale[:, None, :] + penalty * np.eye(size)
        scaled[:, range(size), range(size)] += fixed
        weights = np.linalg.solve(scaled, (target / scale)[:, :, None])[:, :, 0] / scale
        intercept = means[:, size] - (weights * means[:, :size]).sum(axis=1)
        packed = pa.ListArray.from_arrays(np.arange(0, weights.size + 1, size, dtype=np.int32), pa.array(weights.ravel()))
        found = [*(series[k].take(pa.array(starts)).combine_chunks() for k in keys), pa.array(total), pa.array(intercept), packed]
        return pa.record_batch(found, [*keys, "rows", "intercept", "weights"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last series, which may go on in the next batch
        for batch in batches:
            series = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            new = np.zeros(max(len(series) - 1, 0), bool)
            for k in keys:
                new |= pc.not_equal(series[k][1:], series[k][:-1]).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            if len(starts) > 1:
                yield solve(series[: starts[-1]], starts[:-1])
            held = series[starts[-1]:]
        if held is not None and len(held):
            yield solve(held, np.array([0]))

    kinds = ", ".join(f"`{k}` {merged.schema[k].dataType.simpleString()}" for k in keys)
    return merged.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        fit, f"{kinds}, rows long, intercept double, weights array<double>")


def predict_by_series(rows: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` to the rows of series that have a model and no null feature."""
    scored = non_null_rows(rows, features).join(models.select(*keys, "intercept", "weights"), list(keys))
    prediction = F.col("intercept")
    for i, name in enumerate(features):
        prediction = prediction + F.col("weights")[i] * F.col(name)
    return scored.withColumn("prediction", prediction).drop("intercept", "weights")


def save_series_models(models: DataFrame, path: str, keys: Sequence[str], shelves: int = 64) -> None:
    """Write models into ``shelves`` folders by a hash of their series; ``path`` must not exist yet."""
    write_partitioned(models.withColumn("shelf", _shelf(keys, shelves)), path, ["shelf"], mode="errorifexists")


def load_series_model(spark: SparkSession, path: str, shelves: int = 64, **series) -> DataFrame:
    """The model of one series, such as ``store_id=3, dish_id=12``; only its folder is read."""
    schema = spark.read.parquet(path).schema
    typed = spark.range(1).select(*[F.lit(v).cast(schema[k].dataType).alias(k) for k, v in series.items()])
    shelf = typed.select(_shelf(list(series), shelves)).head()[0]
    found = spark.read.parquet(path).where(F.col("shelf") == shelf)
    for k, v in series.items():
        found = found.where(F.col(k) == F.lit(v))
    return found.drop("shelf")


def _shelf(keys: Sequence[str], shelves: int):
    return F.pmod(F.xxhash64(*sorted(keys)), F.lit(shelves)).cast("int")
