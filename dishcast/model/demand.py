"""Gradient-boosted demand regression and its error metrics.

The model is Spark MLlib's ``GBTRegressor`` behind a ``VectorAssembler`` in
one ``Pipeline``: tree fitting is distributed (per-iteration statistics are
aggregated across executors), and the fitted ``PipelineModel`` can be saved
and applied to later batches with ``transform``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Boosting settings: 20 trees of depth 5, learning rate 0.1, 32 bins, fixed seed.
GBT_TREES = 20
GBT_DEPTH = 5
GBT_STEP = 0.1
GBT_BINS = 32
GBT_SEED = 20190801
#: Training tables with more rows than this are merged by bins before the fit.
MERGED_FROM = 100_000


def non_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is non-null."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok)


def demand_pipeline(features: Sequence[str], label: str = "amount", seed: int = GBT_SEED,
                    depth: int = GBT_DEPTH, weight: str | None = None) -> Pipeline:
    """Assemble ``features`` into a vector and fit boosted regression trees on ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="_features", labelCol=label, predictionCol="prediction",
        maxIter=GBT_TREES, maxDepth=depth, stepSize=GBT_STEP, maxBins=GBT_BINS, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt if weight is None else gbt.setWeightCol(weight)])


def feature_bins(rows: DataFrame, features: Sequence[str], bins: int = GBT_BINS) -> Bucketizer:
    """Cut every feature into at most ``bins`` bins, by how often its values occur in all rows.

    A feature with no more values than that keeps each in a bin of its own.
    Values are counted with four significant digits, so few counts come back
    however many rows there are.
    """
    value = F.col("value")
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))) - 3)
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("value")) for i, c in enumerate(features)])
    counts = rows.select(F.inline(cells)).groupBy(
        "feature", F.coalesce(F.round(value / unit) * unit, value).alias("value")).count().orderBy("feature", "value").toArrow()
    feature, values, count = (c.to_numpy() for c in counts.columns)
    splits = []
    for i in range(len(features)):
        own, share = values[feature == i], np.cumsum(count[feature == i])
        at = np.arange(len(own))
        if len(own) > bins:  # the values at fine quantiles, of which frequent ones hold several
            at = np.unique(np.searchsorted(share, share[-1] * np.arange(30 * bins) / (30 * bins), side="right"))
            at = at[np.arange(bins) * len(at) // bins] if len(at) > bins else at
        at = at[at > 0]
        cuts = (own[at - 1] + own[at]) / 2 if len(at) else own[:1]
        splits.append([-math.inf, *cuts.tolist(), math.inf])
    return Bucketizer(inputCols=list(features), outputCols=[f"_bin_{c}" for c in features], splitsArray=splits)


def fit_demand_model(rows: DataFrame, features: Sequence[str], label: str = "amount",
                     seed: int = GBT_SEED, depth: int = GBT_DEPTH, merged_from: int = MERGED_FROM) -> PipelineModel:
    """Fit on rows whose features and label are all non-null (label cast to DOUBLE).

    Trees see only the bin of each feature, so rows with equal bins always
    share a prediction. With more than ``merged_from`` rows, such rows become
    one, with their mean label and their number as its weight. Squared errors
    then choose the same splits as over the single rows, while each of the
    many passes of boosting reads the merged rows only.

    The training rows are persisted until they are merged or fitted.
    """
    train = non_null_rows(rows, [*features, label]).withColumn(label, F.col(label).cast("double"))
    train = train.select(*features, label).persist()
    try:
        if train.count() <= merged_from:
            return demand_pipeline(features, label, seed, depth).fit(train)
        binner = feature_bins(train, features)
        bins = binner.getOutputCols()
        merged = binner.transform(train).groupBy(*bins).agg(
            F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("_weight"))
        # Bins are in order; without this, trees would take them for categories.
        ordered = {"ml_attr": {"type": "numeric"}}
        merged = merged.select(*[F.col(b).alias(b, metadata=ordered) for b in bins], label, "_weight").persist()
        try:
            trees = demand_pipeline(bins, label, seed, depth, "_weight").fit(merged)
        finally:
            merged.unpersist()
        return PipelineModel([binner, *trees.stages])
    finally:
        train.unpersist()


def predict(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` to rows whose features are all non-null; others are left out."""
    return model.transform(non_null_rows(rows, features)).select(*rows.columns, "prediction")


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted trees, importances summing to 1."""
    trees = model.stages[-1]
    imp = trees.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def mape_by(rows: DataFrame, group: Sequence[str], label: str = "amount",
            prediction: str = "prediction") -> DataFrame:
    """Mean absolute percentage error per group, with the rows it could not score.

    ``rows_unscored``: label or prediction null. ``rows_skipped``: label 0 (its
    percentage error is undefined). ``rows_scored``: the rest; ``mape`` is the
    mean of |label - prediction| / |label| over them, null when there are none.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    known = y.isNotNull() & p.isNotNull()
    scored = known & (y != 0)
    return rows.groupBy(*group).agg(
        F.count_if(scored).alias("rows_scored"),
        F.count_if(known & (y == 0)).alias("rows_skipped"),
        F.count_if(~known).alias("rows_unscored"),
        F.avg(F.when(scored, F.abs(y - p) / F.abs(y))).alias("mape"),
    )


def compare_errors(rows: DataFrame, group: Sequence[str], label: str = "amount",
                   prediction: str = "prediction", baseline: str = "mean_7d") -> DataFrame:
    """Model error next to a baseline's error per group, on the same rows.

    A row is scored when its label, prediction and baseline are all non-null
    and the label is not 0, so both errors average over exactly the same
    rows. ``model_mape`` and ``baseline_mape`` are means of
    |label - forecast| / |label|; ``mape_gain`` is baseline minus model
    (positive where the model is better). One partial aggregation per group.
    """
    y = F.col(label).cast("double")
    p, b = F.col(prediction).cast("double"), F.col(baseline).cast("double")
    scored = y.isNotNull() & p.isNotNull() & b.isNotNull() & (y != 0)
    out = rows.groupBy(*group).agg(
        F.count_if(scored).alias("rows_scored"),
        F.avg(F.when(scored, F.abs(y - p) / F.abs(y))).alias("model_mape"),
        F.avg(F.when(scored, F.abs(y - b) / F.abs(y))).alias("baseline_mape"),
    )
    return out.withColumn("mape_gain", F.col("baseline_mape") - F.col("model_mape"))
