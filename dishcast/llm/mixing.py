"""Mixing documents to target weights of domains they belong to in part.

A naive Bayes classifier over hashed tokens learns domains from a labelled
table and gives every document its membership in each. Projected-gradient least
squares then finds a rate for each document so that the expected tokens of each
domain match the targets. A step needs one sum for each domain over all
documents, so only those sums reach the driver.

Memberships and rates are plain column expressions of a row: nothing is
shuffled but sums, and equal rows get equal rates.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.operators.sizing import materialize

#: Labelled documents that the classifier learns from at most.
LABELLED_ROWS = 10_000
#: Buckets that tokens are hashed into.
BUCKETS = 1 << 16
#: Tokens of a text are not independent, so each counts only in part.
EVIDENCE = 0.25
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which are written without spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: A run of letters and digits, a single character of an unspaced script, or a run of other signs.
TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]++|[{UNSPACED}]|[^\s\p{{L}}\p{{M}}\p{{N}}{UNSPACED}]++"
#: A word that comes again right after itself.
REPEATED = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"
ROUNDS = 30
CLOSE_ENOUGH = 0.002
#: How often the total may grow over its first estimate before targets count as out of reach.
MOST_GROWTH = 4.0

_log = logging.getLogger(__name__)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def tokens() -> Column:
    """The text's tokens in their own case, so that shouting and strewn signs can be learned like words."""
    return F.regexp_extract_all(_text(), F.lit(TOKEN), F.lit(0))


def clues(tokens: Column) -> Column:
    """What the classifier sees: the tokens, and a mark for each word that is repeated at once."""
    return F.concat(tokens, F.array_repeat(F.lit("\n"), F.regexp_count(_text(), F.lit(REPEATED))))


def fit_memberships(documents: DataFrame, labelled: DataFrame, domains: list[str], rows: int = LABELLED_ROWS) -> PipelineModel:
    """Learn the membership in each domain from ``labelled`` (doc_id, domain).

    Each domain also gets one document without tokens, so one without labelled
    documents is as likely as that makes it.
    """
    known = labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``rows`` keys
    blank = documents.sparkSession.createDataFrame([(d, []) for d in domains], "domain string, clues array<string>")
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    examples = texts.select("domain", clues(tokens()).alias("clues")).union(blank).select(place.cast("double").alias("label"), "clues")
    counts = HashingTF(inputCol="clues", outputCol="features", numFeatures=BUCKETS)
    return Pipeline(stages=[counts, NaiveBayes(smoothing=0.5)]).fit(examples)


def memberships(documents: DataFrame, model: PipelineModel, domains: list[str]) -> DataFrame:
    """The documents' ids with their tokens and their membership in each domain: (doc_id, row_key, n_tokens, p0, p1, ...)."""
    rows = documents.select("doc_id", "text", row_key().alias("row_key"), tokens().alias("tokens"))
    rows = rows.select("doc_id", "row_key", F.size("tokens").cast("long").alias("n_tokens"), clues(F.col("tokens")).alias("clues"))
    rows = model.transform(rows).select("doc_id", "row_key", "n_tokens", vector_to_array("rawPrediction").alias("raw"))
    scores = [F.col("raw")[k] * EVIDENCE + float(prior) * (1 - EVIDENCE) for k, prior in enumerate(model.stages[-1].pi)]
    rows = rows.select("doc_id", "row_key", "n_tokens", *(s.alias(f"s{k}") for k, s in enumerate(scores)))
    columns = [F.col(f"s{k}") for k in range(len(domains))]
    each = [F.exp(s - F.greatest(*columns, *columns[:1])) for s in columns]
    return rows.select("doc_id", "row_key", "n_tokens", *((e / reduce(Column.__add__, each)).alias(f"p{k}") for k, e in enumerate(each)))


def row_key() -> Column:
    return F.xxhash64("doc_id", _text())


def mixing_rates(
    documents: DataFrame, labelled: DataFrame, targets: dict[str, float], *, least: float = 0.0, most: float | None = None
) -> DataFrame:
    """Fit a rate of ``least`` or more for each document: (doc_id, row_key, n_tokens, rate, membership).

    ``labelled`` has (doc_id, domain); ``targets`` gives the share of all
    tokens that each domain shall have. The total is the smallest for which no
    domain needs fewer tokens than it has. Rates have no upper bound unless
    ``most`` sets one. The shares reached are logged, as a warning where they
    miss the targets; the rates are then those with the closest shares found.
    One row comes out for each row that goes in; null texts count as empty and
    have no tokens.
    """
    domains = sorted(targets)
    goal = [targets[d] / sum(targets.values()) for d in domains]
    fitted = materialize(memberships(documents, fit_memberships(documents, labelled, domains), domains))
    expected = lambda rate: [F.coalesce(F.sum(F.col("n_tokens") * rate * F.col(f"p{k}")), F.lit(0.0)) for k in range(len(domains))]
    shares = lambda now: [have / max(sum(now), 1e-9) for have in now]
    miss = lambda now: max(abs(have - share) for have, share in zip(shares(now), goal))
    needed = lambda now: max((have / share for have, share in zip(now, goal) if share > 0), default=0.0)
    within = lambda rate: F.greatest(F.lit(least), rate if most is None else F.least(F.lit(most), rate))
    rate = within(F.lit(1.0))
    start = fitted.agg(*expected(F.lit(1.0))).head()
    now = fitted.agg(*expected(rate)).head() if least > 1 or (most is not None and most < 1) else start
    total = first = needed(start)
    closest = (miss(now), now, rate)
    for _ in range(ROUNDS):
        gaps = [have - share * total for have, share in zip(now, goal)]
        if all(abs(gap) <= CLOSE_ENOUGH * max(total, 1) for gap in gaps):
            break
        # Scaled by each domain's tokens, a full step never overshoots, as memberships add up to one.
        step = reduce(Column.__add__, (F.col(f"p{k}") * F.lit(gap / max(have, 1.0)) for k, (gap, have) in enumerate(zip(gaps, start))))
        rate = within(rate - step)
        now = fitted.agg(*expected(rate)).head()
        if miss(now) < closest[0] - 1e-6:
            closest = (miss(now), now, rate)
        if least > 0:  # a domain that cannot shrink also gains from documents that belong to it in part
            total = max(total, min(needed(now), MOST_GROWTH * first))
    else:
        _, now, rate = closest
    missed = sum(now) > 0 and miss(now) > 2 * CLOSE_ENOUGH
    _log.log(logging.WARNING if missed else logging.INFO, "Token shares reached: %s; targets: %s", dict(zip(domains, shares(now))), dict(zip(domains, goal)))
    membership = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*(f"p{k}" for k in range(len(domains)))))
    return fitted.select("doc_id", "row_key", "n_tokens", rate.alias("rate"), membership.alias("membership"))


def mix_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document as often as its rate says; a fraction is decided by a hash of the document."""
    part = F.pmod(F.xxhash64(F.lit("mix"), "m.row_key"), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("m.rate") + part).cast("int")
    once = rates.groupBy("doc_id", "row_key").agg(F.first("rate").alias("rate"))  # equal rows have equal rates
    joined = documents.withColumn("_row_key", row_key()).alias("d").join(
        once.alias("m"), (F.col("d._row_key") == F.col("m.row_key")) & F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
    )
    repeated = joined.select(*(F.col(f"d.`{c}`") for c in documents.columns), F.explode(F.array_repeat(F.lit(0), times)).alias("_turn"))
    return repeated.drop("_turn")


#: Token shares of well and badly written documents (labels 1 and 0).
QUALITY_TARGETS = {"1": 0.95, "0": 0.05}


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where("quality is not null").select("doc_id", F.col("quality").cast("string").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates at which all ``documents`` give nineteen tokens of good text for one of poor text, each at least once."""
    rates = mixing_rates(spark.read.parquet(f"{folder}/documents.parquet"), quality_labels(spark, folder), QUALITY_TARGETS, least=1.0)
    return rates.select("doc_id", "n_tokens", "rate", "membership")
