"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed rows for the word, its first four and
its first five bytes, so inflected forms of a known stem are recognised. Filters
over one, two and three words slide over the whole text, each keeps its largest
response, and a logistic layer turns those into a score. Scores use the text
alone; the decision threshold is calibrated for each language.

Training uses every labelled document. Tasks train on shares of bounded size, and
after each round the changes of all shares are averaged: an embedding row by how
far each share moved it, so a word that few shares know keeps what they learned.
Four in five documents train; the others calibrate the thresholds. For scoring, embeddings and filters are multiplied once into a table of
responses, so a word costs three table rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.words import LETTERS, find_words, slices
from dishcast.operators.sizing import broadcast_if_small
from dishcast.tables import fresh_dir

#: Labelled documents that one task trains on at a time, on average.
SHARE_ROWS = 6000
#: Bytes of hashed words in a share, on average, where texts are long.
SHARE_BYTES = 64 << 20
#: Rounds of training after which the shares are averaged, where there are several.
ROUNDS = 5
#: Labels that are broadcast at most to find their documents.
BROADCAST_LABELS = 2_000_000
#: Arrays that a task adds up, on average, when the shares are averaged.
SUMMED_AT_ONCE = 8
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Texts that training goes through in each share, over and over where the share is smaller.
STEPS = 20_000
#: Score from which a document counts as toxic where a language has no threshold of its own.
DEFAULT_THRESHOLD = 0.7
_PREFIXES = (None, 4, 5)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, shape (words, 3), and each text's first word."""
    words = find_words(data, offsets, LETTERS)
    rows = [(words.hashes(most) >> np.uint64(48)).astype(np.int32) for most in _PREFIXES]
    return np.stack(rows, axis=1), words.first


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic layer."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 7) -> ConvolutionalClassifier:
        draw = np.random.default_rng(seed)
        return cls(
            draw.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32),
            {w: draw.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
            np.full(len(WIDTHS) * FILTERS, 0.5, np.float32),
            -1.0,
        )

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, rate: float = 0.3,
            squares: np.ndarray | None = None, seed: int = 3) -> np.ndarray:
        """Adaptive gradient steps, one text at a time; only the largest responses pass gradients back.

        Returns the summed squares of each embedding row's steps, from which a later call goes on.
        """
        squares = np.full(BUCKETS, 1.0, np.float32) if squares is None else squares.copy()  # a word seen once hardly moves
        draw = np.random.default_rng(seed)
        for _ in range(-(-steps // max(len(texts), 1))):
            for i in draw.permutation(len(texts)):
                rows = texts[i]
                if not len(rows):
                    continue
                vectors = self.embeddings[rows].sum(axis=1)
                vectors = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, DIMENSIONS), np.float32)])
                best, pooled = {}, []
                for width, filters in self.filters.items():
                    out = sum(vectors[k : k + len(rows)] @ filters[k] for k in range(width))
                    best[width] = out.argmax(axis=0)
                    pooled.append(np.maximum(out[best[width], np.arange(FILTERS)], 0))
                top = np.concatenate(pooled)
                error = 1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -50, 50))) - labels[i]
                if abs(error) < 0.01:
                    continue
                back = np.clip(error * self.weights * (top > 0), -1, 1)
                self.weights -= rate * 0.1 * error * top
                self.bias -= rate * 0.1 * error
                for j, (width, filters) in enumerate(self.filters.items()):
                    for f in np.flatnonzero(back[j * FILTERS : (j + 1) * FILTERS]):
                        pull = back[j * FILTERS + f]
                        for k in range(width):
                            at = best[width][f] + k
                            if at >= len(rows):
                                continue
                            step = pull * filters[k, :, f]
                            filters[k, :, f] -= rate * 0.1 * pull * vectors[at]
                            squares[rows[at]] += step @ step
                            self.embeddings[rows[at]] -= rate * step / np.sqrt(squares[rows[at]])[:, None]
        return squares

    def layers(self) -> np.ndarray:
        """Filters, weights and bias in one row."""
        return np.concatenate([*(f.ravel() for f in self.filters.values()), self.weights, [self.bias]])

    def having(self, embeddings: np.ndarray, layers: np.ndarray) -> ConvolutionalClassifier:
        """A classifier of the same shape with copies of these embeddings and ``layers()``."""
        at, filters = 0, {}
        for width, old in self.filters.items():
            filters[width] = layers[at : at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size
        return ConvolutionalClassifier(embeddings.astype(np.float32), filters, layers[at:-1].astype(np.float32), float(layers[-1]))

    def responses(self) -> np.ndarray:
        """What each embedding row adds to each filter at each of its positions; the last row is for padding."""
        out = np.concatenate([self.embeddings @ f[k] for f in self.filters.values() for k in range(len(f))], axis=1)
        return np.concatenate([out, np.zeros((1, out.shape[1]), np.float32)])

    def score(self, table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of consecutive texts given their words' embedding rows and ``responses()``."""
        counts, pad = np.diff(first), max(WIDTHS)
        starts = first[:-1] + pad * np.arange(len(counts))
        padded = np.full((len(rows) + pad * len(counts), rows.shape[1]), BUCKETS, np.int32)
        own = np.arange(len(rows)) + pad * np.repeat(np.arange(len(counts)), counts)
        padded[own] = rows
        each = table[padded[:, 0]]
        for k in range(1, rows.shape[1]):
            each += table[padded[:, k]]
        blank = np.ones(len(padded), bool)
        blank[own] = False
        top, column = [], 0
        for width in WIDTHS:
            out = each[:, column : column + FILTERS].copy()
            for k in range(1, width):
                at = column + k * FILTERS
                out[:-k] += each[k:, at : at + FILTERS]
            out[blank] = 0  # no window begins in the padding
            top.append(np.maximum.reduceat(out, starts, axis=0))
            column += width * FILTERS
        sums = np.concatenate(top, axis=1).astype(np.float64) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"]):
            rows, first = hashed_words(data, offsets)
            words = [rows[first[i] : first[i + 1]].astype("<u2").tobytes() for i in range(end - row)]
            yield pa.record_batch(
                [pa.array(words, pa.binary()), batch["toxic"].slice(row, end - row), batch["lang"].slice(row, end - row)],
                ["words", "toxic", "lang"],
            )


def _pack_share(rows: pa.Table) -> pa.Table:
    """One row with all documents of a share, in the same order however they arrive."""
    rows = rows.sort_by([(c, "ascending") for c in ("words", "toxic", "lang")])
    return pa.table({c: pa.ListArray.from_arrays([0, rows.num_rows], rows[c].combine_chunks()) for c in ("words", "toxic", "lang")})


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, list[str | None]]]:
    """Texts as embedding rows, labels and languages of each share; the texts stay where they arrived."""
    for batch in batches:
        for k in range(batch.num_rows):
            words, toxic, lang = (batch[c][k].values for c in ("words", "toxic", "lang"))
            texts = [np.frombuffer(w.as_buffer(), "<u2").reshape(-1, len(_PREFIXES)) for w in words]
            yield texts, toxic.to_numpy(zero_copy_only=False).astype(float), lang.to_pylist()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of all arrays."""
    total = None
    for batch in batches:
        for row in batch["sums"]:
            own = np.frombuffer(row.as_buffer())
            total = own.copy() if total is None else np.add(total, own, out=total)
    if total is not None:
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _sum_of_arrays(arrays: DataFrame, most: int) -> np.ndarray:
    """The sum of at most ``most`` arrays of equal size, added up in a tree so that no task holds more than a few."""
    while most > 1:
        most = -(-most // SUMMED_AT_ONCE)
        arrays = arrays.repartition(most).mapInArrow(_add_up, "sums binary")
    return np.frombuffer(arrays.head()[0])


def _trained(model: ConvolutionalClassifier, shares: DataFrame, count: int) -> ConvolutionalClassifier:
    """The classifier after training on four in five documents of every share."""
    squares = np.full(BUCKETS, 1.0, np.float32)
    rounds = ROUNDS if count > 1 else 1
    for turn in range(rounds):
        start = shares.sparkSession.sparkContext.broadcast((model, squares))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, (before, known) = None, start.value
            for texts, labels, _ in _shares(batches):
                kept = [i for i in range(len(texts)) if i % 5]
                own = before.having(before.embeddings, before.layers())
                after = own.fit([texts[i] for i in kept], labels[kept], STEPS // rounds, squares=known, seed=3 + turn)
                changed = (own.embeddings != before.embeddings).any(axis=1)
                weight = np.where(changed, np.maximum(after - known, 1e-9), 0.0)[:, None]
                sums = np.concatenate([own.embeddings * weight, weight, weight**2], axis=1).ravel()
                sums = np.concatenate([sums, own.layers(), [1.0]])
                total = sums if total is None else total + sums
            if total is not None:
                yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

        total = _sum_of_arrays(shares.mapInArrow(train, "sums binary"), count)
        rows, layers = total[: BUCKETS * (DIMENSIONS + 2)].reshape(BUCKETS, -1), total[BUCKETS * (DIMENSIONS + 2) : -1]
        weight = rows[:, -2:-1]
        safe = np.where(weight > 0, weight, 1.0)
        model = model.having(np.where(weight > 0, rows[:, :-2] / safe, model.embeddings), layers / total[-1])
        squares = (squares + rows[:, -1] / safe[:, 0]).astype(np.float32)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ConvolutionalClassifier:
    """Train on the texts of ``documents`` that ``labels`` (doc_id, toxic) marks, and calibrate a threshold for each language.

    All labels 0 and 1 are used; a fifth of them calibrates the thresholds.
    Null labels are left out, and so are labels of other documents. Without
    labels every score is the prior's.
    """
    spark = documents.sparkSession
    keys = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    path = fresh_dir(spark, "labelled-texts")
    (documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
     .join(broadcast_if_small(keys, BROADCAST_LABELS), "doc_id")
     .select("text", "toxic", "lang")
     .mapInArrow(_hash_batches, "words binary, toxic int, lang string")
     .write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    rows, size = words.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).head()
    count = max(-(-rows // SHARE_ROWS), -(-size // SHARE_BYTES))
    model = ConvolutionalClassifier.untrained()
    if count == 0:
        return model
    (words.groupBy(F.pmod(F.xxhash64("words", "toxic", "lang"), F.lit(count)).alias("share"))
     .applyInArrow(_pack_share, "words array<binary>, toxic array<int>, lang array<string>")
     .write.option("maxRecordsPerFile", 1).parquet(f"{path}/shares"))  # a file for each share, so tasks take them apart
    shares = spark.read.parquet(f"{path}/shares")
    model = _trained(model, shares, count)
    fitted = spark.sparkContext.broadcast((model, model.responses()))

    def held_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = fitted.value
        for texts, labels, lang in _shares(batches):
            scores = [own.score(table, texts[i], np.array([0, len(texts[i])]))[0] for i in range(0, len(texts), 5)]
            yield pa.record_batch([pa.array(lang[::5], pa.string()), pa.array(scores, pa.float64()), pa.array(labels[::5])], ["lang", "score", "toxic"])

    # At most 10,001 scores of each class and language.
    counts = (shares.mapInArrow(held_back, "lang string, score double, toxic double").where("lang <> ''")
              .groupBy("lang", F.round("score", 4).alias("score"), "toxic").agg(F.count("*").alias("n")).toArrow())
    scored: dict[str, list[tuple[float, float, int]]] = {}
    for lang, *row in zip(*(c.to_pylist() for c in counts.columns)):
        scored.setdefault(lang, []).append(tuple(row))
    model.thresholds = {k: calibrated(np.array(v)) for k, v in sorted(scored.items())}
    return model


def calibrated(scored: np.ndarray) -> float:
    """The threshold with the fewest errors on rows (score, label, count), halfway between the scores beside it."""
    if len(np.unique(scored[:, 1])) < 2:
        return DEFAULT_THRESHOLD
    values = np.unique(scored[:, 0])
    cuts = np.concatenate([[0.0], (values[1:] + values[:-1]) / 2, [1.0]])
    errors = [scored[(scored[:, 0] >= cut) != (scored[:, 1] == 1), 2].sum() for cut in cuts]
    best = cuts[np.flatnonzero(errors == np.min(errors))]
    return float(best[np.argmin(np.abs(best - DEFAULT_THRESHOLD))])


def toxicity_score(model: ConvolutionalClassifier, spark: SparkSession) -> Callable[[str], Column]:
    """A function of a text column that scores every whole text.

    Null and empty texts, and texts without letters, get the score of a text
    that no filter responds to.
    """
    shared = spark.sparkContext.broadcast((model, model.responses()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, table = shared.value
        parts = [own.score(table, *hashed_words(data, offsets)) for _, _, data, offsets in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return lambda name: score(F.col(name).cast("string"))


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier, id_column: str = "doc_id") -> DataFrame:
    """Score every whole text: (id, score), one row for each row that goes in."""
    return documents.select(id_column, toxicity_score(model, documents.sparkSession)("text").alias("score"))


def without_toxic(documents: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """The documents whose score stays below their language's threshold, with all their columns.

    Rows are scored where they stand, and only their texts are sent to Python.
    A document without a language is held against the default threshold.
    """
    score, limit = toxicity_score(model, documents.sparkSession), F.lit(DEFAULT_THRESHOLD)
    if model.thresholds:
        limits = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
        limit = F.coalesce(F.try_element_at(limits, F.col("lang").cast("string")), limit)
    return documents.where(score("text") < limit)


def fold(doc_id: Column) -> Column:
    """0, 1 or 2 by a checksum of the id; fold 1 is held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels`` outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(documents.where(fold(F.col("doc_id")) != 1), labels)
    return score_toxicity(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id")) == 1).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )
