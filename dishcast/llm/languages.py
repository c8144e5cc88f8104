"""Language identification by inferring each text's mixture of languages.

Every byte four-gram has a likelihood under each learned language. A text is
cut into segments of a few words; expectation-maximisation finds the language
proportions that make its segments likeliest. It runs for the one, two,
three and more languages with the largest shares, and a penalty for each
language decides which set is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.words import LETTERS, LOWER, slices

BUCKETS = 1 << 16
#: Texts of each language that the model learns from, about.
SAMPLE_PER_LANGUAGE = 2000
SEGMENT_WORDS = 8
ROUNDS = 12
#: Each byte is part of four four-grams, so their likelihoods count a quarter.
OVERLAP = 4
UNDETERMINED = "und"

_BYTES = np.where(LETTERS, LOWER, 32).astype(np.uint8)


def four_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the four-gram around every letter byte, whether a word begins there, and each text's bounds.

    Everything but letters reads as one space, and texts are kept apart by spaces.
    """
    counts = np.diff(offsets)
    at = np.arange(len(data)) + 2 * np.repeat(np.arange(len(counts)), counts) + 1
    spaced = np.full(len(data) + 2 * len(counts) + 4, 32, np.uint8)
    spaced[at] = _BYTES[data]
    inside = spaced != 32
    letters = np.flatnonzero(inside)
    grams = np.ndarray(len(spaced) - 3, "<u4", spaced, strides=(1,))[letters - 1]
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(16)
    return buckets, ~inside[letters - 1], np.searchsorted(letters, offsets + 2 * np.arange(len(offsets)))


def _fit_shares(likely: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's likeliest proportions of its allowed languages, and their log likelihood; ``counts`` has its segments."""
    edges = np.cumsum(counts) - counts
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    single = (allowed.sum(axis=1) == 1).all()
    for _ in range(1 if single else ROUNDS):
        each = likely * np.repeat(shares, counts, axis=0)
        total = np.maximum(each.sum(axis=1, keepdims=True), 1e-300)
        if not single:
            shares = np.add.reduceat(each / total, edges, axis=0) / counts[:, None]
    return shares, np.add.reduceat(np.log(total[:, 0]), edges)


@dataclass
class LanguageModel:
    """Log likelihoods of four-gram buckets, one column for each language."""

    languages: list[str]
    table: np.ndarray

    def infer(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language proportions of each text, 0 outside the selected set, and whether it has letters."""
        buckets, begins, bounds = four_grams(data, offsets)
        texts, size = len(offsets) - 1, len(self.languages)
        there = np.diff(bounds) > 0
        out = np.zeros((texts, size))
        if not size or not there.any():
            return out, there
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, bounds)
        rank = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
        heads = starts[rank % SEGMENT_WORDS == 0]
        logs = np.add.reduceat(self.table[buckets], heads, axis=0).astype(np.float64) / OVERLAP
        top = logs.max(axis=1, keepdims=True)
        likely = np.exp(logs - top)
        edges = np.searchsorted(heads, bounds)[:-1][there]
        counts = np.diff(np.append(edges, len(heads)))
        shares, _ = _fit_shares(likely, counts, np.ones((len(edges), size)))
        order = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1, kind="stable")
        best, chosen = np.full(len(edges), -np.inf), np.zeros((len(edges), size))
        for most in range(1, size + 1):
            penalty = most * np.log(counts + 1)
            unsettled = -penalty > best  # no set fits better than 0 before its penalty, so the others are settled
            if not unsettled.any():
                break
            shares, fit = _fit_shares(likely[np.repeat(unsettled, counts)], counts[unsettled], (order[unsettled] < most).astype(float))
            fit -= penalty[unsettled]
            better = fit > best[unsettled]
            at = np.flatnonzero(unsettled)[better]
            best[at], chosen[at] = fit[better], shares[better]
        out[there] = chosen
        ascii_letters = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 128))])
        for text in np.flatnonzero(there & (np.diff(ascii_letters[offsets]) == 0)):  # other bytes may be signs, such as a dash
            there[text] = any(map(str.isalpha, data[offsets[text] : offsets[text + 1]].tobytes().decode(errors="replace")))
        out[~there] = 0
        return out, there


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        for row, end, data, offsets in slices(batch["text"]):
            buckets, _, bounds = four_grams(data, offsets)
            owner = np.repeat(languages[row:end], np.diff(bounds))
            for name in set(languages[row:end]):
                counts = np.bincount(buckets[owner == name], minlength=BUCKETS)
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "bucket", "n"]
                )


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn four-gram likelihoods from (doc_id, text, lang).

    Rows without a language are left out. Each language gives about
    ``per_language`` texts, picked by a hash of doc_id, or all it has.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    part = F.lit(0)
    for name, count in sorted(sizes.items()):
        part = F.when(F.col("lang") == name, min(1_000_000, 1_000_000 * per_language // count)).otherwise(part)
    counts = (
        rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
        .select("lang", "text")
        .mapInArrow(_count_batches, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BUCKETS rows for each language
    )
    names = sorted(sizes)
    table = np.full((BUCKETS, len(names)), 0.1)
    column = np.searchsorted(names, counts["lang"].to_pylist())
    table[counts["bucket"].to_numpy(), column] += counts["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """Infer the languages of every whole text: (id, lang_pred, score, languages).

    ``lang_pred`` has the largest share, ``score`` is that share, and
    ``languages`` maps the selected set to shares. Texts that are null or have
    no letter are undetermined (``und``, score 0, no languages). One row comes
    out for each row that goes in.
    """
    rows = documents.select(F.col(id_column).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"]):
                shares, there = own.infer(data, offsets)
                if shares.shape[1]:
                    top = shares.argmax(axis=1)
                    names = [own.languages[i] if ok else UNDETERMINED for i, ok in zip(top, there)]
                    scores = np.minimum(shares.max(axis=1), 1.0)
                else:
                    names, scores = [UNDETERMINED] * len(there), np.zeros(len(there))
                sets = [[(own.languages[k], float(s[k])) for k in np.flatnonzero(s)] for s in shares]
                yield pa.record_batch(
                    [batch["key"].slice(row, end - row), pa.array(names, pa.string()), pa.array(scores), pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                    ["key", "lang_pred", "score", "languages"],
                )

    out = rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, languages map<string,double>")
    return out.withColumnRenamed("key", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from texts outside the held-out fold (1 of 3)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = fit_languages(documents.where(fold != 1))
    return identify_languages(documents, model).select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "languages")
