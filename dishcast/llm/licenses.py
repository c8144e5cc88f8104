"""License scans: find named licenses in whole texts with ordered signature rules.

A text's words are hashed first; a rule's pattern runs only where its keyword
is among them, so most texts cost one pass over their bytes. Overlapping
detections are resolved by priority: one that lies inside a kept detection, or
overlaps a kept one of higher priority, is suppressed. Base phrases are
reported besides, whatever suppresses them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.license_rules import BASE_PHRASES, Rule, license_rules
from dishcast.llm.words import ALNUM, find_words, slices

Detection = tuple[str, int, int, int, float]
_DETECTION = "struct<label:string,first_word:bigint,end_word:bigint,priority:int,confidence:double>"
_GAPS = re.compile(rb"[^0-9a-z\x80-\xff]+")


class LicenseScanner:
    """Finds keywords by hash, then runs the rules they gate."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        names = sorted({word for rule in rules for word in rule.keywords})
        (_, _, data, offsets), *_ = slices(pa.array(names))
        hashes = find_words(data, np.append(offsets[:-1], len(data)), ALNUM).hashes()
        self.gated: dict[frozenset[str], list[Rule]] = {}
        self.names = dict(zip(hashes.tolist(), names))
        self.known = np.zeros(1 << 16, bool)
        self.known[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[list, list]]]:
        """Word counts of all texts, and (base phrases, detections) of those that have any."""
        words = find_words(data, offsets, ALNUM)
        hashes = words.hashes()
        likely = np.flatnonzero(self.known[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        keywords: dict[int, set[str]] = defaultdict(set)
        for text, value in zip(np.searchsorted(words.first, likely, "right") - 1, hashes[likely].tolist()):
            if value in self.names:
                keywords[int(text)].add(self.names[value])
        found = {}
        for text, names in keywords.items():
            rules = self.gated.get(key := frozenset(names))
            if rules is None:
                if len(self.gated) >= 10_000:
                    self.gated.clear()
                rules = self.gated[key] = [rule for rule in self.rules if rule.keywords <= key]
            if not rules:
                continue
            own = words.data[offsets[text] : offsets[text + 1]].tobytes()
            result = self.detect(_GAPS.sub(b" ", own).strip().decode(errors="replace"), rules)
            if result[0] or result[1]:
                found[text] = result
        return words.counts(), found

    def detect(self, text: str, rules: list[Rule]) -> tuple[list[Detection], list[Detection]]:
        """Base phrases and unsuppressed detections in lower-case words joined by spaces."""
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        base, found = [], []
        for rule in rules:
            for match in rule.pattern.finditer(text):
                first, end = np.searchsorted(spaces, [match.start(), match.end()]).tolist()
                hit = (rule.label, first, end + 1, rule.priority, rule.confidence)
                (found if rule.priority else base).append(hit)
        return sorted(base, key=lambda hit: hit[1:]), resolve(found + base)


def resolve(found: list[Detection]) -> list[Detection]:
    """Keep detections by falling priority and length unless a kept one covers or outranks them."""
    kept: list[Detection] = []
    for hit in sorted(set(found), key=lambda hit: (-hit[3], hit[1] - hit[2], hit[1], hit[0])):
        if len(kept) > 64:  # long texts: only neighbours in word order can overlap
            near = [k for k in kept if k[1] < hit[2] and hit[1] < k[2]]
        else:
            near = kept
        if not any(
            (k[1] <= hit[1] and hit[2] <= k[2]) or (k[3] > hit[3] and k[1] < hit[2] and hit[1] < k[2]) for k in near
        ):
            kept.append(hit)
    return sorted(kept, key=lambda hit: hit[1:3])


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id") -> DataFrame:
    """Scan every whole text: (id, n_words, base, detections), one row for each row that goes in.

    ``base`` lists every place of a base phrase, ``detections`` what is left of
    all rules' matches. Words count from 0. Null texts count as empty: no words
    and empty lists.
    """
    rows = documents.select(F.col(id_column).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    chosen = license_rules() if rules is None else rules
    fields = [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32()), ("confidence", pa.float64())]
    hits = pa.list_(pa.struct(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(chosen)
        names = [name for name, _ in fields]
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"]):
                counts, found = scanner.scan(data, offsets)
                lists = [[[dict(zip(names, hit)) for hit in found.get(i, ([], []))[k]] for i in range(end - row)] for k in (0, 1)]
                yield pa.record_batch(
                    [batch["key"].slice(row, end - row), pa.array(counts), *(pa.array(x, hits) for x in lists)],
                    ["key", "n_words", "base", "detections"],
                )

    out = rows.mapInArrow(run, f"key {kind}, n_words bigint, base array<{_DETECTION}>, detections array<{_DETECTION}>")
    return out.withColumnRenamed("key", id_column)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every text of ``documents``: base phrase places, labels and the best confidence."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        labels(F.col("base.label")).alias("base_labels"),
        labels(F.concat("base.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )
