"""Spelling variants of frequent words, found with a trie over letter counts.

Words are arranged by how often each group of letters occurs in them, one group
a level. One inserted, deleted or replaced letter raises at most one of these
counts by one and lowers at most one by one. So a depth-first search that may
spend one surplus and one deficit meets every word that is one letter away, and
the words in the leaves it reaches are compared letter by letter.

The trie is spread over the cluster by its subtrees: one that holds more than
``SUBTREE_WORDS`` words is split at its next level. A word is looked up in every
subtree that the search can enter, and each subtree streams those words past
its own, so no task holds more than one subtree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishcast.llm.words import slices
from dishcast.tables import fresh_dir

LETTER = "[A-Za-zÀ-ÿ]"
#: Letters counted together at each level of the trie; one more level counts all other characters.
GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "l", "d", "u", "c", "m", "h", "gp", "bfv")
#: Words of the largest subtree that is searched as a whole.
SUBTREE_WORDS = 2000
#: Words that are compared without looking at further levels.
LEAF_WORDS = 8
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Letter counts of very long words stop here; neighbours' counts stay at most one apart.
MOST_LETTERS = 70


def count_words(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n) of runs of Latin letters with A-Z in lower case; null texts hold none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        long_runs = re.compile(f"{LETTER}{{{max(least_length, 1)},}}")
        for batch in batches:
            for _, _, data, _ in slices(batch["text"]):
                counts.update(long_runs.findall(data.tobytes().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    # A line break after each text keeps the words of neighbouring texts apart.
    texts = documents.select(F.concat(F.col("text").cast("string"), F.lit("\n")).alias("text"))
    parts = texts.mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def letter_counts(word: Column) -> Column:
    """The counts of each letter group in ``word``, one character for each level of the trie."""
    length, levels = F.char_length(word), []
    for letters in GROUPS:
        levels.append(length - F.char_length(F.translate(word, letters, "")))
    levels.append(F.char_length(F.translate(word, "".join(GROUPS), "")))
    return F.concat(*[F.char(F.least(level, F.lit(MOST_LETTERS)) + ord("0")) for level in levels])


def subtrees(counts: str, large: dict[str, int], most: int) -> list[tuple[str, int]]:
    """(root, parts) of every subtree that a word's search can enter, its own first."""
    found = []

    def enter(depth: int, surplus: int, deficit: int, root: str) -> None:
        if root not in large or depth == len(counts):
            found.append((root, -(-large.get(root, 1) // most)))
            return
        enter(depth + 1, surplus, deficit, root + counts[depth])
        if surplus:
            enter(depth + 1, 0, deficit, root + chr(ord(counts[depth]) + 1))
        if deficit and counts[depth] > "0":
            enter(depth + 1, surplus, 0, root + chr(ord(counts[depth]) - 1))

    enter(0, 1, 1, "")
    return found


def arrange(words: list[tuple[str, str, int]], depth: int = 0) -> dict | list:
    """A trie of (counts, word, n): a dictionary for each level, and lists of (word, n) where few words are left."""
    if len(words) <= LEAF_WORDS or depth == len(words[0][0]):
        return [(word, n) for _, word, n in words]
    branches: dict[str, list] = {}
    for row in words:
        branches.setdefault(row[0][depth], []).append(row)
    return {level: arrange(rows, depth + 1) for level, rows in branches.items()}


def leaves(trie: dict | list, counts: str) -> list[tuple[str, int]]:
    """The words of every leaf within one surplus and one deficit of ``counts``, found depth first."""
    found: list[tuple[str, int]] = []
    ways = [(trie, 0, True, True)]
    while ways:
        node, depth, surplus, deficit = ways.pop()
        if isinstance(node, list):
            found += node
            continue
        own = counts[depth]
        if own in node:
            ways.append((node[own], depth + 1, surplus, deficit))
        if surplus and (more := chr(ord(own) + 1)) in node:
            ways.append((node[more], depth + 1, False, deficit))
        if deficit and (less := chr(ord(own) - 1)) in node:
            ways.append((node[less], depth + 1, surplus, False))
    return found


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the words sent to each subtree; its own words come first and make its trie."""
    at, words, trie, counts, reached = None, [], None, None, []
    for batch in batches:
        out = []
        for root, part, own, levels, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if at != (root, part):
                at, words, trie, counts = (root, part), [], None, None
            if own == 0:
                words.append((levels, word, n))
                continue
            if trie is None:
                trie = arrange(words)
            if levels != counts:
                counts, reached = levels, leaves(trie, levels)
            # One edit leaves the first or the second half of the word as it is.
            head, tail = word[: len(word) // 2], word[len(word) // 2 :]
            halves = [pair for pair in reached if pair[0].startswith(head) or pair[0].endswith(tail)]
            near = [(-m, other) for other, m in halves if one_letter_apart(word, other)]
            if near:
                best = min(near)
                out.append((word, len(near), best[0], best[1]))
        columns = list(zip(*out)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "rank", "form"])


def near_words(words: DataFrame, most: int = SUBTREE_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) of every word of (word, n) with another one letter away.

    ``n_near`` counts those words; ``form`` is the most frequent of them, ties
    going to the first in code-point order. ``words`` must be stored and hold
    each word once.
    """
    counted = words.select("word", "n", letter_counts(F.col("word")).alias("counts"))
    depths = F.sequence(F.lit(0), F.lit(len(GROUPS) + 1))
    roots = counted.select(F.explode(F.transform(depths, lambda k: F.substring("counts", F.lit(1), k))).alias("root"))
    # At most one node a level for every ``most`` words.
    large = {r["root"]: r["n"] for r in roots.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > most).collect()}
    shared = words.sparkSession.sparkContext.broadcast(large)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, (word, counts) in enumerate(zip(batch["word"].to_pylist(), batch["counts"].to_pylist())):
                entered = subtrees(counts, shared.value, most)
                root, parts = entered[0]
                rows.append((root, hash_part(word, parts), 0, number))
                rows += [(root, part, 1, number) for root, parts in entered for part in range(parts)]
            root, part, own, number = zip(*rows) if rows else [[]] * 4
            keys = [pa.array(root, pa.string()), pa.array(part, pa.int32()), pa.array(own, pa.int32())]
            taken = batch.take(pa.array(number, pa.int64()))
            yield pa.record_batch([*keys, taken["counts"], taken["word"], taken["n"]], ["root", "part", "own", "counts", "word", "n"])

    dealt = counted.mapInArrow(deal, "root string, part int, own int, counts string, word string, n long")
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streams = dealt.repartition(tasks, "root", "part").sortWithinPartitions("root", "part", "own", "counts")
    found = streams.mapInArrow(_search, "word string, n_near long, rank long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def hash_part(word: str, parts: int) -> int:
    """The part of a leaf's words that ``word`` belongs to; the same in every process."""
    return zlib.crc32(word.encode()) % parts


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word on the way from form to form, which must not be circular.

    Every pass doubles the steps that each link covers.
    """
    spark = forms.sparkSession
    folder, number = fresh_dir(spark, "forms"), 0
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        number += 1


def spelling_variants(documents: DataFrame, *, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Assign frequent words of ``documents.text`` to the more common spelling that they vary.

    Words are runs of Latin letters, A-Z in lower case, with ``least_length``
    letters and ``least_count`` occurrences or more. Returns (word, form, root,
    n, n_near, form_n): the most frequent word that is one letter away, if it
    occurs ``ratio`` times as often or more, the word at the end of the chain
    of forms, the occurrences of word and form, and the number of words one
    letter away. Null and empty texts, and texts without such words, add
    nothing; repeated rows count as often as they come.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    path = fresh_dir(documents.sparkSession, "spelling")
    count_words(documents, least_length, least_count).write.parquet(f"{path}/words")
    words = documents.sparkSession.read.parquet(f"{path}/words")
    near_words(words).write.parquet(f"{path}/near")
    near = documents.sparkSession.read.parquet(f"{path}/near")
    joined = words.join(near, "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    named = joined.select(
        "word",
        F.when(common, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"),
    )
    roots = follow_forms(named.where(F.col("form").isNotNull()).select("word", "form"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
