"""Token counts that follow edits without encoding whole texts again.

Byte-pair encoding works within pre-tokens, so a text's count is a sum over
them. Each document keeps a segment tree: a leaf sums up a run of pre-tokens
(characters and tokens), an inner node its two children. An edit finds its leaf
by descending the character sums. Encoding starts a few pre-tokens before the
edit, which is as far back as the split pattern can look, and stops where a new
boundary meets an old leaf boundary behind the edit; from there on both texts
split alike. Then the sums above the touched leaves are updated.

``count_trees`` encodes a corpus once and gives a table of texts and trees to
store. ``apply_edits`` takes that table with a column of edits and gives the same
kind of table again, so that any number of edit rounds can follow one another.
Texts without edits are not sent to Python then.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.tables import fresh_dir

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PRETOKENS = 64
#: Pre-tokens before an edit whose extent can depend on it.
CONTEXT = 4
REMEMBERED = 300_000
BATCH_ROWS = 512

Edit = tuple[int, int, str]
EDITS = "array<struct<start: int, stop: int, new: string>>"
_EDIT = ("start", "stop", "new")
_EDITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("new", pa.string())]))
_UPDATED_TYPE = pa.struct(
    [("text", pa.string()), ("n_tokens", pa.int64()), ("tree", pa.binary()), ("n_encoded_again", pa.int64())]
)

#: Personal data that is replaced before training: e-mail addresses, network addresses and long numbers.
REDACTED = {
    r"[\w.+-]++@[\w-]++(?:\.[\w-]+)+": "<email>",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "<address>",
    r"\+?\d[\d() -]{7,}\d": "<number>",
}


class TokenCounter(dict):
    """Token counts of pre-tokens, remembered up to a bound."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pretoken] = count = len(self.encoding.encode_ordinary(pretoken))
        return count


class CountTree:
    """Character and token sums of one text; row 1 of ``sums`` is the root, row i has children 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.leaves = sums, len(sums) // 2

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> CountTree:
        parts = counter.pattern.findall(text)
        each = np.array([list(map(len, parts)), list(map(counter.__getitem__, parts))], np.int64).reshape(2, -1)
        own = np.add.reduceat(each, np.arange(0, len(parts), LEAF_PRETOKENS), axis=1) if parts else np.zeros((2, 0), np.int64)
        leaves = 1 << max(own.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2 * leaves, 2), np.int64))
        tree.sums[leaves : leaves + own.shape[1]] = own.T
        level = leaves
        while level > 1:
            tree.sums[level // 2 : level] = tree.sums[level : 2 * level : 2] + tree.sums[level + 1 : 2 * level : 2]
            level //= 2
        return tree

    @classmethod
    def load(cls, stored: bytes) -> CountTree:
        return cls(np.frombuffer(stored, "<i8").reshape(-1, 2).copy())

    def store(self) -> bytes:
        return self.sums.astype("<i8").tobytes()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the leaf's first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        node = leaf + self.leaves
        change = np.array([characters, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edit: Edit, counter: TokenCounter) -> tuple[str, int]:
        """Replace text[start:stop]; returns the new text and how many characters were encoded."""
        start, stop, new = edit
        edited = text[:start] + new + text[stop:]
        leaf, begin = self.find(start)
        before = [m.start() for m in counter.pattern.finditer(text, begin, min(start + 1, len(text)))]
        while leaf and len(before) <= CONTEXT:  # the context reaches into the leaf before
            leaf -= 1
            begin -= int(self.sums[leaf + self.leaves, 0])
            before = [m.start() for m in counter.pattern.finditer(text, begin, min(start + 1, len(text)))]
        last, end = leaf, begin + int(self.sums[leaf + self.leaves, 0])
        shift, parts, at = len(new) - (stop - start), [], begin
        for match in counter.pattern.finditer(edited, begin):
            while last + 1 < self.leaves and (end < stop or end + shift < match.start()):
                last += 1
                end += int(self.sums[last + self.leaves, 0])
            if match.start() == end + shift and end >= stop and match.start() >= start + len(new) and match.start() > begin:
                break
            parts.append(match.group())
            at = match.end()
        else:
            last = self.leaves - 1
        share = -(-len(parts) // (last - leaf + 1))
        for k in range(leaf, last + 1):
            own = parts[(k - leaf) * share : (k - leaf + 1) * share]
            self.put(k, sum(map(len, own)), sum(map(counter.__getitem__, own)))
        return edited, at - begin


def find_edits(patterns: dict[str, str]) -> Callable[[str], list[Edit]]:
    """A function that lists, in order and without overlaps, what to replace in a text."""
    joined = re.compile("|".join(f"({p})" for p in patterns))
    new = list(patterns.values())
    return lambda text: [(m.start(), m.end(), new[m.lastindex - 1]) for m in joined.finditer(text)]


_counters: dict[bytes, TokenCounter] = {}


def _counter(ranks: bytes) -> TokenCounter:
    if ranks not in _counters:
        _counters.clear()
        _counters[ranks] = TokenCounter(ranks)
    return _counters[ranks]


def count_trees(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text once: (doc_id, text, n_tokens, tree), one row for each row that goes in.

    ``tree`` holds the text's segment tree for ``apply_edits``. Null texts become
    empty ones with 0 tokens. Other columns are left out.
    """
    rows = documents.select(F.col("doc_id").alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                trees = [CountTree.of(text.as_py(), counter) for text in part["text"]]
                columns = [pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.store() for t in trees], pa.binary())]
                yield pa.record_batch([part["key"], part["text"], *columns], ["key", "text", "n_tokens", "tree"])

    return rows.mapInArrow(run, f"key {kind}, text string, n_tokens bigint, tree binary").withColumnRenamed("key", "doc_id")


def matches_as_edits(text: Column, patterns: dict[str, str]) -> Column:
    """Edits that replace what ``patterns`` match in ``text``, each by its pattern's value; null where nothing matches."""

    @F.arrow_udf(EDITS)
    def find(texts: pa.Array) -> pa.Array:
        edits_of = find_edits(patterns)
        found = (edits_of(text.as_py() or "") for text in texts)
        return pa.array([[dict(zip(_EDIT, edit)) for edit in edits] or None for edits in found], _EDITS_TYPE)

    return find(text)


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Carry out the ``edits`` of a table of (doc_id, text, n_tokens, tree, edits) and update its counts.

    ``edits`` lists (start, stop, new): characters ``start`` to ``stop`` of the
    stored text are replaced by ``new``. Edits of one text come in order and do
    not overlap; places behind its end mean the end. Returns (doc_id, text,
    n_tokens, tree) as after counting the new texts, and ``n_encoded_again``,
    the characters that were encoded for it. Rows with null or no edits stay as
    they are, with 0.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("text string, n_tokens bigint, tree binary, n_encoded_again bigint")
    def update(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        counter, out = _counter(shared.value), []
        for text, stored, own in zip(texts, trees, edits):
            if not text.is_valid:
                out.append(None)
                continue
            text, tree, again = text.as_py(), CountTree.load(stored.as_py()), 0
            for edit in reversed(own.as_py()):  # later places first, so that earlier ones stay
                start, stop = (min(edit[at], len(text)) for at in ("start", "stop"))
                text, encoded = tree.edit(text, (start, stop, edit["new"]), counter)
                again += encoded
            out.append({"text": text, "n_tokens": tree.tokens, "tree": tree.store(), "n_encoded_again": again})
        return pa.array(out, _UPDATED_TYPE)

    touched = F.size("edits") > 0
    new = update(F.when(touched, F.col("text")), F.when(touched, F.col("tree")), F.col("edits"))
    rows = counted.withColumn("new", new)
    kept = [F.coalesce(f"new.{name}", name).alias(name) for name in ("text", "n_tokens", "tree")]
    return rows.select("doc_id", *kept, F.coalesce("new.n_encoded_again", F.lit(0).cast("long")).alias("n_encoded_again"))


def count_with_edits(documents: DataFrame, ranks: bytes, patterns: dict[str, str]) -> DataFrame:
    """Token counts of every whole text before and after replacing what ``patterns`` match.

    The trees are written to the shared folder once, and the edits work on them.
    Returns (doc_id, n_tokens, n_edits, n_tokens_edited, n_encoded_again), one
    row for each row that goes in; the last is in characters. Null texts count
    as empty, with 0 tokens.
    """
    path = fresh_dir(documents.sparkSession, "token-trees")
    count_trees(documents, ranks).write.option("compression", "zstd").parquet(path)
    counted = documents.sparkSession.read.parquet(path)
    edits = counted.withColumn("edits", matches_as_edits(F.col("text"), patterns))
    # The id carries the earlier count and the number of edits along.
    owner = F.struct("doc_id", "n_tokens", F.coalesce(F.size("edits"), F.lit(0)).cast("long").alias("n_edits"))
    edited = apply_edits(edits.withColumn("doc_id", owner), ranks)
    return edited.select("doc_id.*", F.col("n_tokens").alias("n_tokens_edited"), "n_encoded_again")


def redacted_token_counts(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` before and after redacting personal data."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return count_with_edits(spark.read.parquet(f"{folder}/documents.parquet"), ranks, REDACTED)
