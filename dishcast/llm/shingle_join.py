"""Similarity join of documents on five-word shingles, exact for a Jaccard threshold.

Two sets with a Jaccard similarity of t or more share a shingle among the first
(1 - t) of their shingles under any order of all shingles. Two orders are used,
both with rare shingles first, by counts of hashed buckets over all documents:

* Prefixes under the first order are dealt out by shingle, so documents that
  share one meet. Up to ``SMALL_GROUP`` documents give their pairs. Larger
  groups are compared in bounded parts and give one link for each document.
* Pairs are dropped where the parities of their shingles, a bit for each, prove
  that the sets differ in too many shingles. In groups of any size, a shared
  phrase alone links nothing.
* What still hangs together is a family. Its sets are moved once and compared
  block by block: two sets must also share a prefix shingle under the second
  order, and are then compared exactly.

Documents with equal sets count as one throughout. Nothing is left out: large
groups take another way, not a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm.components import connected_components
from dishcast.llm.words import NOT_SPACE, find_words, mix, shingles, slices
from dishcast.operators.sizing import broadcast_if_small, materialize
from dishcast.tables import fresh_dir

SHINGLE_WORDS = 5
PERCENT = 80
SMALL_GROUP = 32
#: Sets and bytes of parities in one part of a large group; two parts are compared at a time.
PART_SETS = 4096
PART_BYTES = 16 << 20
BLOCK_SETS = 1024
BLOCK_BYTES = 8 << 20
BUCKET_BITS = 19
#: Ids of candidate documents that are broadcast at most to fetch their texts.
BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and each text's bounds among them."""
    words = find_words(data, offsets, NOT_SPACE)
    hashes, bounds = shingles(words.hashes(), words.first, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def set_nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set of hashes, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def buckets(hashes: np.ndarray, order: int) -> np.ndarray:
    """The counting bucket of each shingle; both orders have buckets of their own."""
    shift = np.uint64(64 - BUCKET_BITS if order == 0 else 4)
    return ((hashes >> shift) & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def ranked(hashes: np.ndarray, bounds: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Each text's shingles with the rarest first under one of the orders."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    tie = hashes if order == 0 else mix(hashes)
    return hashes[np.lexsort((tie, counts[order][buckets(hashes, order)], text))]


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each bucket, for both orders.

    Tasks send arrays of a fixed size, which are added up in a tree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                hashes, _ = shingle_sets(data, offsets)
                for order in (0, 1):
                    total[order] += np.bincount(buckets(hashes, order), minlength=1 << BUCKET_BITS)
        yield pa.record_batch([pa.array([total.astype("<u4").tobytes()], pa.binary())], ["counts"])

    arrays = texts.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], "<u4"))
    if arrays.getNumPartitions() == 0:
        return np.zeros((2, 1 << BUCKET_BITS), np.int64)
    return arrays.treeReduce(lambda a, b: a + b, 2).reshape(2, -1)


def _group_candidates(percent: int):
    """Candidates from rows (shingle, node, size) sorted by shingle, a group at a time and never whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, members, anchor = None, [], None
        out: set[tuple[int, int, bool]] = set()

        def close() -> None:
            if anchor is None:
                for i, (a, m) in enumerate(members):
                    for b, n in members[:i]:
                        if a != b and 100 * min(m, n) >= percent * max(m, n):
                            out.add((min(a, b), max(a, b), False))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[], [], []]
            out.clear()
            return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.bool_())], ["a", "b", "large"])

        for batch in batches:
            keys, nodes, sizes = (batch[c].to_numpy(zero_copy_only=False) for c in ("shingle", "node", "size"))
            same = keys[1:] == keys[:-1]
            shared = np.zeros(len(keys), bool)
            shared[1:] |= same
            shared[:-1] |= same
            shared[[0, -1]] = True  # the group may go on in another batch
            for key, node, size in zip(keys[shared].tolist(), nodes[shared].tolist(), sizes[shared].tolist()):
                if len(out) > 100_000:
                    yield flush()
                if key != shingle:
                    close()
                    shingle, members, anchor = key, [], None
                if anchor is not None:
                    if node != anchor:
                        out.add((anchor, node, True))
                    continue
                if members and members[-1][0] == node:
                    continue
                members.append((node, size))
                if len(members) > SMALL_GROUP:
                    anchor = members[0][0]
                    out.update((anchor, other, True) for other, _ in members[1:])
        close()
        yield flush()

    return run


def set_parities(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its hashes falls on each bit of a map about as long as the set."""
    sizes = np.diff(bounds)
    lengths = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    ends = np.cumsum(lengths)
    at = (hashes & np.repeat(lengths - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends - lengths, sizes)
    packed = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(bool)).tobytes()
    return [packed[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), lengths.tolist())]


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the number of hashes that only one of two sets has, from their parities."""
    if len(a) > len(b):
        a, b = b, a
    while len(a) < len(b):  # the longer map folds onto the shorter one
        half = len(b) // 2
        b = (int.from_bytes(b[:half]) ^ int.from_bytes(b[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def _near_pairs(percent: int):
    """Leaves out pairs whose parities rule out the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            most = (both * (100 - percent) // (100 + percent)).tolist()
            parities = zip(batch["bits_a"].to_pylist(), batch["bits_b"].to_pylist(), most)
            yield batch.select(["a", "b"]).filter(pa.array([least_difference(a, b) <= n for a, b, n in parities], pa.bool_()))

    return run


def _folded(maps: np.ndarray, words: int) -> np.ndarray:
    """Parity maps shortened to so many 64-bit words; what differs there differs in the whole maps."""
    while maps.shape[-1] > words:
        half = maps.shape[-1] // 2
        maps = maps[..., :half] ^ maps[..., half:]
    return maps


def _near_members(percent: int):
    """Links between the members of a group whose parities allow the similarity, one for each member at most.

    Members that hang together with the first one are not compared with each
    other, so a group of near copies takes one comparison for each of them.
    """

    def run(group: pa.Table) -> pa.Table:
        nodes, sizes = (group[c].to_numpy() for c in ("node", "size"))
        bits = [np.frombuffer(b, "<u8") for b in group["bits"].to_pylist()]
        lengths = np.array([len(b) for b in bits])
        at = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        whole = {n: np.stack([bits[i] for i in members]) for n, members in at.items()}
        short = {(n, m): _folded(whole[n], m) for n in at for m in at if m <= n and percent * n < 200 * m}
        label = np.arange(len(nodes))
        for i, own in enumerate(bits):
            if i and label[i] == label[0]:
                continue
            for n, members in at.items():
                words = min(n, len(own))
                if (n, words) not in short or percent * len(own) >= 200 * words:
                    continue  # sets of these sizes are never similar
                differ = np.bitwise_count(short[n, words] ^ _folded(own, words)).sum(axis=1, dtype=np.int64)
                others = sizes[members]
                near = differ <= (sizes[i] + others) * (100 - percent) // (100 + percent)
                near &= 100 * np.minimum(sizes[i], others) >= percent * np.maximum(sizes[i], others)
                met = np.unique(label[members[near]])
                if len(met) > 1 or (len(met) and met[0] != label[i]):
                    met = np.append(met, label[i])
                    label[np.isin(label, met)] = met.min()
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[label[linked]], "b": nodes[linked]})

    return run


def _large_group_links(large: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within large groups, from rows (a, b) of a group's first node and each other one.

    Groups with the same first node are taken as one. A group beyond the size
    of a part is dealt into parts, and every two of them are compared.
    """
    members = large.union(large.select("a", "a").distinct()).toDF("first", "node").join(nodes, "node")
    parts = members.groupBy("first").agg(
        F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum(F.octet_length("bits")) / PART_BYTES)).cast("int").alias("parts"))
    own, other = F.pmod("node", "parts").cast("int"), F.col("other")
    dealt = members.join(parts, "first").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.where((other != own) | (F.col("parts") == 1)).select(
        "first", F.least(own, other).alias("left"), F.greatest(own, other).alias("right"), "node", "size", "bits")
    return dealt.groupBy("first", "left", "right").applyInArrow(_near_members(percent), "a bigint, b bigint")


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start … start + size - 1 of every span, one span after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _similar_in_blocks(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets of two blocks; sets hold their rarest shingles of the second order first.

    Families come from prefixes of the first order. Only sets whose prefixes
    of the second order meet as well are verified.
    """
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)[1]
    ours, theirs = np.split(codes, [sizes[0].sum()])
    starts = [np.cumsum(n) - n for n in sizes]
    prefixes = [prefix_sizes(n, percent) for n in sizes]
    heads, edges = theirs[_spans(starts[1], prefixes[1])], np.cumsum(prefixes[1]) - prefixes[1]
    marked = np.zeros(codes.max() + 1, bool)
    found = [np.zeros((2, 0), np.int64)]
    for i, (start, size, prefix) in enumerate(zip(starts[0], sizes[0], prefixes[0])):
        own = ours[start : start + size]
        marked[own[:prefix]] = True
        meets = np.logical_or.reduceat(marked[heads], edges)
        near = np.flatnonzero(meets & (100 * np.minimum(size, sizes[1]) >= percent * np.maximum(size, sizes[1])))
        marked[own] = True
        if len(near):
            others = sizes[1][near]
            both = np.add.reduceat(marked[theirs[_spans(starts[1][near], others)]], np.cumsum(others) - others, dtype=np.int64)
            near = near[100 * both >= percent * (size + others - both)]
            found.append(np.stack([np.full(len(near), i), near]))
        marked[own] = False
    return tuple(np.concatenate(found, axis=1))


def similar_documents(documents: DataFrame, *, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes (doc_id, text) and returns (doc_id, n_shingles, component_id) for each
    row; the component is the smallest doc_id reachable over such pairs. A text
    with one to four words has one shingle; a null text or one without words has
    none and stands alone. Rows with equal texts are one group.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "shingles")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = spark.sparkContext.broadcast(bucket_counts(texts))  # two arrays of a fixed size

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"]):
                hashes, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                nodes = set_nodes(hashes, bounds)
                bits = pa.array(set_parities(hashes, bounds), pa.binary())
                first = ranked(hashes, bounds, counts.value, 0)
                taken = prefix_sizes(sizes, percent)
                at = np.arange(taken.sum()) + np.repeat(bounds[:-1] - (np.cumsum(taken) - taken), taken)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)), pa.array(first[at].view(np.int64)))
                yield pa.record_batch(
                    [batch["doc_id"].slice(row, end - row), pa.array(nodes, mask=sizes == 0), pa.array(sizes.astype(np.int64)), bits, lists],
                    ["doc_id", "node", "size", "bits", "prefix"],
                )

    texts.mapInArrow(prefixes, "doc_id bigint, node bigint, size bigint, bits binary, prefix array<bigint>").write.parquet(f"{folder}/prefixes")
    stored = spark.read.parquet(f"{folder}/prefixes")
    candidates = (
        stored.select(F.explode("prefix").alias("shingle"), "node", "size")
        .repartition("shingle")
        .sortWithinPartitions("shingle", "node")
        .mapInArrow(_group_candidates(percent), "a bigint, b bigint, large boolean")
        .distinct()
    )
    candidates = materialize(candidates)
    nodes = stored.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"), F.max("size").alias("size"), F.max("bits").alias("bits"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))
    near = candidates.where("not large").join(side("a"), "a").join(side("b"), "b").mapInArrow(_near_pairs(percent), "a bigint, b bigint")
    large = _large_group_links(candidates.where("large").select("a", "b"), nodes.select("node", "size", "bits"), percent)
    families = connected_components(near.union(large))
    sources = nodes.join(families, "node").select(F.col("least").alias("doc_id"), "node", "component")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"]):
                hashes, bounds = shingle_sets(data, offsets)
                own = pa.array(set_nodes(hashes, bounds) == batch["node"].slice(row, end - row).to_numpy())
                hashes = ranked(hashes, bounds, counts.value, 1)
                lists = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                members = batch.select(["component", "node"]).slice(row, end - row)
                yield members.append_column("shingles", lists).filter(own)

    # The sets of all families, from one document each, with the rarest shingles of the second order first.
    found = texts.join(broadcast_if_small(sources, BROADCAST_IDS), "doc_id").select("component", "node", "text")
    found.mapInArrow(sets, "component bigint, node bigint, shingles binary").write.parquet(f"{folder}/sets")
    links = _family_links(spark.read.parquet(f"{folder}/sets"), percent)
    groups = connected_components(links)

    grouped = nodes.select("node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = grouped.join(least, "component").select("node", "component_id")
    return stored.join(grouped, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one family each, bounded in sets and bytes, from members sorted by family and node."""
    for batch in batches:
        family, node = (batch[c].to_numpy() for c in ("component", "node"))
        new = np.ones(len(node), bool)
        new[1:] = (node[1:] != node[:-1]) | (family[1:] != family[:-1])  # repeated rows give their set once
        batch, family = batch.filter(pa.array(new)), family[new]
        total = np.concatenate([[0], np.cumsum(pc.binary_length(batch["shingles"]).to_numpy(), dtype=np.int64)])
        edges = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1), len(family)]
        cuts = []
        for at, end in zip(edges[:-1], edges[1:]):
            while at < end:
                cuts.append(at)
                at = min(at + BLOCK_SETS, end, max(at + 1, int(np.searchsorted(total, total[at] + BLOCK_BYTES, "right")) - 1))
        bounds = pa.array([*cuts, len(family)], pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, batch[c]) for c in ("node", "shingles")]
        yield pa.record_batch([pa.array(family[cuts]), *lists], ["family", "nodes", "sets"])


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links within families, from every pair of blocks of a family; a pair of blocks returns a link for each set at most."""
    blocks = members.repartitionByRange("component", "node").sortWithinPartitions("component", "node").mapInArrow(_pack, "family bigint, nodes array<bigint>, sets array<binary>")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    keys = blocks.select("family", "block")
    pairs = keys.toDF("family", "left").join(keys.toDF("family", "right"), "family").where("left < right").select("left", "right")
    load = lambda side: blocks.select(F.col("block").alias(side), F.col("nodes").alias(f"{side}_nodes"), F.col("sets").alias(f"{side}_sets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                nodes = [np.array(batch[f"{side}_nodes"][k].as_py()) for side in ("left", "right")]
                left, right = ([np.frombuffer(x, "<u8") for x in batch[f"{side}_sets"][k].as_py()] for side in ("left", "right"))
                i, j = _similar_in_blocks(left, right, percent)
                ends = np.concatenate([nodes[0], nodes[1]])
                label = np.unique(ends, return_inverse=True)[1]
                a, b = label[i], label[len(nodes[0]) + j]
                least, ends = np.arange(label.max() + 1), np.unique(ends)
                while True:
                    new = least.copy()
                    np.minimum.at(new, a, least[b])
                    np.minimum.at(new, b, least[a])
                    new = new[new]
                    if (new == least).all():
                        break
                    least = new
                linked = np.flatnonzero(least != np.arange(len(least)))
                yield pa.record_batch([pa.array(ends[linked], pa.int64()), pa.array(ends[least[linked]], pa.int64())], ["a", "b"])

    columns = ["left_nodes", "left_sets", "right_nodes", "right_sets"]
    between = pairs.join(load("left"), "left").join(load("right"), "right").select(columns)
    within = blocks.where(F.size("nodes") > 1).select("nodes", "sets", "nodes", "sets").toDF(*columns)
    return within.union(between).mapInArrow(compare, "a bigint, b bigint")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all texts of ``documents``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
