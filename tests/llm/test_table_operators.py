"""Operators that compare rows with each other, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dishcast.llm import components, line_dedup, mixing, neighbours, shingle_join, vector_dedup


def smallest_reached(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 150), (150, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    nodes = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in found.collect()} == smallest_reached(nodes, links)


def test_lines_equal_sql(spark, mid_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{mid_dir}/documents.parquet'")
    got = {tuple(r) for r in line_dedup.document_lines(spark, mid_dir).collect()}
    assert got == set(con.sql(line_dedup.KEPT_LINES_SQL).fetchall())


def test_lines_of_odd_rows(odd_documents, no_documents):
    keyed = odd_documents.withColumn("row_key", F.lit("own"))
    kept = line_dedup.drop_frequent_lines(keyed, min_documents=2).collect()
    assert {r["row_key"] for r in kept} == {"own"}
    assert len(kept) == odd_documents.count()
    assert sorted(r["doc_id"] for r in kept if r["n_dropped"]) == [3, 3]  # "one two" comes twice
    assert line_dedup.drop_frequent_lines(no_documents).count() == 0


def clustered(size: int, seed: int):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(size // 8, 16))
    vectors = centres[draw.integers(0, len(centres), size)] + draw.normal(0, 0.12, (size, 16))
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return vectors, rows + [(size + i, v, 1) for i, v in enumerate(odd)] + [(size + 50, vectors[0].tolist(), None)]


def test_neighbours_are_exact_at_factor_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    vectors, rows = clustered(400, 1)
    vectors = np.concatenate([vectors, vectors[:1]])
    ids = np.array([*range(400), 450])
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=5).collect()
    for query in range(0, 400, 20):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        expected = ids[np.lexsort((ids, away))[:5]].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == expected
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_one_tree_is_exact_at_factor_one_and_skips_more_beyond():
    vectors = clustered(4000, 4)[0]
    order, nodes = neighbours.build_tree(vectors)
    vectors, ids, measured = vectors[order], order, []
    assert len(nodes) > 7
    for factor, recall in ((1.0, 1.0), (3.0, 0.9)):
        search = neighbours.Search(vectors[::40], ids[::40], vectors, ids, nodes, 5, factor)
        search.visit(0, 0, np.arange(100))
        measured.append(search.measured)
        hits = 0
        for row, found in enumerate(search.found):
            away = np.sqrt(((vectors - vectors[40 * row]) ** 2).sum(axis=1))
            away[40 * row] = np.inf
            hits += len({*found.tolist()} & {*ids[np.lexsort((ids, away))[:5]].tolist()})
        assert hits >= recall * 500
    assert measured[1] <= measured[0] < 4000 * 100


def test_a_neighbour_search_is_shared_by_tasks(spark):
    index = spark.createDataFrame([(16, f"shard {i}".encode()) for i in range(12)] + [(2, b"short")], "length int, ids binary")
    blocks = spark.createDataFrame([(16, f"block {i}".encode()) for i in range(5)], "length int, query_ids binary")
    pairs = neighbours.search_pairs(index, blocks).withColumn("task", F.spark_partition_id()).collect()
    assert len({(bytes(r["ids"]), bytes(r["query_ids"])) for r in pairs}) == len(pairs) == 60
    assert len({r["task"] for r in pairs}) > 2


def test_blocks_of_sets_equal_brute_force():
    draw = np.random.default_rng(5)
    order = draw.permutation(400).astype(np.uint64)  # any order serves, if all sets keep to it
    rank = np.argsort(order)
    sets = []
    for size in (1, 2, 30, 60, 61, 90):
        core = draw.choice(400, size, replace=False)
        for changes in (0, 0, 1, 3, 8):
            own = np.unique(np.concatenate([core[changes:], draw.choice(400, changes)])) if size > changes else core
            sets.append(order[np.sort(rank[own])])
    left, right = sets[::2], sets[1::2]
    similar = lambda a, b: 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})
    expected = {(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if similar(a.tolist(), b.tolist())}
    assert len(expected) > 20
    assert set(zip(*(x.tolist() for x in shingle_join._similar_in_blocks(left, right, 80)))) == expected


def test_linked_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    vectors, rows = clustered(300, 2)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 3 == np.arange(300) % 3) & ~np.eye(300, dtype=bool)
    groups = smallest_reached([r[0] for r in rows], np.argwhere(near).tolist())
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert got == {i: (int(near[i].sum()) if i < 300 else 0, groups[i]) for i in groups}
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def near_copies(seed: int):
    """Groups of edited copies, one of them large, whose similarities lie around the threshold."""
    draw, texts = random.Random(seed), []
    for size in (45, 6, 3, 1, 1):
        words = [f"w{draw.randrange(500)}" for _ in range(60)]
        for _ in range(size):
            own = list(words)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(60)] = f"n{draw.randrange(9999)}"
            texts.append(" ".join(own))
    return texts + [None, "", " ", "just three words", "Just THREE\nwords", texts[0], texts[0].upper()]


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "SMALL_GROUP", 8)
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 10)
    rows = list(enumerate(near_copies(3)))
    words = [(i, (t or "").lower().split()) for i, t in rows]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = smallest_reached(sets, links)
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), groups[i]) for i in sets}


def test_parities_never_overstate_a_difference():
    draw = np.random.default_rng(8)
    for size in (0, 1, 64, 65, 300, 2000):
        pool = np.unique(draw.integers(0, 2**63, 4 * size + 9, dtype=np.uint64))
        a, b = pool[: size + 5], pool[size // 5 : 2 * size + 9]
        maps = shingle_join.set_parities(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert shingle_join.least_difference(*maps) <= len(np.setxor1d(a, b))
        assert shingle_join.least_difference(maps[0], maps[0]) == 0


def test_a_large_group_is_passed_on_in_parts():
    size = 250_000
    rows = pa.record_batch([pa.array(np.zeros(size, np.int64)), pa.array(np.arange(size)), pa.array(np.full(size, 9))], ["shingle", "node", "size"])
    parts = [part.num_rows for part in shingle_join._group_candidates(80)(iter([rows]))]
    assert sum(parts) == size - 1 and max(parts) < 101_000


def test_common_passages_make_no_families(spark, monkeypatch):
    """Texts of three passages each; a passage is in 55 of them, and no two texts are similar."""
    passages = [" ".join(f"w{p}x{i}" for i in range(30)) for p in range(12)]
    rows = [(k, " ".join(passages[p] for p in chosen)) for k, chosen in enumerate(combinations(range(12), 3))]
    compared, links = [], shingle_join._family_links
    monkeypatch.setattr(shingle_join, "_family_links", lambda members, percent: compared.append(members.count()) or links(members, percent))
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(row.doc_id == row.component_id for row in got) and len(got) == len(rows)
    assert compared == [0]


@pytest.mark.parametrize("part_sets", [4096, 7])
def test_links_in_large_groups_equal_brute_force(spark, monkeypatch, part_sets):
    monkeypatch.setattr(shingle_join, "PART_SETS", part_sets)
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64)) for n in (60, 64, 70, 130, 140, 300)]
    for _ in range(40):  # copies of earlier sets with a few changes, so chains form
        old = sets[draw.integers(len(sets))]
        sets.append(np.unique(np.concatenate([old[draw.random(len(old)) > 0.08], draw.integers(0, 1 << 63, 3).astype(np.uint64)])))
    bits = shingle_join.set_parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    nodes = spark.createDataFrame([(i, len(x), bytearray(b)) for i, (x, b) in enumerate(zip(sets, bits))], "node bigint, size bigint, bits binary")
    large = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "a bigint, b bigint")
    near = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 100 * min(len(sets[i]), len(sets[j])) >= 80 * max(len(sets[i]), len(sets[j]))
        and shingle_join.least_difference(bits[i], bits[j]) <= (len(sets[i]) + len(sets[j])) * 20 // 180
    ]
    expected = components.connected_components(spark.createDataFrame(near, "a bigint, b bigint")).collect()
    got = components.connected_components(shingle_join._large_group_links(large, nodes, 80)).collect()
    assert sorted(got) == sorted(expected) and len({row.component for row in got}) > 1


def test_similar_documents_of_odd_rows(odd_documents, no_documents):
    assert shingle_join.similar_documents(odd_documents).count() == odd_documents.count()
    assert shingle_join.similar_documents(no_documents).count() == 0


def test_rates_meet_the_targets(spark, odd_documents, no_documents):
    draw = random.Random(6)
    texts = [" ".join(draw.choice(["red", "blue", "gold"] if i % 4 else ["one", "two", "six"]) + draw.choice("abcd") for _ in range(40)) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labelled = spark.createDataFrame([(i, "colour" if i % 4 else "number") for i in range(0, 100)], "doc_id bigint, domain string")
    rates = mixing.mixing_rates(table, labelled, {"colour": 0.5, "number": 0.5}).collect()
    share = sum(r["n_tokens"] * r["rate"] * r["membership"]["number"] for r in rates) / sum(r["n_tokens"] * r["rate"] for r in rates)
    assert abs(share - 0.5) < 0.01 and all(0 <= r["rate"] <= 4 for r in rates)

    odd = mixing.mixing_rates(odd_documents, labelled, {"colour": 0.5, "number": 0.5}, least=1.0)
    mixed = mixing.mix_documents(odd_documents, odd)
    assert mixed.columns == odd_documents.columns and mixed.count() >= odd_documents.count()
    assert mixing.mixing_rates(no_documents, labelled, {"colour": 0.5, "number": 0.5}).count() == 0


def test_memberships_follow_words(spark):
    draw = random.Random(9)
    words = {"sea": ["wave", "sail", "harbour", "tide"], "farm": ["wheat", "barn", "tractor", "field"]}
    text = lambda domain: " ".join(draw.choice(words[domain] + ["the", "and", "was"]) for _ in range(60))
    domains = ["sea" if i % 2 else "farm" for i in range(120)]
    table = spark.createDataFrame([(i, text(d)) for i, d in enumerate(domains)], "doc_id bigint, text string")
    labelled = spark.createDataFrame(list(enumerate(domains))[:60], "doc_id bigint, domain string")
    rates = mixing.mixing_rates(table, labelled, {"sea": 0.5, "farm": 0.5}).collect()
    assert min(r["membership"][domains[r["doc_id"]]] for r in rates) > 0.95


def test_rates_rise_as_far_as_the_targets_need(spark):
    texts = ["red gold blue " * 20 if i % 10 == 0 else "one two six " * 20 for i in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labelled = spark.createDataFrame([(i, "number" if i % 10 else "colour") for i in range(100)], "doc_id bigint, domain string")
    rates = mixing.mixing_rates(table, labelled, {"colour": 0.9, "number": 0.1}, least=1.0).collect()
    tokens = sum(r["n_tokens"] * r["rate"] for r in rates)
    assert abs(sum(r["n_tokens"] * r["rate"] * r["membership"]["colour"] for r in rates) / tokens - 0.9) < 0.01
    assert min(r["rate"] for r in rates) >= 1


def test_tokens_of_texts_without_spaces(spark):
    texts = ["one  two\nthree", "今日は天気がいい", " \n", "", "well, yes!!"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in table.select(F.size(mixing.tokens())).collect()] == [3, 8, 0, 0, 4]
