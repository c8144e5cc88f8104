"""Sharding, spelling variants and dialogue repair against brute force."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from dishcast.llm import dialogues, sharding, spelling


def test_document_shards_equal_sql(spark, mid_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{mid_dir}/documents.parquet'")
    got = {tuple(r) for r in sharding.document_shards(spark, mid_dir).select("doc_id", "size", "shard", "slot").collect()}
    assert got == set(con.sql(sharding.CONTIGUOUS_SHARDS_SQL).fetchall())


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_shards_of_repeated_rows_are_balanced(spark, shards):
    draw = random.Random(shards)
    rows = [(draw.choice([None, 1, 1, 1, 2, k]), draw.choice([None, 0, 1, 5]), "x", "y") for k in range(400)]
    table = spark.createDataFrame(rows, "id int, weight int, shard string, place string")
    got = sharding.contiguous_shards(table, "weight", ["id"], shards).collect()
    assert sorted((r["id"] or 0, r["weight"] or 0, r["place"]) for r in got) == sorted((a or 0, b or 0, d) for a, b, _, d in rows)
    weights, slots, ids = Counter(), defaultdict(list), defaultdict(list)
    for r in got:
        weights[r["shard"]] += r["weight"] or 0
        slots[r["shard"]].append(r["slot"])
        ids[r["shard"]].append(-1 if r["id"] is None else r["id"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(abs(weights[k] - sum(weights.values()) / shards) <= 5 for k in range(shards))
    assert all(max(ids[k]) <= min(ids[k + 1]) for k in range(shards - 1))


def test_shards_of_weightless_empty_and_large_rows(spark, no_documents, tmp_path):
    assert sharding.contiguous_shards(no_documents, "n_lines", ["doc_id"]).count() == 0
    rows = spark.createDataFrame([(1, 0), (2, 0)], "id int, weight int")
    assert {r["shard"] for r in sharding.contiguous_shards(rows, "weight", ["id"]).collect()} == {0}
    heavy = spark.createDataFrame([(1, 1), (2, 1000), (3, 1)], "id int, weight int")
    sharding.write_shards(heavy, str(tmp_path / "out"), "weight", ["id"], 4)
    assert {(r["id"], r["shard"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(1, 0), (2, 2), (3, 3)}


def near(a: str, b: str) -> bool:
    """Whether one edit turns a into b, by trying all of them."""
    letters = set(b)
    cuts = {a[:i] + a[i + 1 :] for i in range(len(a))}
    swaps = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    adds = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    return a != b and b in cuts | swaps | adds


@pytest.mark.parametrize("most", [3, 40, 2000])
def test_near_words_equal_brute_force(spark, most, tmp_path):
    draw = random.Random(most)
    words = {"".join(draw.choice("aebzéÿ×") for _ in range(draw.randint(1, 5))) for _ in range(300)}
    words |= {"e" * 100, "e" * 101, "e" * 102, "listen", "silent", "tinsel", "enlist"}
    counts = {w: draw.randint(1, 9) for w in words}
    spark.createDataFrame(list(counts.items()), "word string, n long").write.parquet(str(tmp_path / "words"))
    got = {r["word"]: tuple(r)[1:] for r in spelling.near_words(spark.read.parquet(str(tmp_path / "words")), most).collect()}
    expect = {}
    for a in words:
        found = [(-counts[b], b) for b in words if abs(len(a) - len(b)) < 2 and near(a, b)]
        if found:
            expect[a] = (len(found), min(found)[1], -min(found)[0])
    assert got == expect


def test_variants_follow_their_forms(spark, odd_documents, no_documents):
    # Misspellings made up for the test.
    texts = ["kitchen " * 130 + "Kitchn-KITCHN kitchn", "kitchn " * 22 + "kitcn " * 5, None, "", "menus " * 50, "été_recipe recipé recipe " * 5]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "doc_id int, text string"), least_length=5).collect()}
    assert got["kitcn"] == ("kitchn", "kitchen", 5, 1, 25)
    assert got["kitchn"] == ("kitchen", "kitchen", 25, 2, 130)
    assert got["kitchen"] == (None, "kitchen", 130, 1, None) and got["menus"] == (None, "menus", 50, 0, None)
    assert got["recipe"] == (None, "recipe", 10, 1, None) and got["recipé"] == (None, "recipé", 5, 1, None)
    assert spelling.spelling_variants(no_documents).count() == 0
    assert spelling.spelling_variants(odd_documents, least_length=3, least_count=1).count() > 12


def cheapest(codes: bytes) -> tuple[int, str]:
    """The least (cost, audit), by search over all edits in order of cost and letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, kept = heapq.heappop(queue)
        if at == len(codes) and (not kept or kept[-1] == "a"):
            return cost, audit
        if (at, kept[-1:]) in seen:
            continue
        seen.add((at, kept[-1:]))
        role = "a" if kept[-1:] == "u" else "u"
        steps = [("I", 3, at, role)]
        if at < len(codes):
            code = codes[at]
            steps.append(("D", 4, at + 1, ""))
            if not code & (dialogues.BLANK | dialogues.DUPLICATE):
                extra, own = 3 * bool(code & dialogues.CUT_OFF), "sua?"[code & 3]
                steps.append(("R", 3 + extra, at + 1, role))
                if own == role or (own == "s" and not kept):
                    steps.append(("K", extra, at + 1, own))
        for letter, price, then, new in steps:
            heapq.heappush(queue, (cost + price, audit + letter, then, kept + new))


def test_cheapest_audits_equal_a_search():
    draw = random.Random(5)
    for size in [0, 1, 2, 3] * 60 + list(range(4, 14)) * 25:
        codes = bytes(draw.randrange(4) + draw.choice([0, 0, 0, 4, 8, 16]) for _ in range(size))
        expect = cheapest(codes)
        for segment in (1, 3, dialogues.SEGMENT):
            assert dialogues.cheapest_audit(codes, segment) == expect


def test_dialogues_are_repaired(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi?", 1), (1, 3, "assistant", "Hello", 1), (1, 3, "assistant", "Hello", 1),
        (2, None, None, None, 1), (2, None, "user", " \n", 1), (3, 5, "user", "Who? ", 1), (None, 1, "user", "lost", 1),
    ]
    report, repaired = dialogues.repair_dialogues(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place int"))
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got[1] == (1, 0, 1, 1, 1, 7, "KKKD")
    assert got[2] == (0, 2, 0, 0, 1, 8, "DD")
    assert got[3] == (0, 0, 0, 0, 0, 3, "KI")
    turns = sorted(tuple(r) for r in repaired.collect())
    assert turns == [
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi?", "K"), (1, 2, "assistant", "Hello", "K"),
        (3, 0, "user", "Who? ", "K"), (3, 1, "assistant", "", "I"),
    ]
    digests = {r["conv_id"]: r["sha256"] for r in dialogues.dialogue_digests(repaired).collect()}
    lines = spark.range(1).select(F.sha2(F.lit("user:Who? \nassistant:").cast("binary"), 256)).head()[0]
    assert digests[3] == lines and set(digests) == {1, 3}
    assert dialogues.repair_dialogues(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))[0].count() == 0
