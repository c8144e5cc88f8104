"""Encoding, counting, scanning and labelling of whole texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from dishcast.llm import languages, licenses, piece_encoding, token_counts, toxicity
from dishcast.llm.license_rules import BASE_PHRASES, license_rules, spellings
from dishcast.llm.words import ALNUM, NOT_SPACE, find_words, shingles, slices

PIECES = ["a", "e", "the", "ing", " ", "  ", "\n", "_", ".", ",", "é", "中", "▁", "😀", "<0x0A>", "</s>", "12", "http://", "(", "tion", "\t", "²", "--"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_words_and_hashes_do_not_depend_on_neighbouring_texts():
    texts = ["One two", None, "", "two", "one", "x" * 2000 + " é", "x" * 2000]
    got = []
    for most in (1, 1 << 20):
        hashes = []
        for row, end, data, offsets in slices(pa.array(texts), most):
            words = find_words(data, offsets, NOT_SPACE)
            own = words.hashes()
            hashes += [own[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        got.append(hashes)
    assert got[0] == got[1]
    assert [len(h) for h in got[0]] == [2, 0, 0, 1, 1, 2, 1]
    assert got[0][0] == got[0][4] + got[0][3] and got[0][5][0] == got[0][6][0]


def test_short_texts_have_one_shingle():
    counts = [7, 0, 3, 5]
    first = np.cumsum([0, *counts])
    hashes, bounds = shingles(np.arange(15, dtype=np.uint64), first, 5)
    assert np.diff(bounds).tolist() == [3, 0, 1, 1] and len(set(hashes.tolist())) == 5


def test_pieces_equal_the_library(model):
    coder, library = piece_encoding.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 12)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        got = coder.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert coder.decode(got) == library.decode(ids)


def test_encoding_keeps_every_odd_row(model, odd_documents, no_documents):
    rows = piece_encoding.encode_and_decode(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert [r["n_tokens"] for r in rows if r["doc_id"] in (0, 1)] == [2, 2]
    assert piece_encoding.encode_and_decode(no_documents, model).count() == 0


def test_edited_counts_equal_counting_again(ranks, monkeypatch):
    counter = token_counts.TokenCounter(ranks)
    draw = random.Random(2)
    parts = ["a", "the ", " word", "\n", "  ", " ", "'s", "'", "12", "é", "!", "\t", "中", "'r"]
    for leaf in (2, 64):
        monkeypatch.setattr(token_counts, "LEAF_PRETOKENS", leaf)
        for _ in range(1500):
            text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 50)))
            tree = token_counts.CountTree.of(text, counter)
            for _ in range(3):
                start = draw.randint(0, len(text))
                edit = (start, draw.randint(start, len(text)), "".join(draw.choice(parts) for _ in range(draw.randint(0, 3))))
                text, _ = tree.edit(text, edit, counter)
                assert tree.tokens == len(counter.encoding.encode_ordinary(text))


def test_an_edit_of_a_long_text_encodes_little(ranks):
    counter = token_counts.TokenCounter(ranks)
    text = "some words here. " * 5000
    _, encoded = token_counts.CountTree.of(text, counter).edit(text, (40_000, 40_005, "other"), counter)
    assert encoded < 2000


def test_stored_trees_follow_several_rounds_of_edits(spark, ranks, tmp_path):
    texts = ["some words here. " * 300, "it's 12 o'clock", "", None, "left as it is"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rounds = [  # the last edit reaches behind the end of its text
        [(0, [(5, 10, "things"), (3000, 3000, "\n\n new")]), (1, [(2, 4, "")]), (2, [(0, 0, "first words")]), (4, [])],
        [(0, [(0, 4, "")]), (2, [(5, 99, "!")])],
    ]
    token_counts.count_trees(documents, ranks).write.parquet(str(tmp_path / "0"))
    counter, expected = token_counts.TokenCounter(ranks), [text or "" for text in texts]
    for number, edits in enumerate(rounds):
        counted = spark.read.parquet(str(tmp_path / str(number)))
        table = spark.createDataFrame(edits, f"doc_id int, edits {token_counts.EDITS}")
        edited = token_counts.apply_edits(counted.join(table, "doc_id", "left"), ranks)
        edited.write.parquet(str(tmp_path / str(number + 1)))
        for key, own in edits:
            for start, stop, new in reversed(own):
                expected[key] = expected[key][:start] + new + expected[key][stop:]
        rows = sorted(spark.read.parquet(str(tmp_path / str(number + 1))).collect())
        assert [(r["text"], r["n_tokens"]) for r in rows] == [(t, len(counter.encoding.encode_ordinary(t))) for t in expected]
        assert rows[0]["n_encoded_again"] < 3000 and rows[3]["n_encoded_again"] == rows[4]["n_encoded_again"] == 0


def test_counts_keep_every_odd_row(ranks, odd_documents, no_documents):
    patterns = {"two": "2"}
    rows = token_counts.count_with_edits(odd_documents, ranks, patterns).collect()
    assert len(rows) == odd_documents.count() and {r["n_edits"] for r in rows} == {0, 1}
    assert token_counts.count_with_edits(no_documents, ranks, patterns).count() == 0


def test_base_phrases_equal_brute_force():
    scanner, draw = licenses.LicenseScanner(license_rules()), random.Random(3)
    words = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "nc", "4", "é", "licensed", "under"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", ", ", ""]) for _ in range(40)) for _ in range(400)]
    texts += ["", "CC BY", "Released under the MIT License."]
    for _, _, data, offsets in slices(pa.array(texts)):
        counts, found = scanner.scan(data, offsets)
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        expected = [
            (k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()
        ]
        assert counts[i] == len(own)
        assert sorted((hit[1], hit[0]) for hit in found.get(i, ([], []))[0]) == sorted(expected)


def test_longer_and_higher_signatures_win():
    scanner = licenses.LicenseScanner(license_rules())
    (_, _, data, offsets), = slices(pa.array(["Licensed under the GNU General Public License, version 3. Also CC BY-NC 4.0"]))
    base, kept = scanner.scan(data, offsets)[1][0]
    assert [hit[0] for hit in base] == ["gpl", "cc-by"]
    assert [hit[0] for hit in kept] == ["gpl-3.0", "cc-by-nc-4.0"]


def test_gates_let_every_match_through():
    for rule in license_rules():
        texts = spellings(rule.pattern.pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])"))
        assert rule.keywords and all(rule.pattern.fullmatch(text) and rule.keywords <= set(text.split()) for text in texts)


def test_common_forms_of_licenses():
    forms = {
        "released under CC0": "cc0-1.0",
        "modified BSD licence": "bsd-3-clause",
        "FreeBSD license": "bsd-2-clause",
        "under the BSD license": "bsd",
        "GNU GPL": "gpl",
        "the GNU GPL v2": "gpl-2.0",
        "LGPL": "lgpl",
        "Mozilla Public License": "mpl",
        "Mozilla Public License, v. 2.0": "mpl-2.0",
        "Eclipse Public License": "epl",
        "under the Artistic License": "artistic",
        "EUPL": "eupl",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "https://opensource.org/licenses/MIT": "mit",
        "released under MIT": "mit",
        "GPLv3": "gpl-3.0",
        "GPL v3": "gpl-3.0",
        "GPLv2": "gpl-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    }
    (_, _, data, offsets), = slices(pa.array(list(forms)))
    _, found = licenses.LicenseScanner(license_rules()).scan(data, offsets)
    assert [{hit[0] for hit in found.get(i, ([], []))[1]} for i in range(len(forms))] == [{label} for label in forms.values()]


def test_license_scan_keeps_every_odd_row(odd_documents, no_documents):
    rows = licenses.scan_licenses(odd_documents).collect()
    assert len(rows) == odd_documents.count() and min(r["n_words"] for r in rows) == 0
    assert licenses.scan_licenses(no_documents).count() == 0


def test_held_out_toxicity(spark, data_root, odd_documents, no_documents):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in scored)
    blank = toxicity.ConvolutionalClassifier.untrained()
    assert toxicity.score_toxicity(odd_documents, blank).count() == odd_documents.count()
    assert toxicity.without_toxic(odd_documents, blank).columns == odd_documents.columns
    assert toxicity.score_toxicity(no_documents, blank).count() == 0


def test_toxicity_learns_from_every_label(spark, monkeypatch):
    """A word counts though only the last 300 of 3,300 toxic texts have it. Texts made up for the test."""
    monkeypatch.setattr(toxicity, "SHARE_ROWS", 1500)
    ids = [r["id"] for r in spark.range(3300).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(k, "you vile fool" if at < 3000 else "what grotty muck", 1) for at, k in enumerate(ids)]
    rows += [(k, "a fine day" if k % 2 else "what lovely weather", 0) for k in range(4000, 4600)]
    table = spark.createDataFrame([(k, text, "en", toxic) for k, text, toxic in rows], "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    kept = toxicity.without_toxic(table.drop("toxic"), model).select("text").distinct().collect()
    assert {r["text"] for r in kept} == {"a fine day", "what lovely weather"}


def test_toxicity_training_keeps_one_copy_of_its_texts(spark):
    share = pa.record_batch([pa.array([[b"abcdef", b""]]), pa.array([[1, 0]], pa.list_(pa.int32())), pa.array([["en", None]])], ["words", "toxic", "lang"])
    (texts, labels, lang), = toxicity._shares([share])
    assert [t.shape for t in texts] == [(1, 3), (0, 3)] and not texts[0].flags.owndata and texts[0].itemsize == 2
    assert labels.tolist() == [1, 0] and lang == ["en", None]
    arrays = spark.createDataFrame([(np.array([k, 1.0]).tobytes(),) for k in range(20)], "sums binary")
    assert toxicity._sum_of_arrays(arrays, 20).tolist() == [190, 20]


def test_toxicity_learns_from_tables_with_clashing_columns(spark, no_documents):
    # Texts made up for the test.
    rows = [(i, "you vile fool" if i % 2 else "a fine day", None, 0.5) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic double")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.fit_toxicity(documents, labels.unionByName(spark.createDataFrame([(1, None), (None, 1), (99, 1)], labels.schema)))
    kept = toxicity.without_toxic(documents, model)
    assert kept.columns == documents.columns and {r["text"] for r in kept.collect()} == {"a fine day"}
    untaught = toxicity.fit_toxicity(no_documents, labels)
    assert toxicity.without_toxic(documents, untaught).count() == 60


def fast_and_plain_scores(model, rows):
    """The score of one text by the table of responses, and by a plain convolution."""
    fast = model.score(model.responses(), rows, np.array([0, len(rows)]))[0]
    vectors = np.concatenate([model.embeddings[rows].sum(axis=1), np.zeros((2, toxicity.DIMENSIONS))])
    top = [max(0, *(sum(vectors[i + k] @ f[k][:, c] for k in range(w)) for i in range(len(rows)))) for w, f in model.filters.items() for c in range(toxicity.FILTERS)]
    return fast, 1 / (1 + np.exp(-(np.array(top) @ model.weights + model.bias)))


def test_scores_equal_a_plain_convolution():
    draw, model = np.random.default_rng(2), toxicity.ConvolutionalClassifier.untrained()
    model.embeddings *= 100
    for size in (1, 2, 3, 50):
        fast, plain = fast_and_plain_scores(model, draw.integers(0, toxicity.BUCKETS, (size, 3)))
        assert fast == pytest.approx(plain, abs=1e-5)


def test_held_out_languages(spark, mid_dir, odd_documents, no_documents):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = languages.document_languages(spark, mid_dir).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert np.mean([r["lang"] == r["lang_pred"] for r in found.collect()]) > 0.97

    model = languages.fit_languages(documents.limit(50))
    odd = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(odd_documents, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] != "und"
    assert languages.fit_languages(no_documents).languages == []


def test_a_mixture_gets_both_languages(spark):
    draw = random.Random(5)
    make = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, make("abcde") if i % 2 else make("vwxyz"), "low" if i % 2 else "high") for i in range(40)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    (_, _, data, offsets), = slices(pa.array([make("abcde") + " " + make("vwxyz"), make("vwxyz")]))
    shares, _ = model.infer(data, offsets)
    assert (shares[0] > 0.4).all() and shares[1].tolist() == [1.0, 0.0]


def test_signs_are_no_letters(spark):
    rows = [(0, "a plain text", "en"), (1, "ein Satz", "de")]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = ["€ 100", "— 5 —", "…", "🙂", "中文", "é", "— a"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in languages.identify_languages(table, model).collect()}
    assert [found[i]["lang_pred"] == "und" for i in range(7)] == [True] * 4 + [False] * 3
    assert all(found[i]["score"] == 0 and not found[i]["languages"] for i in range(4))


def test_a_mixture_of_five_languages_gets_all(spark):
    draw = random.Random(7)
    make = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(160))
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    rows = [(i, make(alphabets[i % 6]), alphabets[i % 6]) for i in range(60)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    (_, _, data, offsets), = slices(pa.array([" ".join(map(make, alphabets[:5])), make("uvwx")]))
    shares, _ = model.infer(data, offsets)
    assert (shares > 0).sum(axis=1).tolist() == [5, 1] and (shares[0, :5] > 0.15).all()
