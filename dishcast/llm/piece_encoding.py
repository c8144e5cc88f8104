"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merge-type encoding repeatedly joins the best-scored neighbours. Its result is
the only split of a text into vocabulary pieces in which every two neighbours
would also stay apart when merged alone. So the encoder takes the longest
piece at each position (all matches come from one Aho-Corasick pass), checks
it against the piece before by re-merging the two, takes the next shorter
piece where that fails, and steps back where none is left, with a bitfield of
positions known to lead nowhere.

No piece spans certain character pairs (a letter and a following space, any
line break, a letter and a following full stop), so texts are cut there and
each part is encoded once and remembered in a bounded table.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Encoded text parts that one Python worker remembers, in two generations of this size.
REMEMBERED = 100_000
#: Neighbour checks that one Python worker remembers.
REMEMBERED_PAIRS = 400_000
#: Rows that one output batch holds at most.
BATCH_ROWS = 512
_STOPS = ".,;:!?"
NEVER = float("-inf")


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file, read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a BPE model with byte fallback.

    The model must keep white space as it is and put a space before the text,
    as models with identity normalisation do.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        own = [i for i in range(size) if i not in special and not library.is_byte(i)]
        self.pieces, self.lengths = pieces, [len(p) for p in pieces]
        ids = {pieces[i]: i for i in own}
        self.scores = {pieces[i]: library.get_score(i) for i in own}
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.texts = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.matcher = ahocorasick.Automaton()
        self.shorter = [-1] * size  # the longest piece that a piece begins with
        for piece, i in ids.items():
            self.matcher.add_word(piece, i)
            self.shorter[i] = next((ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in ids), -1)
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.parts = _Remembered(self._encode_part)
        # Cutting before a full stop and the like is safe after every character that no piece joins to it.
        joined = {p[i - 1] for p in ids for i in range(1, len(p)) if p[i] in _STOPS}
        joined -= {SPACE, *_STOPS}
        self.unsafe = re.compile("[" + re.escape("".join(sorted(joined))) + "]") if joined else None
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces that span words or lines")
        self.fine = re.compile(
            rf"\n|{SPACE}*[^{SPACE}\n{_STOPS}]+|{SPACE}*[{_STOPS}]+[^{SPACE}\n{_STOPS}]*|{SPACE}+"
        ).findall
        self.coarse = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost first, until no two make a piece."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' text alone gives the two pieces again (``left`` may be -1: none)."""
        key = left * len(self.pieces) + right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            pair = [self.pieces[i] for i in (left, right) if i >= 0]
            known = self.pairs[key] = self.merge("".join(pair)) == pair
        return known

    def split(self, text: str) -> list[int]:
        """The piece ids of a text part; a character outside the vocabulary gives -1 and stands alone."""
        n, known, shorter, lengths = len(text), self.pairs, self.shorter, self.lengths
        longest = [-1] * n
        for end, piece in self.matcher.iter(text):
            longest[end + 1 - lengths[piece]] = piece  # longer matches come later
        dead = bytearray(n + 1)
        taken: list[int] = []
        at, before, piece, size = 0, -1, longest[0], len(self.pieces)
        while at < n:
            if longest[at] < 0:
                if not dead[at + 1]:
                    taken.append(-1)
                    at, before = at + 1, -1
                    piece = longest[at] if at < n else -1
                    continue
                piece = -1
            while piece >= 0:
                if not dead[at + lengths[piece]]:
                    fits = known.get(before * size + piece)
                    if fits or fits is None and self.stay_apart(before, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                taken.append(piece)
                at, before = at + lengths[piece], piece
                piece = longest[at] if at < n else -1
            else:
                dead[at] = 1
                piece = taken.pop()
                at -= lengths[piece] if piece >= 0 else 1
                before = taken[-1] if taken else -1
        return taken

    def _encode_part(self, text: str) -> bytes:
        ids: list[int] = []
        at = 0
        for piece in self.split(text):
            if piece < 0:
                ids += [self.bytes[b] for b in text[at].encode()]
                at += 1
            else:
                ids.append(piece)
                at += self.lengths[piece]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end ids included, as little-endian 32-bit integers."""
        ends = np.array([self.begin, self.end], "<u4").tobytes()
        if not text:
            return ends
        text = SPACE + text.replace(" ", SPACE)
        cut = self.coarse if self.unsafe and self.unsafe.search(text) else self.fine
        return b"".join([ends[:4], *map(self.parts.__getitem__, cut(text)), ends[4:]])

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin and end ids give nothing, bytes that are not UTF-8 give U+FFFD each."""
        data = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
        return text.removeprefix(" ")


class _Remembered(dict):
    """Results by argument; when full, only those used since the last time it was full stay."""

    def __init__(self, function):
        super().__init__()
        self.function, self.old = function, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.function(key)
        if len(key) > 64:  # long parts hardly ever come again
            return value
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


_coders: dict[bytes, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """One coder per Python worker, so what it remembers serves later tasks too."""
    if model not in _coders:
        _coders.clear()
        _coders[model] = PieceCoder(model)
    return _coders[model]


def encode_texts(documents: DataFrame, model: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: (id, ids), with ids as little-endian 32-bit integers in a binary.

    One row comes out for each row that goes in. Null texts count as empty and
    give the begin and end ids alone. Other columns are left out. A text that
    follows an equal one, as repeated documents do, is not encoded again.
    """
    rows = documents.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last, own = _coder(shared.value), None, b""
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part, ids = batch.slice(at, BATCH_ROWS), []
                for value in part["text"]:
                    text = value.as_py() or ""
                    if text != last:
                        last, own = text, coder.encode(text)
                    ids.append(own)
                yield pa.record_batch([part["key"], pa.array(ids, pa.binary())], ["key", "ids"])

    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", id_column)


def decode_ids(encoded: DataFrame, model: bytes, *, id_column: str = "doc_id") -> DataFrame:
    """Decode what ``encode_texts`` returns: (id, ids, decoded). Null ids decode to an empty text."""
    rows = encoded.select(F.col(id_column).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts = [coder.decode(ids.as_py() or b"") for ids in part["ids"]]
                yield pa.record_batch([part["key"], part["ids"], pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", id_column)


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(documents, model), model)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents`` with a public 32,000-piece BPE model."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), read_model(path))
