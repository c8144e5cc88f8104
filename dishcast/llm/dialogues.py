"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound dialogue is empty, or an optional system turn followed by pairs of a user
and an assistant turn. The cheapest edits that make one sound are found by
dynamic programming over (turn, last kept role). Where several sets of edits cost
the same, the one whose audit, a letter for each edit, comes first in ASCII order
is taken. For that, the arcs on cheapest paths are ranked by the audits that
follow them: by one letter at first, then by twice as many in each pass, since
the rank of a longer audit is the pair of ranks of its halves. The best path is
read off along pointers that are doubled in the same way.

A long conversation is worked through in segments, of which only the costs at
their borders are kept. Texts stay in Spark and are joined to the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishcast.tables import fresh_dir

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that are ranked at a time.
SEGMENT = 4096

# A turn's code: its role, and flags for its first fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
BLANK, DUPLICATE, CUT_OFF = 4, 8, 16

# What has been kept so far: nothing, the system turn, or up to a user's or an assistant's turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The next role after each, and what has been kept then.
_NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Where keeping a turn leads from each state, by role; None where the role is out of turn.
_KEEP = {
    SYSTEM: (AFTER_SYSTEM, None, None, None),
    USER: (AFTER_USER, AFTER_USER, None, AFTER_USER),
    ASSISTANT: (None, None, AFTER_ASSISTANT, None),
    OTHER: (None, None, None, None),
}
#: Least cost of completing a dialogue when no turn is left.
_END = [0, 2 * INSERT, INSERT, 0]


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, state after it) of every edit that uses up a turn."""
    yield "D", DELETE, state
    if not code & (BLANK | DUPLICATE):
        extra = TRUNCATED if code & CUT_OFF else 0
        kept = _KEEP[code & 3][state]
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _NEXT[state]


def costs_to_go(codes: bytes, end: list[int]) -> list[list[int]]:
    """The least cost from each turn and state on, given those after the last turn."""
    table = [end]
    for code in reversed(codes):
        after = table[-1]
        own = [min(cost + after[then] for _, cost, then in _edits(code, state)) for state in range(4)]
        for state in (AFTER_USER, AFTER_ASSISTANT, NOTHING, AFTER_SYSTEM):
            own[state] = min(own[state], INSERT + own[_NEXT[state]])
        table.append(own)
    return table[::-1]


def least_path(codes: bytes, costs: list[list[int]], start: int, last: bool) -> tuple[str, int]:
    """The cheapest edits from state ``start`` that come first in ASCII order, and the state after them.

    Edits of one turn and state have different letters, so a run of letters
    leads to one place only.
    """
    arcs: list[tuple[int, str, int]] = []  # place, letter, next place; a place is 4 * turn + state
    for turn, own in enumerate(costs):
        for state in range(4):
            if turn < len(codes):
                for letter, cost, then in _edits(codes[turn], state):
                    if cost + costs[turn + 1][then] == own[state]:
                        arcs.append((4 * turn + state, letter, 4 * turn + 4 + then))
            elif not last:
                continue  # turns inserted here belong to the next segment
            if INSERT + own[_NEXT[state]] == own[state]:
                arcs.append((4 * turn + state, "I", 4 * turn + _NEXT[state]))
    end = len(arcs)  # one more arc, which leads to itself and ranks before every letter
    place, letter, after = (np.array(column) for column in zip(*arcs, (-1, "", -1)))
    rank = np.array([ord(x) if x else 0 for x in letter.tolist()])

    def first_arcs() -> np.ndarray:
        """The arc of the least rank at every place, or the end."""
        best = np.full(4 * len(costs) + 1, end)
        order = np.lexsort((-rank, place))[1:]
        best[place[order]] = order  # of arcs at one place, the least comes last
        return best

    pointers = [first_arcs()[after]]
    while 1 << len(pointers) < len(costs) * 4:
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    path = first_arcs()[[start]]
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]])
    path = path[path != end]
    return "".join(letter[path]), int(after[path[-1]]) % 4 if len(path) else start


def cheapest_audit(codes: bytes, segment: int = SEGMENT) -> tuple[int, str]:
    """The cost of the cheapest edits that make a dialogue sound, and their letters in order."""
    starts = range(0, max(len(codes), 1), segment)
    ends = [_END]
    for start in reversed(starts):
        ends.append(costs_to_go(codes[start : start + segment], ends[-1])[0])
    cost, state, audit = ends.pop()[NOTHING], NOTHING, []
    for start in starts:
        part = codes[start : start + segment]
        letters, state = least_path(part, costs_to_go(part, ends.pop()), state, not ends)
        audit.append(letters)
    return cost, "".join(audit)


class _Dialogue:
    """What is gathered of one conversation while its turns stream past."""

    def __init__(self) -> None:
        self.codes, self.turns, self.first, self.last = bytearray(), 0, None, None

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def report(self) -> tuple:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        pairs = 4 * (codes[:-1] & 3) + (codes[1:] & 3)
        sound = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        faults = [int(((codes & flag) > 0).sum()) for flag in (BLANK, DUPLICATE, CUT_OFF)]
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *faults, int((~sound).sum()), *cheapest_audit(bytes(self.codes)))


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose turns come one after another."""
    key, dialogue, kind = None, None, None

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        names = ["conv_id", *(field.split()[0] for field in _REPORT.split(", "))]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for own, turn, code in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "code"))):
            if own != key:
                if dialogue:
                    done.append((key, *dialogue.report()))
                key, dialogue = own, _Dialogue()
            dialogue.add(turn, code)
        if done:
            yield packed(done)
    if dialogue:
        yield packed([(key, *dialogue.report())])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, at, place, edit, role) of every edit that leaves a turn; kept turns keep their role."""
    for batch in batches:
        for row, audit in enumerate(batch["audit"].to_pylist()):
            edits = np.frombuffer(audit.encode(), np.uint8)
            place = np.cumsum(edits != ord("I")) - 1
            left = np.flatnonzero(edits != ord("D"))
            for start in range(0, len(left), 1 << 16):
                at = np.arange(start, min(start + (1 << 16), len(left)))
                edit = edits[left[at]]
                role = np.where((at + len(left)) % 2 == 0, "user", "assistant")  # an odd number begins with the system
                yield pa.record_batch(
                    [
                        batch["conv_id"].take(pa.array(np.full(len(at), row))),
                        pa.array(at),
                        pa.array(place[left[at]], mask=edit == ord("I")),
                        pa.array([chr(e) for e in edit]),
                        pa.array(role, pa.string(), mask=edit == ord("K")),
                    ],
                    ["conv_id", "at", "place", "edit", "role"],
                )


def _streamed(rows: DataFrame, order: str) -> DataFrame:
    """Rows with each conversation's together, in order; none is held as a whole."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", order)


def repair_dialogues(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations (conv_id, turn, role, text) and repair them at the least cost.

    Turns are taken by ``turn``, nulls first, then by role and text. A turn's
    first fault counts: it is blank, or repeats role and text of an earlier one
    (both must be deleted), or is cut off, which is to say that it does not end
    with ``.``, ``!`` or ``?``. Keeping a turn is free, giving it to the user or
    the assistant costs 3, deleting it 4, inserting an empty one 3, and each
    cut-off turn that stays 3 more.

    Returns two tables. The report has a row for each conversation: conv_id;
    ``gaps``, the numbers missing between its turns; how many turns are
    ``blank``, ``duplicate`` and ``truncated``; how many neighbours are
    ``illegal`` by their roles' initials; ``cost``; and ``audit``, a letter for
    each edit: Keep, Rerole, Delete or Insert. The repaired turns are (conv_id,
    at, role, text, edit), numbered from 0. A null text is blank, a null role
    is nobody's, rows without conv_id are left out, and other columns are ignored.
    """
    spark = turns.sparkSession
    path = fresh_dir(spark, "dialogues")
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    own = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    own.withColumn("place", F.row_number().over(order).cast("long") - 1).write.parquet(f"{path}/turns")
    stored = spark.read.parquet(f"{path}/turns")

    fresh = stored.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).agg(F.min("place").alias("place"))
    bare = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    initial = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    fault = (
        F.when(bare == "", BLANK)
        .when(F.col("fresh").isNull(), DUPLICATE)
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT_OFF)
        .otherwise(0)
    )
    # An empty role has no initial, though instr finds it at the first letter.
    number = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(OTHER)
    codes = stored.join(fresh.select("conv_id", "place", F.lit(True).alias("fresh")), ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", (number + fault).cast("int").alias("code")
    )
    kind = stored.schema["conv_id"].dataType.simpleString()
    _streamed(codes, "place").mapInArrow(_reports, f"conv_id {kind}, {_REPORT}").write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")

    steps = report.select("conv_id", "audit").mapInArrow(_steps, f"conv_id {kind}, at long, place long, edit string, role string")
    texts = stored.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    repaired = steps.join(texts, ["conv_id", "place"], "left").select(
        "conv_id", "at", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
    return report, repaired


def dialogue_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the ``role:text`` lines of (conv_id, at, role, text), in order."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, kind = None, None, None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            keys, values = zip(*rows)
            return pa.record_batch([pa.array(keys, kind), pa.array(values)], ["conv_id", "sha256"])

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for own, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if own != key:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield packed(done)
        if digest:
            yield packed([(key, digest.hexdigest())])

    rows = _streamed(turns.select("conv_id", "at", "role", "text"), "at")
    return rows.mapInArrow(run, f"conv_id {kind}, sha256 string")
