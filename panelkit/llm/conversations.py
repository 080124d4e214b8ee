"""Repair of the order of roles in conversations by the cheapest edits.

A conversation should be an optional system turn and then pairs of a user and an assistant
turn. An LR parser for that grammar follows all edits at once: every stack it can be in
after a turn is kept, stacks with equal tops merge into the cheaper one, and the links
back from the cheapest accepting stack spell the edits out.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the parser shifts, by state and role initial. Reading stands in state 4 after whole pairs.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (5, "a"): 6}
#: States that complete "user assistant" or "pairs user assistant", with the number of symbols they replace.
REDUCE = {3: 2, 6: 3}
PAIRS = 4
ACCEPTS = (0, PAIRS)
#: Costs of the edits; a truncated turn that stays costs as much as an insertion.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
NAMES = {"u": "user", "a": "assistant"}

_BLANKS = " \t\n\x0b\f\r"
_EDITS = "DKR"
_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
Stack = tuple[int, ...]


def _push(stack: Stack, role: str) -> Stack | None:
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    return (*stack[:-REDUCE[state]], PAIRS) if state in REDUCE else stack


def _inserted(stack: Stack) -> Iterator[Stack]:
    """The stack itself and with one to three turns inserted: more lead nowhere new."""
    for _ in range(4):
        yield stack
        stack = _push(stack, "u") or _push(stack, "a")


@lru_cache(maxsize=10_000)
def _moves(stack: Stack, role: str, dropped: bool, truncated: bool) -> list[tuple[int, str, Stack]]:
    """Cost, edits and new stack of each way to read a turn."""
    found = []
    for n, ready in enumerate(_inserted(stack)):
        extra = TRUNCATED if truncated else 0
        ways = [(DELETE, "D", ready)]
        if not dropped:
            ways.append((KEEP + extra, "K", _push(ready, role)))
            ways += [(REROLE + extra, "R", _push(ready, other)) for other in NAMES]
        found += [(n * INSERT + cost, "I" * n + edit, after) for cost, edit, after in ways if after]
    return found


class Repair:
    """Reads one conversation's turns in order and finds its cheapest edits.

    Of equal costs the edits that come first in ASCII order win. Two stacks' edits so far differ
    before their last turn or are ordered by how they read it, so a place among the live stacks is
    all that comparing needs. A turn leaves two bytes for each possible stack top.
    """

    def __init__(self):
        self.tops: list[tuple[int, Stack]] = [(0, (0,))]  # in the order of their edits
        self.links = array("H")

    def read(self, role: str, dropped: bool, truncated: bool) -> None:
        best: dict[int, tuple[int, int, str, Stack]] = {}
        for place, (cost, stack) in enumerate(self.tops):
            for more, edits, after in _moves(stack, role, dropped, truncated):
                way = (cost + more, place, edits, after)
                if after[-1] not in best or way < best[after[-1]]:
                    best[after[-1]] = way
        ordered = sorted(best.values(), key=lambda way: way[1:3])
        self.tops = [(way[0], way[3]) for way in ordered]
        packed = [place << 4 | (len(edits) - 1) << 2 | _EDITS.index(edits[-1]) for _, place, edits, _ in ordered]
        self.links.extend(packed + [0] * (len(ACCEPTS) + 3 - len(packed)))

    def finish(self) -> tuple[int, str]:
        """The least cost and its edits."""
        cost, place, tail = min((cost + n * INSERT, place, "I" * n) for place, (cost, stack) in enumerate(self.tops)
                                for n, after in enumerate(_inserted(stack)) if after[-1] in ACCEPTS)
        audit, width = [tail], len(ACCEPTS) + 3
        for at in range(len(self.links) - width, -1, -width):
            link = self.links[at + place]
            audit.append("I" * (link >> 2 & 3) + _EDITS[link & 3])
            place = link >> 4
        return cost, "".join(reversed(audit))


class _Faults:
    """Counts of a conversation's faults while its turns pass by."""

    def __init__(self):
        self.repair, self.last, self.initial = Repair(), None, None
        self.low = self.high = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, initial: str, said: int, earlier: bool, blank: bool, open_end: bool) -> None:
        duplicate = not blank and (earlier or self.last == (turn, said))
        truncated = open_end and not blank and not duplicate
        if turn is not None and (self.high is None or turn > self.high):
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.blank, self.duplicate, self.truncated = (
            self.blank + blank, self.duplicate + duplicate, self.truncated + truncated)
        self.last, self.initial = (turn, said), initial
        self.repair.read(initial, blank or duplicate, truncated)

    def row(self) -> tuple:
        gaps = 0 if self.high is None else self.high - self.low + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish())


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, faults, done = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if faults is None or conv_id != current:
                if faults:
                    done.append((current, *faults.row()))
                current, faults = conv_id, _Faults()
            if turn[2] is not None:
                faults.read(*turn)
        if done:
            yield _batch(done, batch.schema.field(0).type)
            done = []
    if faults:
        yield _batch([(current, *faults.row())], batch.schema.field(0).type)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [kind, *[pa.int64()] * 6, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


class _Repaired:
    """The checksum of a conversation's repaired turns while they pass by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.stack, self.hash, self.gap = audit, 0, (0,), hashlib.sha256(), b""

    def _add(self, role: str, text: str) -> None:
        self.hash.update(self.gap + f"{role}:{text}".encode())
        self.stack, self.gap = _push(self.stack, role[0]), b"\n"

    def _next_role(self) -> str:
        return NAMES["u" if _push(self.stack, "u") else "a"]

    def fill(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._add(self._next_role(), "")
            self.at += 1

    def read(self, role: str, text: str) -> None:
        self.fill()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._add(role if edit == "K" else self._next_role(), text)

    def digest(self) -> str:
        self.fill()
        return self.hash.hexdigest()


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit comes first, then its turns."""
    head, repaired = None, None
    for batch in batches:
        heads, sums = [], []
        for n, (audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if audit is None:
                repaired.read(role, text)
                continue
            if repaired:
                heads.append(head)
                sums.append(repaired.digest())
            head, repaired = batch.slice(n, 1).select(range(8)), _Repaired(audit)
        if heads:
            yield _with_sums(heads, sums)
    if repaired:
        yield _with_sums([head], [repaired.digest()])


def _with_sums(heads: list[pa.RecordBatch], sums: list[str]) -> pa.RecordBatch:
    return pa.concat_batches(heads).append_column("repaired_sha256", pa.array(sums, pa.string()))


def _content(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "role", "text")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that put its roles in order.

    Reads ``conv_id, turn, role, text``. Turns follow each other by ``turn``, those without one first;
    within one ``turn`` by role and text. A null role or text counts as empty. A turn is blank,
    or a duplicate of an earlier one, or truncated if it does not end in ``.``, ``!`` or ``?``; the first
    of these counts. Blank and duplicate turns are deleted. Returns ``conv_id``, the missing numbers ``gaps``,
    the counts ``blank, duplicate, truncated`` and ``illegal`` (role changes that the grammar does not know),
    the ``cost``, the ``audit`` (K keep, R give another role, D delete, I insert an empty turn) and the
    SHA-256 of the repaired ``role:text`` lines. ``conversations`` may name more ``conv_id`` that have no turns left.

    A conversation of any length passes through its task turn by turn, first to find its edits and
    then to apply them; only its audit and ten bytes a turn are held.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         text.alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    keyed = turns.withColumn("said", _content(1))
    # An order for turns without a number before all others.
    when = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = (keyed.groupBy("conv_id", "said", _content(2).alias("check"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(when).alias("first")).where("n > 1").select("conv_id", "said", "first"))
    shown = F.rtrim("text", F.lit(_BLANKS))
    flags = (keyed.withColumn("shown", F.substring(shown, -1, 1)).join(first, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), "said",
        F.coalesce(when > F.col("first"), F.lit(False)).alias("earlier"), (F.col("shown") == "").alias("blank"),
        (~F.col("shown").isin(".", "!", "?")).alias("open_end")))
    if conversations is not None:
        flags = flags.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    audits = (flags.repartition("conv_id").sortWithinPartitions(*order)
              .select("conv_id", "turn", "initial", "said", "earlier", "blank", "open_end")
              .mapInArrow(_audits, f"conv_id {kind}, {_COLUMNS}"))
    both = audits.unionByName(keyed, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *order[1:])
            .select(*audits.columns, "role", "text")
            .mapInArrow(_checksums, f"conv_id {kind}, {_COLUMNS}, repaired_sha256 string"))
