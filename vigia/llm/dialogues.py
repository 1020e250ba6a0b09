"""Repair of conversations whose turns are lost, empty, repeated or out of order.

A sound conversation is a system turn or none, then user and assistant in turn.
An LR parser reads the turns against that grammar and may delete a turn, change
its role or insert one, each at a cost. It follows all choices at once: the open
parses are stacks with common parts, and of those with equal tops only the one
with the least cost, then the least string of edits, goes on. So the work per
turn is constant, however many ways there are to repair a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.session import shared_dir

ROLES = {"u": "user", "a": "assistant"}
#: Initials of roles that may follow each other.
FOLLOWING = ("su", "ua", "au")

#: States of the parser: what it has read of `conversation: opening pairs | nothing`,
#: `opening: s | nothing`, `pairs: u a | pairs u a`.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
SHIFT = {(NOTHING, "s"): OPENED, (NOTHING, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
COMPLETE = (NOTHING, ANSWERED)

#: Turns after which edits that all open parses share are handed on.
SETTLE_TURNS = 4096


@dataclass(frozen=True)
class Costs:
    """Cost of each edit, and of a turn that stays although its text breaks off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit:
    """One edit and those before it; `depth` counts them."""

    __slots__ = ("before", "depth", "letter", "place", "role", "cost")

    def __init__(self, before: Edit | None, letter: str = "", place: int | None = None, role: str | None = None, cost: int = 0):
        self.before, self.letter, self.place, self.role, self.cost = before, letter, place, role, cost
        self.depth = before.depth + 1 if before else 0


@dataclass(slots=True)
class Parse:
    """An open parse. `stack` is (state, stack below it); `order` compares as
    the string of all its edits does to those of the other open parses."""

    stack: tuple
    cost: int
    order: str
    last: Edit

    def then(self, stack: tuple, letter: str, cost: int, place: int | None = None, role: str | None = None) -> Parse:
        return Parse(stack, self.cost + cost, self.order + letter, Edit(self.last, letter, place, role, cost))


def _shifted(stack: tuple, initial: str) -> tuple | None:
    """The stack after a turn with this initial, or None where the grammar has none."""
    state = SHIFT.get((stack[0], initial))
    if state != ANSWERED:
        return None if state is None else (state, stack)
    below = stack[1]  # a question and its answer become a pair, which joins the pairs before it
    return (ANSWERED, below[1] if below[0] == ANSWERED else below)


class Repair:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self, costs: Costs):
        self.costs, self.turns = costs, 0
        self._first = Edit(None)
        self._open = self._merged([Parse((NOTHING, None), 0, "", self._first)])

    def _merged(self, parses: list[Parse]) -> list[Parse]:
        """The best parse for each top of a stack, with inserted turns where they lead to others."""
        best: dict[int, Parse] = {}
        while parses:
            better = []
            for p in parses:
                known = best.get(p.stack[0])
                if known is None or (p.cost, p.order) < (known.cost, known.order):
                    best[p.stack[0]] = p
                    better.append(p)
            parses = [p.then(stack, "I", self.costs.insert, role=role) for p in better for initial, role in ROLES.items()
                      if (stack := _shifted(p.stack, initial))]
        # What can follow an opening can also follow a pair, at most but for one turn. So an opening that costs more is given up.
        most = best[ANSWERED].cost + self.costs.delete
        ranked = sorted((p for p in best.values() if p.stack[0] in (ASKED, ANSWERED) or p.cost <= most), key=lambda p: p.order)
        # Strings that differ need one letter to compare, whatever follows; one that continues another keeps its end.
        before, order = None, ""
        for rank, p in enumerate(ranked):
            whole = p.order
            order = order + whole[len(before):] if before is not None and whole.startswith(before) else chr(ord("A") + rank)
            p.order, before = order, whole
        return ranked

    def read(self, place: int, initial: str, fault: str | None) -> Iterator[Edit]:
        """Take the next turn; returns the edits that are settled by now."""
        found, costs = [], self.costs
        broken = costs.truncated if fault == "truncated" else 0
        for p in self._open:
            found.append(p.then(p.stack, "D", costs.delete, place))
            if fault in ("blank", "duplicate"):
                continue
            if stack := _shifted(p.stack, initial):
                found.append(p.then(stack, "K", broken, place))
            for other, role in ROLES.items():
                if stack := _shifted(p.stack, other):
                    found.append(p.then(stack, "R", costs.rerole + broken, place, role))
        self._open = self._merged(found)
        self.turns += 1
        return self._settled([p.last for p in self._open]) if self.turns % SETTLE_TURNS == 0 else iter(())

    def end(self) -> Iterator[Edit]:
        """The remaining edits of the best parse of a whole conversation."""
        return self._settled([min((p for p in self._open if p.stack[0] in COMPLETE), key=lambda p: (p.cost, p.order)).last])

    def _settled(self, lasts: list[Edit]) -> Iterator[Edit]:
        """Edits before the point from which `lasts` differ, without those handed on before."""
        while len(set(lasts)) > 1:
            deepest = max(lasts, key=lambda e: e.depth)
            lasts = [e.before if e is deepest else e for e in lasts]
        found, edit = [], lasts[0]
        while edit is not self._first:
            found.append(edit)
            edit = edit.before
        self._first, lasts[0].before = lasts[0], None
        return reversed(found)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """`turns` (`conv_id, turn, role, text`) with `place` in its conversation, from 1, and its `fault`.

    Turns are in order of `turn` (NULL first), then role and text; a NULL role
    or text is empty. Only the first fault counts: `blank`, `duplicate` (role
    and text occur earlier in the conversation) or `truncated` (the last
    character that is no white space does not end a sentence). `illegal` tells
    whether the role may not follow the one before, `new_turn` whether the turn
    number differs from the one before.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    within = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumns({
        "place": F.row_number().over(within).cast("long"), "initial": initial,
        "illegal": ~F.concat(F.lag(initial).over(within), initial).isin(*FOLLOWING),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(within))})
    # The rows are dealt out by conversation already, so this only sorts them anew.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(copy, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("fault", fault)


EDITS = "conv_id long, step long, edit string, place long, new_role string, cost long"


def _repairs(costs: Costs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in EDITS.split(", ")]
        rows: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in ("edit", "new_role") else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)

        def add(edits: Iterator[Edit]) -> None:
            rows.extend((conversation, e.depth, e.letter, e.place, e.role, e.cost) for e in edits)

        conversation, repair = None, None
        for batch in batches:
            for conv, place, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    if repair:
                        add(repair.end())
                    conversation, repair = conv, Repair(costs)
                add(repair.read(place, initial, fault))
                if len(rows) >= 10_000:
                    yield written()
        if repair:
            add(repair.end())
        yield written()

    return run


def cheapest_edits(rows: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The edits of each conversation of `rows` (as of `ordered_turns`), in order of `step` from 1.

    `edit` is K(eep), R(erole), D(elete) or I(nsert), `place` the turn it is
    about (NULL for an inserted one) and `new_role` the role that it gives. A
    conversation passes through one task as a stream of initials and faults,
    without its texts.
    """
    features = rows.select("conv_id", "place", "initial", "fault")
    return features.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repairs(costs), EDITS)


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    same = edits["conv_id"].eqNullSafe(rows["conv_id"]) & (edits["place"] == rows["place"])
    return edits.join(rows, same, "left").select(
        edits["conv_id"], "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault", "cost")


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Repair all conversations of `turns` (`conv_id, turn, role, text`).

    Returns one row per edit: `conv_id, step, edit, turn, role, text, fault,
    cost`. The rows whose `edit` is not D are the repaired conversation, in
    order of `step`; its roles are system or nothing, then user and assistant
    in turn. See `ordered_turns` for NULL, repeated and empty turns; rows
    without a conv_id are a conversation. Other columns are left out.
    """
    rows, edits = _stored(turns, costs)
    return _repaired(rows, edits)


def _stored(turns: DataFrame, costs: Costs) -> tuple[DataFrame, DataFrame]:
    """Turns in order and their edits, both written so that they are worked out once."""
    spark, folder = turns.sparkSession, shared_dir(turns.sparkSession, "dialogues")
    ordered_turns(turns).write.parquet(f"{folder}/turns")
    rows = spark.read.parquet(f"{folder}/turns")
    cheapest_edits(rows, costs).write.parquet(f"{folder}/edits")
    return rows, spark.read.parquet(f"{folder}/edits")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters of the edits, and a digest of what they leave, for each conversation of a sorted partition."""
    from hashlib import sha256

    done: list[tuple] = []
    conversation, letters, digest, parted = None, bytearray(), None, b""
    for batch in batches:
        for conv, step, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if step == 1:
                if digest:
                    done.append((conversation, letters.decode(), digest.hexdigest()))
                conversation, letters, digest, parted = conv, bytearray(), sha256(), b""
            letters += edit.encode()
            if edit != "D":
                digest.update(parted + f"{role}:{text}".encode())
                parted = b"\n"
        if batch.num_rows and len(done) >= 1000:
            yield _digest_rows(done)
            done = []
    if digest:
        done.append((conversation, letters.decode(), digest.hexdigest()))
    yield _digest_rows(done)


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def repair_report(turns: DataFrame, conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per `conv_id` of `conversations`: what was wrong in `turns` and how it was repaired.

    `gaps` counts the turn numbers missing between the first and the last,
    `blank, duplicate, truncated` the faulty turns, `illegal` the neighbours
    whose roles may not follow each other. `cost` and `audit` are the cheapest
    edits, of equal ones the first as text; `repaired_sha256` is the digest of
    `role:text` of the repaired turns, one per line. Conversations without
    turns have zeros, no edits and the digest of an empty text.
    """
    rows, edits = _stored(turns, costs)
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    spent = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    # Turns stream through the digest one by one, so a conversation of any length takes little memory.
    digests = (_repaired(rows, edits).select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string"))
    report = conversations.select("conv_id").distinct()
    for part in (found, spent, digests):
        keyed = part.withColumnRenamed("conv_id", "id")
        report = report.join(keyed, report["conv_id"].eqNullSafe(keyed["id"]), "left").drop("id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
