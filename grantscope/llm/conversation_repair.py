"""Repair of conversations whose turns were lost, blanked, cut off, repeated or mislabelled.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  The cheapest edits that make one sound come from dynamic
programming over its turns.  That takes two passes over conversations sorted by
turn.  The first sees a few bytes a turn, last turn first, and finds the edits;
the second applies them to the texts, first turn first.  Both stream: neither
holds a conversation in memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from io import StringIO
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.storage import saved

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# Where a conversation stands: nothing yet, after a system, a user or an assistant
# turn.  It may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
ROLE_AFTER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
STATE_OF = {"user": USER, "assistant": ASSISTANT}
# Backpointers held in memory; those of longer conversations go to the task's scratch file.
HELD_TURNS = 1 << 20

VISIBLE = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
FAULTS = "blank", "duplicate", "truncated"

Costs = tuple[int, int, int, int]


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn of this role, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    role = ROLE_AFTER[state]
    return STATE_OF[role] if initial == role[0] else None


@cache
def step(after: Costs, initial: str, fault: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs from each state on before a turn, given those after it, and the edits that reach them.

    The edits of a state are the ones up to and including the turn's own, with
    the state they lead to.  Of equally cheap ones the letters that sort first
    are taken, which is right for the whole conversation because each letter
    leads to one state only.
    """
    def options(state: int) -> list[tuple[str, int, int]]:
        found = [("D", DELETE_COST + after[state], state)]
        if fault in ("", "truncated"):
            extra = TRUNCATED_COST if fault else 0
            kept, changed = _kept(state, initial), STATE_OF[ROLE_AFTER[state]]
            if kept is not None:
                found.append(("K", extra + after[kept], kept))
            found.append(("R", extra + REROLE_COST + after[changed], changed))
        return found

    inserted = {state: STATE_OF[ROLE_AFTER[state]] for state in range(4)}
    costs = [min(cost for _, cost, _ in options(state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT_COST + costs[inserted[state]]) for state in range(4)]
    edits = []
    for state in range(4):
        letters, at = "", state
        while letters[-1:] in ("", "I"):
            choices = [*options(at), ("I", INSERT_COST + costs[inserted[at]], inserted[at])]
            letter, _, at = min(choice for choice in choices if choice[1] == costs[at])
            letters += letter
        edits.append((letters, at))
    return tuple(costs), tuple(edits)


def closing(state: int) -> str:
    """The insertions that end a conversation soundly."""
    letters = ""
    while state not in ENDS:
        letters, state = letters + "I", STATE_OF[ROLE_AFTER[state]]
    return letters


class Plan:
    """Finds the cheapest edits of one conversation from its turns, last turn first."""

    def __init__(self) -> None:
        self.costs: Costs = tuple(INSERT_COST * len(closing(state)) for state in range(4))
        self.base = 0
        # A turn's backpointers are one number: which of the few distinct steps it took.
        self.steps: dict[tuple, int] = {}
        self.taken = array("H")
        self.spilled = None

    def add(self, initial: str, fault: str) -> None:
        costs, edits = step(self.costs, initial, fault)
        # Costs relative to the least one take few values, so steps repeat and stay cached.
        least = min(costs)
        self.base += least
        self.costs = tuple(cost - least for cost in costs)
        self.taken.append(self.steps.setdefault(edits, len(self.steps)))
        if len(self.taken) >= HELD_TURNS:
            self.spilled = self.spilled or TemporaryFile()
            self.taken.tofile(self.spilled)
            del self.taken[:]

    def _taken_backwards(self) -> Iterator[int]:
        yield from reversed(self.taken)
        size = HELD_TURNS * self.taken.itemsize
        for at in range(self.spilled.tell() - size if self.spilled else -1, -1, -size):
            self.spilled.seek(at)
            yield from reversed(array("H", self.spilled.read(size)))

    def edits(self) -> tuple[int, str]:
        """The least cost and its edits, first turn first."""
        every, state, audit = list(self.steps), START, StringIO()
        for taken in self._taken_backwards():
            letters, state = every[taken][state]
            audit.write(letters)
        if self.spilled:
            self.spilled.close()
        audit.write(closing(state))
        return self.base + self.costs[START], audit.getvalue()


def _prepared(conversations: DataFrame) -> DataFrame:
    """Turns with a text for an id, which pandas keeps exact beside missing ones, and their ``content`` as 16 bytes."""
    # JSON leaves out what is missing, which tells it from what is empty.
    return conversations.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.unhex(F.md5(F.to_json(F.struct("role", "text")))).alias("content"), "role", "text")


class Findings:
    """What is wrong with one conversation, counted from its turns, last turn first."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.plan = conv_id, Plan()
        self.counts = dict.fromkeys(("", *FAULTS), 0)
        self.illegal = self.numbered = 0
        self.first = self.last = self.following = None

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        self.counts[fault] += 1
        if self.following is not None:
            self.illegal += initial + self.following not in ("su", "ua", "au")
        self.following = initial
        if turn is not None and turn != self.first:
            self.numbered += 1
            self.first = turn
            self.last = turn if self.last is None else self.last
        self.plan.add(initial, fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbered if self.numbered else 0
        return (self.conv_id, sum(self.counts.values()), gaps, *(self.counts[fault] for fault in FAULTS),
                self.illegal, *self.plan.edits())


PLAN_COLUMNS = "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text) and how to mend it cheapest.

    Turns are taken in order of ``turn``, missing ones first and equal ones by a
    digest of their content.  Each turn's first fault counts: ``blank`` without
    a visible character, ``duplicate`` if its role and text came before,
    ``truncated`` unless its last visible character ends a sentence.

    Returns conv_id, the number of ``turns``, how many are missing between them
    (``gaps``), the counts of faults, ``illegal`` neighbours (roles that may not
    follow one another), the least ``cost`` and ``audit``, its edits as letters:
    Keep, Rerole, Delete, Insert.  Of equally cheap ones the letters that sort
    first are taken.  A turn without a role can't be kept as it is.  Turns
    without a conv_id form a conversation of their own.
    """
    text, initial = F.coalesce("text", F.lit("")), F.substring("role", 1, 1)
    earlier = Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))
    turns = (_prepared(conversations)
             .select("conv_id", "turn", "content", F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"),
                     text.rlike(VISIBLE).alias("visible"), text.rlike(SENTENCE_END).alias("ended"))
             .repartition("conv_id")
             .withColumn("occurrence", F.row_number().over(earlier))
             .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("content"), F.desc("occurrence"))
             .select("conv_id", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "initial",
                     F.when(~F.col("visible"), "blank").when(F.col("occurrence") > 1, "duplicate")
                     .when(~F.col("ended"), "truncated").otherwise("").alias("fault")))

    def stream(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, names = None, ["conv_id", *(column.split()[0] for column in PLAN_COLUMNS.split(", "))]
        for batch in batches:
            done = []
            for conv_id, numbered, turn, initial, fault in batch.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Findings(conv_id)
                current.add(turn if numbered else None, initial, fault)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current.row()], columns=names)

    return (turns.mapInPandas(stream, f"conv_id string, {PLAN_COLUMNS}")
            .withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType)))


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits in ``plans`` (see :func:`repair_plans`).

    Returns conv_id, ``position`` from 0, role, text and ``edit``, the letter
    that made the turn what it is; inserted ones have an empty text.  Every
    conversation's turns lie in one partition, in order.
    """
    # A conversation's edits come before its turns.
    ordered = (_prepared(conversations)
               .unionByName(plans.select(F.col("conv_id").cast("string").alias("conv_id"), "audit"), allowMissingColumns=True)
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "content")
               .select("conv_id", "audit", "role", "text"))

    def stream(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, at, position, state = None, "", 0, 0, START

        def inserted() -> Iterator[tuple]:
            nonlocal at, position, state
            while audit[at:at + 1] == "I":
                role = ROLE_AFTER[state]
                yield conv_id, position, role, "", "I"
                at, position, state = at + 1, position + 1, STATE_OF[role]

        for batch in batches:
            rows = []
            for row_id, edits, role, text in batch.itertuples(index=False, name=None):
                if edits is not None:
                    conv_id, audit, at, position, state = row_id, edits, 0, 0, START
                    rows += inserted()
                    continue
                edit = audit[at]
                at += 1
                if edit != "D":
                    role = ROLE_AFTER[state] if edit == "R" else role
                    state = _kept(state, role[0])
                    rows.append((conv_id, position, role, text, edit))
                    position += 1
                rows += inserted()
            yield pd.DataFrame(rows, columns=["conv_id", "position", "role", "text", "edit"])

    return (ordered.mapInPandas(stream, "conv_id string, position long, role string, text string, edit string")
            .withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType)))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows of :func:`repaired_turns` as they come."""
    def stream(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in batch.itertuples(index=False, name=None):
                if position == 0:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text or ''}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return (repaired.select(F.col("conv_id").cast("string").alias("conv_id"), "position", "role", "text")
            .mapInPandas(stream, "conv_id string, repaired_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType)))


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The plan of every conversation named in ``ids`` (conv_id), with a digest of its repaired turns.

    A conversation without turns has counts of zero, no edits and the digest of
    an empty text, like one whose turns are all deleted.
    """
    plans = saved(repair_plans(conversations), "repair-plans")
    digests = _digests(repaired_turns(conversations, plans)).withColumnRenamed("conv_id", "digest_id")
    same = lambda found, other: F.col(found).eqNullSafe(F.col(other))
    report = (ids.select(F.col("conv_id").alias("asked_id")).distinct()
              .join(plans, same("asked_id", "conv_id"), "left").drop("conv_id").withColumnRenamed("asked_id", "conv_id")
              .join(digests, same("conv_id", "digest_id"), "left").drop("digest_id"))
    return (report.fillna(0).fillna("", ["audit"])
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256))))
