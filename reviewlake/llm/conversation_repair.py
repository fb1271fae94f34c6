"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then turns of user and assistant in
pairs. Keeping a turn is free, giving it another of the two roles costs 2, deleting it 3 and
inserting an empty one 2; a kept turn that breaks off adds 1. Blank and repeated turns must go.

What the turns from some place on cost depends on the role that comes next: one number for each
of four states. Without their least, only few such vectors exist, so a table holds what
each block of four turns makes of each vector (the method of four Russians). Conversations
are read from their end, block by block, by lookup; then each block is expanded backward
again, and the edits are chosen from the front, the least letter first where costs tie.

Turns are sorted once and cut into pieces of at most 4,096, so a conversation of any
length is spread over many tasks. Only vectors and states pass from piece to piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
PIECE_BITS = 12  # of the number of turns in a piece
BLOCK = 4  # turns of a table entry

# States: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ALLOWED = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,), "o": ()}
NEXT = (USER, USER, ASSISTANT, USER)  # the state after a turn whose role is chosen freely
ROLE = ("user", "user", "assistant", "user")
REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
AT_END = ("", "II", "I", "")  # the turns that are missing where a conversation ends in each state
ENDS = tuple(INSERT * len(x) for x in AT_END)
NEVER = 1 << 20

# Turns by their role's initial (o: any other), in upper case if they break off; b and d are blank and repeated.
TURNS = "suaoSUAOd"


def _before(after: tuple[int, ...], turn: str) -> list[int]:
    """The costs before a turn, from those after it."""
    costs = [DELETE + x for x in after]
    if turn != "d":
        extra, initial = BROKEN_OFF * turn.isupper(), turn.lower()
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[NEXT[state]])
            if state in ALLOWED[initial]:
                costs[state] = min(costs[state], extra + after[AFTER[initial]])
    for _ in range(2):  # up to two inserted turns in a row are worth it
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return [min(c, NEVER) for c in costs]


def _edits(after: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The least letters among the cheapest edits up to and with a turn, and the state after it."""
    costs, edits = _before(after, turn), ""
    while True:
        extra, initial, cost = BROKEN_OFF * turn.isupper(), turn.lower(), costs[state]
        if cost == DELETE + after[state]:
            return edits + "D", state
        if cost == INSERT + costs[NEXT[state]]:
            edits, state = edits + "I", NEXT[state]
        elif state in ALLOWED.get(initial, ()) and cost == extra + after[AFTER[initial]]:
            return edits + "K", AFTER[initial]
        else:
            return edits + "R", NEXT[state]


class Tables:
    """Transitions between cost vectors, for single turns and for blocks of them."""

    def __init__(self):
        starts = [ENDS, *(tuple(0 if i == k else NEVER for i in range(4)) for k in range(4))]
        self.vectors = list(dict.fromkeys(starts))
        self.ids = {v: i for i, v in enumerate(self.vectors)}
        self.turn_to, self.turn_cost, self.edits = [], [], []
        for vector in self.vectors:  # grows while it is read, until no new vector turns up
            found = [self.split(_before(vector, turn)) for turn in TURNS]
            self.turn_to.append([i for i, _ in found])
            self.turn_cost.append([least for _, least in found])
            self.edits.append([[_edits(vector, turn, s) for s in range(4)] for turn in TURNS])
        to, cost = np.array(self.turn_to), np.array(self.turn_cost)
        self.block_to, self.block_cost = to, cost
        for _ in range(BLOCK - 1):  # put one more turn before each block
            self.block_cost = (self.block_cost[:, None, :] + cost[self.block_to].transpose(0, 2, 1)).reshape(len(to), -1)
            self.block_to = to[self.block_to].transpose(0, 2, 1).reshape(len(to), -1)

    def split(self, costs: list[int]) -> tuple[int, int]:
        """The number of a vector without its least cost, and that cost."""
        least = min(costs)
        vector = tuple(c - least if c < NEVER else NEVER for c in costs)
        if vector not in self.ids:
            self.ids[vector] = len(self.vectors)
            self.vectors.append(vector)
        return self.ids[vector], least

    def backward(self, turns: np.ndarray, vector: int) -> tuple[list[int], int]:
        """The vectors before each whole block and after the last one, and the cost that they leave out."""
        whole, total = len(turns) - len(turns) % BLOCK, 0
        for turn in turns[whole:][::-1]:
            total += self.turn_cost[vector][turn]
            vector = self.turn_to[vector][turn]
        seen = [vector]
        for block in (turns[:whole].reshape(-1, BLOCK) @ len(TURNS) ** np.arange(BLOCK)[::-1])[::-1]:
            total += self.block_cost[vector, block]
            vector = int(self.block_to[vector, block])
            seen.append(vector)
        return seen[::-1], int(total)

    def forward(self, turns: np.ndarray, seen: list[int], last: int, state: int) -> tuple[str, int]:
        """The edits of all turns from `state` on, and the state after them."""
        edits = []
        for k in range(0, len(turns), BLOCK):
            block = turns[k:k + BLOCK]
            after = [seen[k // BLOCK + 1] if k // BLOCK + 1 < len(seen) else last]
            for turn in block[:0:-1]:
                after.append(self.turn_to[after[-1]][turn])
            for turn in block:
                letters, state = self.edits[after.pop()][turn][state]
                edits.append(letters)
        return "".join(edits), state


@lru_cache(maxsize=1)
def tables() -> Tables:
    """A worker's tables, of a fixed size."""
    return Tables()


def _numbers(turns: str) -> np.ndarray:
    return np.array([TURNS.index(t) for t in turns.replace("b", "d")], "i8")


def cheapest_edits(turns: str, after: tuple[int, ...] = ENDS, state: int = START) -> tuple[str, int, int]:
    """The edits of `turns` (letters of TURNS) from `state` on, the state after them, and their cost.

    `after` has the costs of what follows, by state.
    """
    t, numbers = tables(), _numbers(turns)
    last, least = t.split(list(after))
    seen, total = t.backward(numbers, last)
    edits, end = t.forward(numbers, seen, last, state)
    return edits, end, t.vectors[seen[0]][state] + total + least - after[end]


def _map(frame: DataFrame, schema: str, row) -> DataFrame:
    """`frame` with each row, a dictionary, replaced by what `row` makes of it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row(r) for r in batch.to_dict("records")], columns=[f.split()[0] for f in schema.split(", ")])

    return frame.mapInPandas(run, schema)


def _edited_pieces(pieces: DataFrame) -> DataFrame:
    """`first`, `state`, `edits` and `cost` of each piece (`conv_id`, `first`, `turns`)."""
    counted = pieces.withColumn("n", F.count("*").over(Window.partitionBy("conv_id")))
    schema = "first long, state int, edits string, cost long"

    def whole(r: dict) -> tuple:
        edits, end, cost = cheapest_edits(r["turns"])
        return r["first"], START, edits + AT_END[end], cost + ENDS[end]

    def costs(r: dict) -> tuple:
        t, numbers, by_end = tables(), _numbers(r["turns"]), []
        for end in range(4):
            seen, total = t.backward(numbers, t.ids[tuple(0 if i == end else NEVER for i in range(4))])
            by_end += [min(c + total, NEVER) if c < NEVER else -1 for c in t.vectors[seen[0]]]
        return r["conv_id"], r["first"], by_end

    def follow(group: pd.DataFrame) -> pd.DataFrame:
        """The costs of all that follows each piece, from the last one back."""
        rows, after = [], np.array(ENDS)
        for first, by_end in sorted(zip(group["first"], group["by_end"], strict=True), reverse=True):
            rows.append((first, after - after.min(), len(rows) == 0))
            ways = np.array(by_end).reshape(4, 4)
            after = np.where(ways < 0, 1 << 50, ways + (after - after.min())[:, None]).min(axis=0)
        return pd.DataFrame(rows, columns=["first", "after", "last"])

    def ways(r: dict) -> tuple:
        after = tuple(int(x) for x in r["after"])
        found = [cheapest_edits(r["turns"], after, state) for state in range(4)]
        edits, ends, cost = zip(*[(e + AT_END[end], end, c + ENDS[end]) if r["last"] else (e, end, c) for e, end, c in found], strict=True)
        return r["conv_id"], r["first"], list(edits), list(ends), list(cost)

    def enter(group: pd.DataFrame) -> pd.DataFrame:
        """The state in which each piece begins, from the first one on."""
        rows, state = [], START
        for first, ends in sorted(zip(group["first"], group["ends"], strict=True)):
            rows.append((first, state))
            state = int(ends[state])
        return pd.DataFrame(rows, columns=["first", "state"])

    split = counted.where("n > 1")
    after = (_map(split, "conv_id long, first long, by_end array<long>", costs)
             .groupBy("conv_id").applyInPandas(follow, "first long, after array<long>, last boolean"))
    traced = materialize(_map(split.join(after, "first"), "conv_id long, first long, edits array<string>, ends array<int>, cost array<long>",
                              ways), "conversation-pieces")
    entered = traced.select("conv_id", "first", "ends").groupBy("conv_id").applyInPandas(enter, "first long, state int")
    chosen = traced.join(entered, "first").select("first", "state", F.get("edits", "state").alias("edits"), F.get("cost", "state").alias("cost"))
    return _map(counted.where("n = 1"), schema, whole).unionByName(chosen)


def _is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS)) == ""


def _turn_letters(turns: DataFrame) -> DataFrame:
    """`conv_id`, `at`, the role's `initial` and the `letter` of each turn."""
    initial = F.substring("role", 1, 1)
    facts = turns.select(
        "conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), _is_blank(F.col("text")).alias("blank"),
        (~F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1).isin(".", "!", "?")).alias("broken_off"),
        F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"))
    first = facts.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    letter = (F.when(F.col("blank"), "b").when(F.col("is_first").isNull(), "d")
              .when(F.col("broken_off"), F.upper("initial")).otherwise(F.col("initial")))
    return facts.join(first, "at", "left").select("conv_id", "at", "initial", letter.alias("letter"))


def repair_conversations(conversations: DataFrame, piece_bits: int = PIECE_BITS) -> tuple[DataFrame, DataFrame]:
    """Audit every conversation and repair it: a report and the repaired turns.

    `conversations` has `conv_id`, `turn`, `role` and `text`. Turns are taken by `turn`, NULL
    first, then by role and text. A NULL role or text is one space. A turn is blank, repeats an
    earlier one with equal role and text, or breaks off without `.`, `!` or `?`; the first of these counts.
    Only a role's initial matters.

    The report has for each `conv_id` the missing numbers of turns as `gaps`, the numbers of
    `blank`, `duplicate` and `truncated` turns and of neighbours whose roles do not fit
    (`illegal`), and the `cost` and letters (`audit`) of the edits: Delete, Insert, Keep, Rerole. The
    repaired turns have `conv_id`, `position` (rising, with gaps), `role` and `text`. A NULL
    conv_id is a conversation too; one without turns left has no repaired turns. Pieces hold up
    to 2 ** `piece_bits` turns.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    # Equal turns fall in any order, so that many of them can be dealt to several tasks.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.rand(1)]
    turns = materialize(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "conversation-turns")
    turns = turns.withColumn("piece", F.shiftright("at", piece_bits))

    listed = F.sort_array(F.collect_list(F.struct("at", "initial", "letter")))
    pieces = (_turn_letters(turns).groupBy("conv_id", F.shiftright("at", piece_bits).alias("piece")).agg(F.min("at").alias("first"), listed.alias("all"))
              .select("conv_id", "piece", "first", F.array_join("all.letter", "").alias("turns"), F.array_join("all.initial", "").alias("initials")))
    pieces = materialize(pieces, "conversation-pieces")
    edited = materialize(pieces.select("conv_id", "piece", "first", "turns", "initials")
                         .join(_edited_pieces(pieces.select("conv_id", "first", "turns")), "first"), "conversation-edits")

    before = F.substring(F.lag("initials", 1, "").over(Window.partitionBy("conv_id").orderBy("first")), -1, 1)
    chain = F.concat(before, "initials")
    fitting = F.regexp_count(chain, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    report = (edited.withColumn("illegal", F.length(chain) - 1 - fitting).groupBy("conv_id").agg(
        F.sum(F.regexp_count("turns", F.lit("b"))).alias("blank"), F.sum(F.regexp_count("turns", F.lit("d"))).alias("duplicate"),
        F.sum(F.regexp_count("turns", F.lit("[SUAO]"))).alias("truncated"), F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("first", "edits")))["edits"], "").alias("audit")))
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    # One row each: a union and an aggregate also match NULL ids.
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    report = (report.unionByName(numbers, allowMissingColumns=True).groupBy("conv_id").agg(*[F.max(c).alias(c) for c in columns]))
    return report, _repaired_turns(turns, edited, piece_bits)


def _repaired_turns(turns: DataFrame, edited: DataFrame, piece_bits: int) -> DataFrame:
    """Carry out the edits. Those of a piece come before its turns."""
    plans = edited.select("conv_id", "piece", F.col("first").alias("at"), "state", "edits")
    rows = turns.select("conv_id", "piece", "at", "role", "text").unionByName(plans, allowMissingColumns=True)
    rows = rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "at", F.col("edits").desc_nulls_last())

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        out, conv, position, edits, state = [], None, 0, iter(""), START

        def write(role: str, text: str) -> None:
            nonlocal position
            out.append({"conv_id": conv, "position": position, "role": role, "text": text})
            position += 1

        def insert_until_turn() -> str:
            nonlocal state
            while (edit := next(edits, "")) == "I":
                write(ROLE[state], "")
                state = NEXT[state]
            return edit

        for batch in batches:
            for r in batch.to_pylist():
                if r["edits"] is not None:
                    insert_until_turn()  # what the piece before lacks at its end
                    conv, position, edits, state = r["conv_id"], r["piece"] << (piece_bits + 4), iter(r["edits"]), r["state"]
                    continue
                edit = insert_until_turn()
                if edit == "K":
                    write(r["role"], r["text"])
                    state = AFTER[r["role"][0]]
                elif edit == "R":
                    write(ROLE[state], r["text"])
                    state = NEXT[state]
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out.clear()
        insert_until_turn()
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.mapInArrow(carry_out, "conv_id long, position long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's `role:text` lines: `conv_id` and `sha256`.

    A digest needs its lines one after the other. They pass through a task as a stream, so
    the longest conversation takes time there but no memory.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((r["conv_id"], f"{r['role']}:{r['text']}") for batch in batches for r in batch.to_pylist())
        done = []
        for conv, own in groupby(lines, lambda x: x[0]):
            total = hashlib.sha256(next(own)[1].encode())
            for _, line in own:
                total.update(b"\n" + line.encode())
            done.append((conv, total.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["conv_id", "sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done])], names=["conv_id", "sha256"])

    return rows.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
