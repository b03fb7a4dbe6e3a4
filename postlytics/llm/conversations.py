"""Repairing chat transcripts so that they read: an optional system turn, then user and assistant in alternation.

Only the roles and faults of its turns decide how a conversation is best
repaired, so each conversation is reduced to a signature of one letter a turn.
All distinct signatures together form an automaton that shares their endings.
For every ending and every state of the grammar the cheapest repair is worked
out once, however many conversations end that way.

Turns are put in order and edited row by row in sorted partitions. Of a
conversation a task holds its signature and its edits, one letter a turn, but
not its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.storage import stored

#: What each edit costs. A truncated turn that stays costs extra.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"
#: What may end a finished turn.
ENDS = ".!?"
#: Turns whose letters are joined at a time.
CHUNK = 4096

# States of the grammar: nothing yet, or the last role. A repaired conversation may end at the start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = (USER, USER, ASSISTANT, USER)

Choice = tuple[float, str, int]  # cost of the rest, first edit, state behind that edit


def _plain(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with fixed names and without NULLs in role and text, and a digest of the text to order by."""
    text = F.coalesce(text_col, F.lit(" "))
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"),
        F.sha2(text, 256).alias("digest"), text.alias("text"),
    )


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def signatures(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults counted, and its signature.

    A turn's letter is the initial of its role (``o`` for any other than s, u and a), a
    capital if the turn is truncated, or ``x`` if it must go since it is blank or a repeat.
    """
    ending = F.rtrim("text", F.lit(BLANKS))
    rows = rows.select("conv", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), ending.alias("ending"))
    rows = rows.select(
        *(c for c in rows.columns if c != "ending"), (F.col("ending") == "").alias("blank"),
        (~F.substring("ending", -1, 1).isin(*ENDS)).alias("unfinished"),
    )
    within = Window.partitionBy("conv").orderBy(*_order())
    before = F.lag(F.struct("initial", "turn")).over(within)
    rows = rows.withColumns({"at": F.row_number().over(within), "before": before})
    copies = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeat", F.row_number().over(copies) > 1)
    duplicate = ~F.col("blank") & F.col("repeat")
    truncated = ~F.col("blank") & ~F.col("repeat") & F.col("unfinished")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(truncated, F.upper(letter)).when(F.col("blank") | duplicate, "x").otherwise(letter)
    legal = F.concat("before.initial", "initial").isin("su", "ua", "au")
    counts = {
        "blank": F.col("blank"), "duplicate": duplicate, "truncated": truncated,
        "illegal": F.col("before").isNotNull() & ~legal,
        "turns": F.col("turn").isNotNull() & ~F.coalesce(F.col("turn") == F.col("before.turn"), F.lit(False)),
    }
    rows = rows.select(
        "conv", "turn", "at", letter.alias("letter"), *(c.cast("long").alias(name) for name, c in counts.items())
    )
    sums = [F.sum(c).alias(c) for c in counts]
    parts = rows.groupBy("conv", F.floor(F.col("at") / CHUNK).alias("part")).agg(
        F.expr("listagg(letter) WITHIN GROUP (ORDER BY at)").alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), *sums,
    )
    span = F.max("last").cast("decimal(38,0)") - F.min("first").cast("decimal(38,0)") + 1 - F.sum("turns")
    return parts.groupBy("conv").agg(
        F.coalesce(span.try_cast("long"), F.lit(0)).alias("gaps"), *sums[:-1],
        F.expr("listagg(letters) WITHIN GROUP (ORDER BY part)").alias("signature"),
    )


def _with_inserts(choices: list[Choice]) -> list[Choice]:
    """The cheapest first edit of every state, now that a turn may also be inserted; ties go to the ASCII-least."""
    for states in ((USER, ASSISTANT), (START, SYSTEM)):  # the first two lead to each other, the others to them
        known = list(choices)
        for state in states:
            choices[state] = min(known[state], (INSERT + known[FOLLOWING[state]][0], "I", FOLLOWING[state]))
    return choices


def _node(letter: str, rest: list[Choice]) -> list[Choice]:
    """The cheapest repair from every state of an ending that is ``letter`` and then ``rest``."""
    choices = []
    for state in range(4):
        options = [(DELETE + rest[state][0], "D", state)]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
            follows = FOLLOWING[state]
            if role == follows or (role == SYSTEM and state == START):
                options.append((KEEP + extra + rest[role][0], "K", role))
            options.append((REROLE + extra + rest[follows][0], "R", follows))
        choices.append(min(options))
    return _with_inserts(choices)


def cheapest_repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(signature, cost, audit) for signatures sorted by their reversed text.

    In that order signatures with a common ending follow each other, so the nodes
    of the ending are still at hand and no node of the automaton is built twice.
    """
    impossible = (float("inf"), "", START)
    end = _with_inserts([(0, "", START), impossible, impossible, (0, "", ASSISTANT)])
    nodes, letters = [end], ""
    for batch in batches:
        found = []
        for signature in batch["signature"]:
            backwards = signature[::-1]
            shared = 0
            for a, b in zip(letters, backwards):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for letter in backwards[shared:]:
                nodes.append(_node(letter, nodes[-1]))
            letters = backwards
            at, state, audit = len(signature), START, []
            cost = nodes[at][state][0]
            while nodes[at][state][1]:
                _, edit, state = nodes[at][state]
                audit.append(edit)
                at -= edit != "I"
            found.append((signature, cost, "".join(audit)))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns: each conversation's row with its ``audit`` comes first, then its turns in order."""
    conv, edits, state, place = None, iter(""), START, 0

    def emit(role: str | None, text: str) -> tuple:
        nonlocal state, place
        state, place = (SYSTEM if role and role[0] == "s" else FOLLOWING[state]), place + 1
        return conv, place, role or ROLES[state], text

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = ["conv", "place", "role", "text"]
        types = [ids, pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    ids = None
    for batch in batches:
        ids, out = batch.schema.field("conv").type, []
        for key, role, text, audit in _rows(batch):
            if audit is not None:
                out += [emit(None, "") for _ in edits]  # only inserts are left behind the last turn
                conv, edits, state, place = key, iter(audit), START, 0
                continue
            for edit in edits:
                if edit == "I":
                    out.append(emit(None, ""))
                    continue
                if edit != "D":
                    out.append(emit(role if edit == "K" else None, text))
                break
        yield table(out)
    if ids is not None:
        yield table([emit(None, "") for _ in edits])


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    The first table has one row per conversation: its id, ``gaps`` (turn numbers missing
    between the first and the last), the turns that are ``blank``, ``duplicate`` (role and
    text seen before) or ``truncated`` (no closing mark at the end), each counted under its
    first fault, the ``illegal`` neighbours, and ``cost`` and ``audit`` of the cheapest repair.
    The audit has a letter per edit: Keep, Rerole, Delete, Insert. The second table holds the
    repaired turns as (id, ``place``, role, text), with ``place`` counting from 1.

    Turns are read in the order of their numbers, NULLs first. A NULL role or text reads as
    one space, so the text is blank and the role not a known one. Rows with a NULL id form one
    conversation. Other columns are left out.
    """
    rows = _plain(turns, conv_col, turn_col, role_col, text_col)
    found = stored(signatures(rows), "conversations")
    backwards = F.reverse("signature")
    distinct = found.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    plans = stored(distinct.mapInPandas(cheapest_repairs, "signature string, cost long, audit string"), "conversations")
    report = stored(found.join(plans, "signature").drop("signature"), "conversations")
    heads = report.select("conv", "audit").withColumns({c: F.lit(None).cast(t) for c, t in rows.drop("conv").dtypes})
    edits = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(heads).repartition("conv")
    edits = edits.sortWithinPartitions("conv", F.col("audit").desc_nulls_last(), *_order()).select("conv", "role", "text", "audit")
    kind = rows.schema["conv"].dataType.simpleString()
    repaired = edits.mapInArrow(_edited, f"conv {kind}, place long, role string, text string")
    return report.withColumnRenamed("conv", conv_col), repaired.toDF(conv_col, "place", role_col, text_col)


def digests(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text",
            place_col: str = "place") -> DataFrame:
    """(id, ``sha256``) of every conversation's lines ``role:text``, joined by newlines, for comparing versions."""
    line = F.concat_ws(":", role_col, text_col).alias("line")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(place_col).alias("place"), line)
    kind = rows.schema["conv"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, ids = None, None, None
        for batch in batches:
            ids, done = batch.schema.field("conv").type, []
            for key, place, line in _rows(batch):
                if place == 1:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield table(done, ids)
        if digest:
            yield table([(conv, digest.hexdigest())], ids)

    def table(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], ids), pa.array([r[1] for r in rows], pa.string())],
                                          ["conv", "sha256"])

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place")
    return ordered.mapInArrow(hashed, f"conv {kind}, sha256 string").withColumnRenamed("conv", conv_col)
