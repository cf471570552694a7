"""Repair conversations whose turns don't alternate as a chat model expects.

A conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. A generalised LR parser reads the roles. Where
a turn doesn't fit, the parser goes on with every edit that might mend it: give
the turn another role, delete it, or insert an empty one. Its stacks share their
lower parts, and stacks with equal content are merged: the cheapest edits stay,
and of equally cheap ones those whose letters come first in the alphabet.

A conversation of any length is parsed in pieces of up to 1,024 turns on
different machines. A piece that may continue another is parsed from every stack
it could start with. Joining the pieces' results then takes one look at each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import stored, strip_ascii

PIECE_BITS = 10
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Parser states: nothing read, system turn read, pairs read, pairs read after a system turn, user turn read.
START, SYSTEM, PAIRS, SYSTEM_PAIRS, USER = range(5)
SHIFTS = {(START, "s"): SYSTEM, **{(state, "u"): USER for state in (START, SYSTEM, PAIRS, SYSTEM_PAIRS)}}
PAIRS_AFTER = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}


def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack ``(state, stack below)`` after a turn with this role's initial, or None if it doesn't fit."""
    state, below = stack
    if state == USER:
        # An assistant turn completes a pair, which joins the pairs before it.
        return None if role != "a" else (PAIRS_AFTER[below[0]], below) if below[0] in PAIRS_AFTER else below
    return (SHIFTS[state, role], stack) if (state, role) in SHIFTS else None


def _stacks() -> list[tuple]:
    found = [(START, None)]
    for stack in found:
        found += [new for role in "sua" if (new := shifted(stack, role)) and new not in found]
    return found


STACKS = _stacks()
NEXT = [{role: STACKS.index(new) for role in "sua" if (new := shifted(stack, role))} for stack in STACKS]


def _missing_turns(at: int) -> int:
    """How many turns must follow before a conversation may end."""
    missing = 0
    while STACKS[at][0] in (SYSTEM, USER):
        at, missing = NEXT[at].get("u", NEXT[at].get("a")), missing + 1
    return missing


MISSING = [_missing_turns(at) for at in range(len(STACKS))]


def parse(initials: str, faults: str, entry: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a piece that lead from one stack to each other: ``{stack: (cost, letters)}``.

    Turns are inserted before another turn only, so no two results are the
    beginning of one another and comparing their letters settles ties for good.
    """
    tops = {entry: (0, "")}
    for initial, fault in zip(initials, faults):
        before = dict(tops)
        for _ in range(2):
            for at, (cost, edits) in list(before.items()):
                for role in NEXT[at].keys() - {"s"}:
                    option = (cost + INSERT, edits + "I")
                    before[NEXT[at][role]] = min(before.get(NEXT[at][role], option), option)
        tops = {}
        for at, (cost, edits) in before.items():
            options = [(at, cost + DELETE, "D")]
            if fault not in "bd":
                cost += CUT_OFF * (fault == "t")
                options += [(new, cost + RELABEL, "R") for role, new in NEXT[at].items() if role != "s"]
                if initial in NEXT[at]:
                    options.append((NEXT[at][initial], cost, "K"))
            for new, total, letter in options:
                option = (total, edits + letter)
                tops[new] = min(tops.get(new, option), option)
    return tops


def parse_pieces(initials: pd.Series, faults: pd.Series, continues: pd.Series) -> pd.Series:
    """All results of each piece, from every stack if it may continue another piece."""
    return pd.Series([[(entry, at, *best) for entry in (range(len(STACKS)) if anywhere else [0])
                       for at, best in parse(roles, found, entry).items()]
                      for roles, found, anywhere in zip(initials, faults, continues)], dtype=object)


def cheapest_path(tables: list) -> list[tuple[int, int, str]]:
    """For the results of one conversation's pieces in order: each piece's entry stack, cost and edits."""
    tops, steps = {0: (0, 0)}, []
    for table in tables:
        best = {}
        for found in table:
            if found["entry"] in tops:
                cost, rank = tops[found["entry"]]
                option = (cost + found["cost"], rank, found["edits"], found["entry"], found["cost"])
                best[found["exit"]] = min(best.get(found["exit"], option), option)
        ranked = sorted(best, key=lambda at: best[at][1:3])
        tops = {at: (best[at][0], rank) for rank, at in enumerate(ranked)}
        steps.append(best)
    at = min(tops, key=lambda x: (tops[x][0] + INSERT * MISSING[x], tops[x][1]))
    extra, path = MISSING[at], []
    for best in reversed(steps):
        _, _, edits, entry, cost = best[at]
        path.append((entry, cost + INSERT * extra, edits + "I" * extra))
        at, extra = entry, 0
    return path[::-1]


def _choose_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each piece's edits. Conversations arrive one after another, their pieces in order."""
    for _, pieces in groupby(rows, key=itemgetter(0)):
        _, starts, initials, results = zip(*pieces)
        before = ["", *(piece[-1] for piece in initials[:-1])]
        seams = [last + piece[0] for last, piece in zip(before, initials)]
        yield from ((start, seam, *chosen) for start, seam, chosen in zip(starts, seams, cheapest_path(results)))


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, lines in groupby(rows, key=itemgetter(0)):
        sha = hashlib.sha256(next(lines)[1].encode())
        for _, line in lines:
            sha.update(b"\n" + line.encode())
        yield key, sha.hexdigest()


def over_rows(work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[str], size: int = 10_000):
    """A function for ``mapInPandas`` that lets ``work`` read a partition row by row, across its batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = work(row for batch in batches for row in zip(*(batch[name] for name in batch)))
        while rows := list(islice(results, size)):
            yield pd.DataFrame(rows, columns=columns)

    return run


def edited_turns(initials: pd.Series, entries: pd.Series, edits: pd.Series) -> pd.Series:
    """The turns that a piece's edits leave: the number of the old turn at that place, and a role if it is new."""
    def apply(roles: str, at: int, letters: str) -> list[tuple]:
        turns, nth = [], 0
        for letter in letters:
            if letter in "KRI":
                role = roles[nth] if letter == "K" else next(r for r in NEXT[at] if r != "s")
                at = NEXT[at][role]
                turns.append((nth, letter != "I", None if letter == "K" else ROLES[role]))
            nth += letter != "I"
        return turns

    return pd.Series([apply(*row) for row in zip(initials, entries, edits)], dtype=object)


def repair_dialogues(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on each conversation.

    Turns are ordered by ``turn``, nulls first, and then by role and text. A
    turn is ``blank`` without a character other than ASCII white space,
    ``duplicate`` if an earlier one has its role and text, or ``truncated`` if
    its last such character is none of ``.!?``; the first of these counts. Blank
    and duplicate turns are deleted. Truncated ones may stay at an extra cost of
    1. Deleting costs 3, a new role or an inserted turn 2.

    Repaired turns have ``conv_id``, ``place`` (their order), ``role`` and
    ``text``. The report has ``conv_id``, ``gaps`` (numbers missing between the
    first and the last turn), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles can't follow one another), ``cost``
    and ``audit``, which lists the edits by their initials: keep, rerole,
    delete, insert.

    Null roles and texts count as empty, and null ids as one conversation. Other
    columns are ignored. Roles are told apart by their first letter. An empty
    table gives two empty ones.
    """
    content = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                           F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # Equal rows are dealt to different tasks by their number.
    order = ["conv_id", "turn", "role", "text", "number"]
    ordered = stored(content.withColumn("number", F.monotonically_increasing_id())
                     .repartitionByRange(*order).sortWithinPartitions(*order).drop("number")
                     .withColumn("id", F.monotonically_increasing_id()), "ordered-turns")

    same = F.struct("conv_id", "role", F.sha2("text", 256).alias("text"))
    repeated = stored(ordered.groupBy(same.alias("same")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").drop("n"), "repeated-turns")
    last = F.substring(strip_ascii(F.col("text")), -1, 1)
    marked = ordered.select("id", "conv_id", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), last.alias("last"),
                            same.alias("same")).join(repeated, "same", "left")
    fault = (F.when(F.col("last") == "", "b").when(F.col("id") > F.col("first"), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    marks = F.sort_array(F.collect_list(F.struct("id", "initial", fault.alias("fault"))))
    pieces = stored(marked.groupBy("conv_id", F.shiftright("id", PIECE_BITS).alias("piece")).agg(marks.alias("marks"))
                    .select("conv_id", F.col("marks")[0]["id"].alias("start"),
                            F.array_join("marks.initial", "").alias("initials"),
                            F.array_join("marks.fault", "").alias("faults")), "turn-pieces")

    parsed = F.pandas_udf(parse_pieces, "array<struct<entry int, exit int, cost long, edits string>>")
    continues = F.col("start") % 2 ** PIECE_BITS == 0
    results = pieces.select(F.col("conv_id").cast("string").alias("key"), "start", "initials",
                            parsed("initials", "faults", continues).alias("results"))
    edits = (results.repartition("key").sortWithinPartitions("key", "start")
             .mapInPandas(over_rows(_choose_edits, ["start", "seam", "entry", "cost", "edits"]),
                          "start long, seam string, entry int, cost long, edits string"))
    solved = stored(pieces.join(edits, "start"), "turn-edits")

    def count(letter: str) -> Column:
        return F.sum(F.length("faults") - F.length(F.translate("faults", letter, "")))

    # Neighbours are pairs of initials inside a piece, and the pair at its seam with the piece before it.
    with_seam = F.concat(F.when(F.length("seam") == 2, F.substring("seam", 1, 1)).otherwise(""), "initials")
    neighbours = F.transform(F.sequence(F.lit(1), F.length("run") - 1), lambda i: F.substring("run", i, F.lit(2)))
    illegal = F.when(F.length("run") > 1, F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au")))).otherwise(0)
    figures = solved.withColumn("run", with_seam).groupBy("conv_id").agg(
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.sum(illegal).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "edits")))["edits"], "").alias("audit"))
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = figures.join(numbers, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edited = F.pandas_udf(edited_turns, "array<struct<nth int, own boolean, role string>>")
    left = (solved.select("conv_id", "start", F.posexplode(edited("initials", "entry", "edits")).alias("nth_left", "turn"))
            .select("conv_id", (F.col("start") + F.col("turn.nth")).alias("id"), "nth_left", "turn.own", "turn.role"))
    old = ordered.select("id", F.col("role").alias("old_role"), "text")
    repaired = left.join(old, "id", "left").select(
        "conv_id", F.struct("id", "nth_left").alias("place"), F.coalesce("role", "old_role").alias("role"),
        F.when(F.col("own"), F.col("text")).otherwise("").alias("text"))
    return repaired, report


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, joined by line feeds.

    The hash needs its lines one after another, so a task reads a conversation
    in order and keeps none of it.
    """
    lines = (turns.select(F.col("conv_id").cast("string").alias("key"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("key").sortWithinPartitions("key", "place").drop("place"))
    return lines.mapInPandas(over_rows(_digest, ["key", "sha256"]), "key string, sha256 string").select(
        F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")
