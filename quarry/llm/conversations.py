"""Cheapest repair of chat conversations whose turns are damaged.

A sound conversation is an optional system turn, then user and assistant turns in turn,
ending with the assistant. Repairs are derived from the last turn backwards: an item
says how the turns from a place on are mended if the ones before end in a given role.
Items leave the agenda cheapest first, so each is final when it does, and the search
ends when the item that covers the whole conversation does.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
# What edits cost. A truncated turn that stays costs extra; blank and duplicate ones cannot stay.
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 3, 4, 3, 3
# The roles that may follow each role; "" stands before the first turn.
_FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn of (role, text), or that it is sound."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        found.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def repair(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: K(eep), R(erole), D(elete) or I(nsert) in order; of equal ones the first by letters.

    ``roles`` holds the first letter of each turn's role.
    """
    # Agenda entries are (cost, turns covered, edits, role before). An edit never lowers the cost and, where it
    # is free, covers one turn more: entries leave in order, and all ways to an item are known before it does.
    agenda = [(0, 0, "", "a"), (0, 0, "", "")]
    final = set()
    while True:
        cost, covered, edits, before = heappop(agenda)
        if (covered, before) in final:
            continue
        final.add((covered, before))
        at = len(roles) - covered - 1
        if at < 0 and not before:
            return cost, edits
        # Roles that the turn in front may have, with the role that goes before it.
        fronts = [(role, earlier) for earlier, allowed in _FOLLOWS.items() for role in allowed if role == before]
        for role, earlier in fronts:
            if role in _ROLES:
                heappush(agenda, (cost + INSERT, covered, "I" + edits, earlier))
        if at < 0:
            continue
        heappush(agenda, (cost + DELETE, covered + 1, "D" + edits, before))
        if found[at] in (SOUND, TRUNCATED):
            stays = cost + STAYS_TRUNCATED * (found[at] == TRUNCATED)
            for role, earlier in fronts:
                if role == roles[at]:
                    heappush(agenda, (stays, covered + 1, "K" + edits, earlier))
                if role in _ROLES:
                    heappush(agenda, (stays + REROLE, covered + 1, "R" + edits, earlier))


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits; new roles follow from the role before."""
    done, rest, before = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES["a" if before == "u" else "u"]
        done.append((role, text))
        before = role[:1]
    return done


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COLUMNS = {"conv_id": pa.int64(), "gaps": pa.int64(), **dict.fromkeys([BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"], pa.int64()),
            "audit": pa.string(), "repaired": _TURNS}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            turns = [(t["role"] or "", t["text"] or "") for t in conversation["turns"]]
            numbers = {t["turn"] for t in conversation["turns"]} - {None}
            roles, found = [role[:1] for role, _ in turns], faults(turns)
            cost, audit = repair(roles, found)
            rows.append({
                "conv_id": conversation["conv_id"], "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
                "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))) if turns else 0,
                "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(_COLUMNS.items())))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and ``audit`` (edits) of its cheapest repair, and the ``repaired`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are
    taken by number, missing numbers first, then by role and text. ``gaps`` counts missing numbers
    between the first and the last, ``illegal`` neighbours whose roles cannot follow each other; a
    turn has its first fault only: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no closing mark). Null roles and texts are empty; turns without ``conv_id`` form one
    conversation. ``conversations`` may list ids to answer even if they have no turns: nothing is
    wrong with those. A conversation is one row of the result, so it must fit in a task.
    """
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
        _repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
                 " repaired array<struct<role: string, text: string>>")
