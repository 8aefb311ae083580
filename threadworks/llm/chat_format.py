"""Chat transcripts repaired to a legal order of roles at least cost, then rendered.

A legal conversation may begin with a system turn and then alternates between user and
assistant, from a user turn to an assistant turn. A turn can keep its role, take another,
or be merged into the turn before it; an empty turn can be inserted. Dynamic programming over the
states of this order finds the cheapest repair.

Costs of a path add up like lengths in a graph, so a long conversation is handled in
segments: each segment reports the cheapest way from every state to every other, one pass
over these tables chooses the states at its borders, and each segment is then repaired alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadworks.session import cut_lineage

#: Turn numbers that share a segment.
SEGMENT_TURNS = 4096
ROLES = ("system", "user", "assistant")
#: States are named for the last turn written; at the start there is none.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
#: A turn without a known role takes any role at this cost.
UNKNOWN = 0.5


def _moves(role: str | None) -> list[tuple[int, int, float, tuple]]:
    """All ways to write one turn: (state before, state after, cost, actions)."""
    known = ROLES.index(role) + 1 if role in ROLES else None
    out = []
    for state in NEXT:
        if state != START:
            cost = MERGE if known in (state, None) else MERGE + RELABEL
            out.append((state, state, cost, (("merge", state),)))
        for first in NEXT[state]:
            cost = UNKNOWN if known is None else 0.0 if first == known else RELABEL
            out.append((state, first, cost, (("keep" if cost == 0 else "relabel", first),)))
            for second in NEXT[first]:
                cost = UNKNOWN if known is None else 0.0 if second == known else RELABEL
                out.append((state, second, INSERT + cost, (("insert", first), ("keep" if cost == 0 else "relabel", second))))
    return out


_MOVES = {role: _moves(role) for role in (*ROLES, None)}


def repair(roles: list[str | None], start: int = START) -> tuple[np.ndarray, list[list[tuple]]]:
    """Least cost to reach each state after all turns from ``start``, and the way back for each turn."""
    cost, back = np.full(4, np.inf), []
    cost[start] = 0
    for role in roles:
        new, step = np.full(4, np.inf), [None] * 4
        for before, after, price, actions in _MOVES[role if role in ROLES else None]:
            if cost[before] + price < new[after]:
                new[after], step[after] = cost[before] + price, (before, actions)
        cost = new
        back.append(step)
    return cost, back


def actions_to(back: list[list[tuple]], end: int) -> list[tuple]:
    """What to do with each turn so that the last state is ``end``."""
    out = []
    for step in reversed(back):
        end, actions = step[end]
        out.append(actions)
    return out[::-1]


def _last_cost(cost: np.ndarray) -> np.ndarray:
    """A conversation that doesn't end with an assistant turn has one inserted, or a pair after a system turn."""
    return cost + np.array([0, 2 * INSERT, INSERT, 0])


def render(roles: list[str | None], texts: list[str | None], start: int, end: int | None, last: bool) -> tuple[str, int, float]:
    """The repaired turns as text, how many turns changed, and the cost. Without ``end`` the cheapest end is taken."""
    cost, back = repair(roles, start)
    end = int(_last_cost(cost).argmin()) if end is None else end
    parts, edits = [], 0
    for text, actions in zip(texts, actions_to(back, end), strict=True):
        for action, state in actions:
            edits += action != "keep"
            if action == "merge":
                parts.append(f"\n{text or ''}")
            else:
                close = "<|end|>\n" if parts or start != START else ""
                parts.append(f"{close}<|{ROLES[state - 1]}|>\n{'' if action == 'insert' else text or ''}")
    total = float(cost[end])
    if last:
        missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(end, ())
        parts += [f"<|end|>\n<|{ROLES[state - 1]}|>\n" for state in missing] + ["<|end|>\n"]
        edits, total = edits + len(missing), total + INSERT * len(missing)
    return "".join(parts), edits, total


def formatted_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segment, n_turns, n_edits, cost, text) of every conversation.

    A conversation has one row unless its turn numbers span several segments; their texts in
    order are its rendering. Rows repeated in full count once. Turns with one number are
    ordered by role and text; those without a number come last, in the order of their hash.
    Null texts are empty; unknown and null roles take whatever role costs least.
    """
    late = F.lit(1 << 40) + F.xxhash64("role", "text").bitwiseAND(0xFFFFFF)
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), late).alias("turn"), F.lower(F.trim("role")).alias("role"), "text")
    rows = rows.withColumn("segment", F.floor(F.col("turn") / SEGMENT_TURNS))
    packed = rows.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    packed = cut_lineage(packed)

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: np.concatenate([repair(list(r), state)[0] for state in NEXT]))

    def borders(tables: pd.DataFrame) -> pd.DataFrame:
        """The states between a conversation's segments on the cheapest path."""
        tables = tables.sort_values("segment")
        cost, back = np.array([0, np.inf, np.inf, np.inf]), []
        for table in tables["costs"]:
            ways = cost[:, None] + np.array(table, float).reshape(4, 4)
            back.append(ways.argmin(0))
            cost = ways.min(0)
        state, states = int(_last_cost(cost).argmin()), []
        for came in reversed(back):
            states.append((int(came[state]), state))
            state = int(came[state])
        begin, end = zip(*reversed(states), strict=True)
        return pd.DataFrame({"conv_id": tables["conv_id"], "segment": tables["segment"], "begin": begin, "end": end, "last": np.arange(len(tables)) == len(tables) - 1})

    # Only conversations of several segments have borders to settle.
    several = packed.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("of"))
    tables = packed.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi").select("conv_id", "segment", costs(F.col("turns.role")).alias("costs"))
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, segment long"
    chosen = tables.groupBy("conv_id").applyInPandas(borders, f"{key}, begin int, end int, last boolean")

    @F.pandas_udf("text string, n_edits long, cost double")
    def written(roles: pd.Series, texts: pd.Series, begin: pd.Series, end: pd.Series, last: pd.Series) -> pd.DataFrame:
        ends = [None if e < 0 else e for e in end]
        made = [render(list(r), list(t), *state) for r, t, *state in zip(roles, texts, begin, ends, last, strict=True)]
        return pd.DataFrame(made, columns=["text", "n_edits", "cost"])

    same = [packed["conv_id"].eqNullSafe(chosen["conv_id"]), packed["segment"] == chosen["segment"]]
    rows = packed.join(chosen, same, "left").select(
        packed["conv_id"], packed["segment"], "turns", F.coalesce("begin", F.lit(START)).alias("begin"),
        F.coalesce("end", F.lit(-1)).alias("end"), F.coalesce("last", F.lit(True)).alias("last"),
    )
    made = written(F.col("turns.role"), F.col("turns.text"), "begin", "end", "last").alias("made")
    rows = rows.select("conv_id", "segment", F.size("turns").alias("n_turns"), made)
    return rows.select("conv_id", "segment", "n_turns", "made.n_edits", "made.cost", "made.text")
