"""Repair the order of chat turns at least cost and render conversations as training text.

A legal conversation may open with a system turn and then alternates user and assistant, user first.  Dynamic
programming over these states chooses for every turn whether it stays, joins the turn before, changes its role, or
needs an empty turn before it.  Long conversations are cut into parts: each part first yields its least cost between
any two states, a conversation's parts are chained through those small tables, and then all parts render at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table

PART_TURNS = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, MERGE_OTHER = 2, 3, 5, 6
FAR = 1 << 40


def moves(role: int) -> dict[tuple[int, int], tuple[int, str, int]]:
    """Cheapest way from state to state over a turn of ``role`` (START: unknown): cost, action, inserted role."""
    found: dict[tuple[int, int], tuple[int, str, int]] = {}

    def offer(state: int, after: int, cost: int, action: str, inserted: int = START) -> None:
        if cost < found.get((state, after), (FAR,))[0]:
            found[state, after] = (cost, action, inserted)

    for state, followers in FOLLOWERS.items():
        if state != START:
            offer(state, state, MERGE if role == state else MERGE_OTHER, "merge")
        for after in followers:
            offer(state, after, 0 if after == role else RELABEL, "keep" if after == role else "relabel")
            if role in FOLLOWERS[after]:
                offer(state, role, INSERT, "insert", after)
    return found


MOVES = [moves(role) for role in range(4)]
COSTS = np.full((4, 4, 4), FAR, np.int64)
for _role, _found in enumerate(MOVES):
    for (_state, _after), (_cost, _, _) in _found.items():
        COSTS[_role, _state, _after] = _cost


def role_codes(roles: list[str | None]) -> list[int]:
    """Known roles as states; anything else counts as unknown."""
    return [ROLES.index(r) if r in ROLES[1:] else START for r in roles]


def part_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a part from every state to every state."""
    total = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        total = np.minimum((total[:, :, None] + COSTS[role][None]).min(1), FAR)
    return total


def chain_parts(tables: list[list[int]]) -> list[tuple[int, int]]:
    """Entry and exit state of each part on the cheapest way through all of them; ties take the lowest state."""
    best, back = np.array([0, FAR, FAR, FAR]), []
    for table in tables:
        options = best[:, None] + np.array(table).reshape(4, 4)
        back.append(options.argmin(0))
        best = np.minimum(options.min(0), FAR)
    state, ways = int(best.argmin()), []
    for choice in reversed(back):
        ways.append((int(choice[state]), state))
        state = int(choice[state])
    return ways[::-1]


def repair(roles: list[int], entry: int, leave: int) -> list[tuple[int, str, int]]:
    """State after each turn, its action and the inserted role, on the cheapest way from ``entry`` to ``leave``."""
    best, back = np.where(np.arange(4) == entry, 0, FAR), []
    for role in roles:
        options = best[:, None] + COSTS[role]
        back.append(options.argmin(0))
        best = np.minimum(options.min(0), FAR)
    steps, state = [], leave
    for role, choice in zip(reversed(roles), reversed(back), strict=True):
        before = int(choice[state])
        _, action, inserted = MOVES[role][before, state]
        steps.append((state, action, inserted))
        state = before
    return steps[::-1]


def render(roles: list[int], texts: list[str | None], entry: int, leave: int, last: bool) -> tuple[str, int, int]:
    """One part's text, its number of turns and of changes.  A turn is closed by the next one, or at the end.

    Markers that occur in a message are broken up with a space, so a message cannot open or close a turn.
    """
    out, turns, changes, open_turn = [], 0, 0, entry != START

    def begin(role: int) -> None:
        nonlocal open_turn, turns
        out.append(("<|im_end|>\n" if open_turn else "") + f"<|im_start|>{ROLES[role]}\n")
        open_turn, turns = True, turns + 1

    for (state, action, inserted), text in zip(repair(roles, entry, leave), texts, strict=True):
        body = (text or "").replace("<|im_", "<| im_")
        changes += action != "keep"
        if action == "insert":
            begin(inserted)
        if action == "merge":
            out.append("\n" + body)
        else:
            begin(state)
            out.append(body)
    return "".join(out) + ("<|im_end|>\n" if last and open_turn else ""), turns, changes


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, text, n_turns, n_changes)`` from ``turns (conv_id, turn, role, text)``.

    A conversation's parts, in order, make up its text; those of up to 1000 turn numbers have one part.  Turns are
    taken by number, then role and text; a null number comes first.  A null text is an empty message; a null or
    unknown role is one to relabel or merge.  Repeated rows are turns of their own and merge.  Rows with a null
    conv_id form one conversation.
    """
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).cast("long")
    parts = (turns.select("conv_id", part.alias("part"), F.struct("turn", "role", "text").alias("entry"))
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("entry")).alias("entries")))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [part_costs(role_codes(roles)).ravel().tolist() for roles in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(tables, pa.list_(pa.int64()))],
                                             names=["conv_id", "part", "costs"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[{"part": p["part"], "first": a, "last": b, "final": i == len(row) - 1}
                     for i, (p, (a, b)) in enumerate(zip(row, chain_parts([p["costs"] for p in row]), strict=True))]
                    for row in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ways, pa.list_(pa.struct(
                [("part", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("final", pa.bool_())])))], names=["conv_id", "ways"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                done = [render(role_codes([e["role"] for e in r["entries"]]), [e["text"] for e in r["entries"]], r["first"], r["last"], r["final"])
                        for r in rows.to_pylist()]
                texts, counts, changes = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([rows.column("conv_id"), rows.column("part"), pa.array(texts, pa.string()),
                                                  pa.array(counts, pa.int64()), pa.array(changes, pa.int64())],
                                                 names=["conv_id", "part", "text", "n_turns", "n_changes"])

    kind = dict(turns.dtypes)["conv_id"]
    priced = parts.select("conv_id", "part", F.col("entries.role").alias("roles")).mapInArrow(price, f"conv_id {kind}, part long, costs array<long>")
    ways = (priced.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
            .mapInArrow(chain, f"conv_id {kind}, ways array<struct<part: long, first: int, last: int, final: boolean>>")
            .select(F.col("conv_id").alias("way_id"), F.inline("ways")).withColumnRenamed("part", "way_part"))
    joined = parts.join(ways, F.col("conv_id").eqNullSafe(F.col("way_id")) & (F.col("part") == F.col("way_part"))).drop("way_id", "way_part")
    return joined.mapInArrow(write, f"conv_id {kind}, part long, text string, n_turns long, n_changes long")


def formatted_chats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the ``conversations`` table, repaired and rendered."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
