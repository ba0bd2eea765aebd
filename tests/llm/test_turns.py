"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from quotestar.llm import turns

BLANKS = " \t\n\v\f\r"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def expected_repair(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = "", set()
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    found = cheapest(rows, faults)
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *found


def cheapest(rows: list[tuple], faults: str) -> tuple[int, str, str]:
    """Try edits in order of their cost, then as text."""
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(ways)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, state) in done:
            continue
        done.add((at, state))

        def put(letter: str, price: int, role: str, line: str, used: int) -> None:
            if (state, role[:1]) in STEPS:
                heapq.heappush(ways, (cost + price, audit + letter, at + used, STEPS[state, role[:1]], (*lines, line)))

        for role in ("user", "assistant"):
            put("I", 5, role, f"{role}:", 0)
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(ways, (cost + 2, audit + "D", at + 1, state, lines))
            if faults[at] in "-t":
                extra = 5 * (faults[at] == "t")
                put("K", extra, own, f"{own}:{text}", 1)
                for role in ("user", "assistant"):
                    put("R", 1 + extra, role, f"{role}:{text}", 1)


def made_up_conversations(seed: int) -> dict[int | None, list[tuple]]:
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", None, "Ünder. ", "x.\x85", "a\nb."]
    found = {}
    for conv_id in (None, *range(150)):
        shuffled = [(draw.choice([None, n, n, n, n + 1]), draw.choice(roles), draw.choice(texts))
                    for n in range(draw.choice([1, 2, 3, 5, 9]))]
        orderly = [(n, roles[n % 2], f"Turn {n}{draw.choice('....,')}") for n in range(draw.randint(1, 12))]
        found[conv_id] = shuffled if draw.random() < 0.6 else orderly
    return found


@pytest.mark.parametrize("block_bits", [12, 1])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(turns, "BLOCK_BITS", block_bits)
    conversations = made_up_conversations(4)
    rows = [(conv_id, *row, 1) for conv_id, some in conversations.items() for row in some]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").repartition(4)
    asked = table.select("conv_id").union(spark.createDataFrame([(-1,)], "conv_id long"))
    found = turns.repair_conversations(table, asked).collect()
    expected = {conv_id: expected_repair(some) for conv_id, some in conversations.items()}
    expected[-1] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {row["conv_id"]: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = spark.range(9001).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    (row,) = turns.repair_conversations(rows).collect()
    assert (row["cost"], row["audit"]) == (2, "K" * 9000 + "D")
    assert turns.repair_conversations(rows.limit(0)).collect() == []
