"""Repair of conversations whose turns are missing, repeated, blank, cut short or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. What a repair costs depends only on each turn's role and fault, so a conversation is
a string over nine symbols. For a string, a matrix holds the cheapest edits that lead from each state
of the grammar to each other one, and the matrix of two strings in a row is their min-plus product.

Conversations have much in common. Re-Pair replaces the commonest pair of neighbouring symbols by a new
one, again and again, over many conversations at once; each new symbol's matrix is computed once, from
the two it stands for. A conversation is then the product of the few symbols left. Edits are kept as
ropes, which are joined without copying and spelled out only to settle ties.

Very long conversations are cut into blocks, so that no task needs one in memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import materialise
from quotestar.llm.workers import ship_library

KEEP, CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 0, 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# A turn's symbol is its role's initial and its fault: none, truncated, blank or duplicate.
FINE, TRUNCATED, BLANK, DUPLICATE = "-tbd"
# Rows with neighbouring places up to this many form a block.
BLOCK_BITS = 12
# A rule costs one matrix product and saves one wherever it is used.
LEAST_USES = 4

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def spelled(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += reversed(part)
    return "".join(parts)


def add_way(matrix: Matrix, states: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper way between two states, and of equally cheap ones the least edits as text.

    Cost follows from the letters, so of two equally cheap ways neither begins with the other, and the
    lesser one stays so whatever follows.
    """
    known = matrix.get(states)
    if known is None or cost < known[0] or cost == known[0] and spelled(edits) < spelled(known[1]):
        matrix[states] = cost, edits


def product(first: Matrix, second: Matrix) -> Matrix:
    found: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for (at, end), (further, more) in second.items():
            if at == middle:
                add_way(found, (start, end), cost + further, (edits, more))
    return found


def insertions() -> Matrix:
    """Inserting up to two turns; more would only lead back."""
    found: Matrix = {(state, state): (0, "") for state in range(4)}
    one = {(state, end): (INSERT, "I") for role in "ua" for state, end in NEXT[role].items()}
    for ways in (one, product(one, one)):
        for states, (cost, edits) in ways.items():
            add_way(found, states, cost, edits)
    return found


INSERTIONS = insertions()


def turn_matrix(initial: str, fault: str) -> Matrix:
    """All that can be done about one turn, after inserting turns before it."""
    found: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    if fault in (FINE, TRUNCATED):
        extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        for role in "ua":
            for state, end in NEXT[role].items():
                add_way(found, (state, end), CHANGE_ROLE + extra, "R")
        for state, end in NEXT.get(initial, {}).items():
            add_way(found, (state, end), KEEP + extra, "K")
    return product(INSERTIONS, found)


def pair_up(symbols: np.ndarray, fresh: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: the string with its commonest pairs replaced, and the pairs that new symbols stand for.

    New symbols are numbered from ``fresh``. Negative symbols part strings and are in no pair.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        within = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pairs = np.where(within, symbols[:-1] << 32 | symbols[1:], -1)
        kinds, counts = np.unique(pairs[within], return_counts=True)
        if not len(kinds) or counts.max() < LEAST_USES:
            break
        pair = int(kinds[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:  # of places in a row, which overlap, every other one
            heads = np.concatenate([[True], np.diff(at) > 1])
            since = np.arange(len(at)) - np.flatnonzero(heads)[np.cumsum(heads) - 1]
            at = at[since % 2 == 0]
        symbols[at] = fresh + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    return symbols, rules


def string_matrices(strings: list[str]) -> dict[str, list[Matrix]]:
    """For each distinct string of turns (two letters a turn), the matrices whose product is its own."""
    distinct = sorted(set(strings))
    turns = [[string[at : at + 2] for at in range(0, len(string), 2)] for string in distinct]
    letters = sorted({turn for string in turns for turn in string})
    numbers = {turn: number for number, turn in enumerate(letters)}
    joined = [number for string in turns for number in (*(numbers[turn] for turn in string), -1)]
    symbols, rules = pair_up(np.array(joined, np.int64), len(letters))
    matrices = [turn_matrix(*turn) for turn in letters]
    for first, second in rules:
        matrices.append(product(matrices[first], matrices[second]))
    ends = np.flatnonzero(symbols < 0)
    parts = np.split(symbols, ends + 1)[: len(distinct)]
    return {string: [matrices[n] for n in part[:-1]] for string, part in zip(distinct, parts, strict=True)}


def row_edits(turns: str, edits: str) -> list[str]:
    """What becomes of each turn: the roles of what is put in its place.

    ``u`` and ``a`` are inserted turns, ``U`` and ``A`` the turn with a new role, ``K`` the turn as it is.
    """
    found, state, at, pending = [], START, 0, ""
    for edit in edits:
        if edit in "IR":
            role = "a" if state == USER else "u"
            state = NEXT[role][state]
            pending += role.upper() if edit == "R" else role
        elif edit == "K":
            state = NEXT[turns[at]][state]
            pending += "K"
        if edit != "I":
            found.append(pending)
            at, pending = at + 2, ""
    found[-1] += pending
    return found


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "places array<long>, edits array<string>")


class Conversation:
    """A conversation as far as its blocks have come."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.ways = conv_id, {(START, START): (0, "")}
        self.turns, self.places = [], []
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0

    def add(self, block: dict, matrices: list[Matrix]) -> None:
        for matrix in matrices:
            self.ways = product(self.ways, matrix)
        self.ways = {states: (cost, spelled(edits)) for states, (cost, edits) in self.ways.items()}
        self.turns.append(block["turns"])
        self.places += range(block["place"], block["place"] + len(block["turns"]) // 2)
        if block["first_turn"] is not None:
            self.distinct_turns += block["distinct_turns"] - (block["first_turn"] == self.last_turn)
            self.first_turn = block["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = block["last_turn"]

    def report(self) -> dict:
        whole: Matrix = {}
        for (_, end), (cost, edits) in product(self.ways, INSERTIONS).items():
            if end in (START, ASSISTANT):
                add_way(whole, (START, START), cost, edits)
        cost, audit = whole[START, START]
        turns, audit = "".join(self.turns), spelled(audit)
        initials, faults = turns[::2], Counter(turns[1::2])
        steps = Counter(zip(initials, initials[1:]))
        span = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1
        return {
            "conv_id": self.conv_id, "gaps": span - self.distinct_turns, "blank": faults[BLANK],
            "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED],
            "illegal": len(initials) - 1 - steps["s", "u"] - steps["u", "a"] - steps["a", "u"],
            "cost": cost, "audit": audit, "places": self.places, "edits": row_edits(turns, audit),
        }


def repair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks in order of conversations and places become one report per conversation."""
    kind = pa.schema([(name, pa.int64()) for name in REPORT.replace(" long", "").split(", ")[:7]] + [
        ("audit", pa.string()), ("places", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
    current = None
    for batch in batches:
        blocks, reports = batch.to_pylist(), []
        matrices = string_matrices([block["turns"] for block in blocks])
        for block in blocks:
            if current is None or block["conv_id"] != current.conv_id:
                if current:
                    reports.append(current.report())
                current = Conversation(block["conv_id"])
            current.add(block, matrices[block["turns"]])
        yield pa.RecordBatch.from_pylist(reports, kind)
    if current:
        yield pa.RecordBatch.from_pylist([current.report()], kind)


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns with a ``place`` that rises in their order within each conversation.

    They are written before they are used, as places could differ when computed again.
    """
    texts = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return materialise(ordered.withColumn("place", F.monotonically_increasing_id()))


def repair_reports(placed: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what to do about it.

    Besides the counts, ``cost`` and ``audit`` of :func:`repair_conversations`, each row holds the
    ``places`` of the conversation's turns and the ``edits`` to each.
    """
    ship_library(placed.sparkSession)
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    same = F.sha2(F.concat(F.length("role"), F.lit(" "), "role", "text"), 256)
    slim = placed.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), last.alias("last"),
                         same.alias("same"))
    first = slim.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(FINE))
    initial = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-")
    letters = slim.join(first, "place", "left").select("conv_id", "turn", "place", F.concat(initial, fault).alias("letters"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "letters")))
    blocks = letters.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("place"), F.array_join(F.transform(in_order, lambda row: row["letters"]), "").alias("turns"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).cast("long").alias("distinct_turns"))
    dealt = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return materialise(dealt.mapInArrow(repair_blocks, REPORT))


def repaired_turns(placed: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of all conversations once repaired: ``conv_id``, ``place``, ``part``, ``role`` and ``text``.

    Turns are in order of ``place`` and ``part``; inserted ones share the place of the turn beside them.
    """
    edits = reports.select(F.explode(F.arrays_zip("places", "edits")).alias("row"))
    edits = edits.select(F.col("row.places").alias("place"), F.col("row.edits").alias("edits")).where("edits <> ''")
    parts = placed.join(edits, "place").select("*", F.posexplode(F.split("edits", "(?<=.)(?=.)")).alias("part", "edit"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return parts.select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of its ``role:text`` lines joined by line feeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield digests(done)
        if digest:
            yield digests([(current, digest.hexdigest())])

    def digests(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        columns = [pa.array([row[0] for row in done], pa.int64()), pa.array([row[1] for row in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "repaired_sha256"])

    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return dealt.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken
    by ``turn`` (nulls first), equal ones by role and text. A null role or text is one space, and all null
    ``conv_id`` values are one conversation. Returned are

    * ``gaps``: numbers missing between the first and the last ``turn``;
    * ``blank``, ``duplicate`` (same role and text as an earlier turn), ``truncated`` (no final ``.!?``):
      turns by their first fault, and ``illegal``: neighbours whose roles may not follow one another;
    * ``cost`` and ``audit``: the cheapest edits that make the conversation sound, as letters in order: Keep,
      Rerole, Delete, Insert; of equally cheap ones the least text. Blank and duplicate turns must go;
    * ``repaired_sha256`` of the repaired ``role:text`` lines.

    Conversations of ``conv_ids`` without a turn are reported with zeros and empty texts.
    """
    placed = placed_turns(turns)
    reports = repair_reports(placed)
    known = reports.select("conv_id") if conv_ids is None else conv_ids.select("conv_id").union(reports.select("conv_id"))
    known = known.distinct().withColumnRenamed("conv_id", "id")
    digests = turn_digests(repaired_turns(placed, reports)).withColumnRenamed("conv_id", "digest_id")
    joined = known.join(reports.drop("places", "edits"), F.col("id").eqNullSafe(F.col("conv_id")), "left")
    joined = joined.join(digests, F.col("id").eqNullSafe(F.col("digest_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        F.col("id").alias("conv_id"), *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
