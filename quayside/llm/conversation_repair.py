"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn is one symbol made of its role and its fault. The cost of repairing
what follows a turn is a vector over four states, and every symbol moves that vector by a
min-plus matrix. Equal consecutive symbols are one run, advanced through cached binary powers
of its matrix. Conversations are worked in pieces of at most 4096 turns: the pieces' matrices
give the costs at every cut, then each piece unrolls its choices on its own, and a last pass
follows the state from piece to piece. So a conversation of any length is spread over tasks;
only its final text, where one is wanted whole, passes through one task as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, groupby, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.ordering import numbered
from quayside.llm.row_streams import stream_rows

PIECE_BITS = 12
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# States: nothing said yet, after the system's, a user's and an assistant's turn.
STATES = range(4)
EXPECTED = "uuau"                       # whom an inserted or changed turn is given to, by state
THEN = (2, 2, 3, 2)                     # the state after that turn
KEPT = {(0, "s"): 1} | {(state, EXPECTED[state]): THEN[state] for state in STATES}
AT_END = (0, 4, 2, 0)                   # cost of ending in each state: missing turns are inserted
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40

Matrix = tuple[tuple[int, ...], ...]


def times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def before(a: Matrix, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a step from those after it."""
    return tuple(min(x + y for x, y in zip(row, after)) for row in a)


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as (edit and new role, cost, next state), in the order in which ties are settled.

    Symbols: ``b`` a blank turn, ``d`` a duplicate; else the role's initial (``x`` for any other), in capitals if truncated.
    """
    yield "D-", DELETE, state
    if symbol not in "bd":
        fault = TRUNCATED if symbol.isupper() else 0
        if (state, symbol.lower()) in KEPT:
            yield "K" + symbol.lower(), fault, KEPT[state, symbol.lower()]
        yield "R" + EXPECTED[state], REROLE + fault, THEN[state]


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> Matrix:
    """The matrix of 2**k turns with this symbol, insertions before each included."""
    if k:
        return times(power(symbol, k - 1), power(symbol, k - 1))
    turn = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        for _, cost, then in choices(symbol, state):
            turn[state][then] = min(turn[state][then], cost)
    rows = []
    for state in STATES:
        best, spent = turn[state], 0
        for _ in range(3):  # a fourth insertion would come back to a state already seen
            state, spent = THEN[state], spent + INSERT
            best = [min(x, spent + y) for x, y in zip(best, turn[state])]
        rows.append(tuple(best))
    return tuple(rows)


@lru_cache(maxsize=1 << 14)
def piece_matrix(symbols: str) -> Matrix:
    """The matrix of consecutive turns, run by run."""
    parts = []
    for symbol, run in groupby(symbols):
        length = len(list(run))
        parts += [power(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    return reduce(times, parts)


@lru_cache(maxsize=1 << 14)
def unrolled(symbols: str, after: tuple[int, ...], last: bool) -> tuple[list[str], list[int]]:
    """For each state before a piece: the cheapest edits of its turns, the ASCII-least of equal ones, and the state behind it.

    Edits of one turn are joined, turns are separated by spaces; ``last`` says that the conversation ends here.
    """
    runs, costs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)], [after]
    for symbol, length in reversed(runs):
        costs += list(accumulate(repeat(power(symbol, 0), length), lambda known, step: before(step, known), initial=costs[-1]))[1:]
    costs.reverse()
    edits, ends = [], []
    for state in STATES:
        turns = []
        for symbol, cost, behind in zip(symbols, costs, costs[1:]):
            turn, done = "", False
            while not done:
                options = [(edit, then, True) for edit, paid, then in choices(symbol, state) if paid + behind[then] == cost[state]]
                if INSERT + cost[THEN[state]] == cost[state]:
                    options.append(("I" + EXPECTED[state], THEN[state], False))
                edit, state, done = min(options)
                turn += edit
            turns.append(turn)
        while last and AT_END[state]:
            turns[-1] += "I" + EXPECTED[state]
            state = THEN[state]
        edits.append(" ".join(turns))
        ends.append(state)
    return edits, ends


def costs_after(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Pieces of a conversation from its last to its first, with the costs behind each relative to the least."""
    current, after = object(), AT_END
    for conversation, first, symbols, matrix in pieces:
        last = conversation != current
        if last:
            current, after = conversation, AT_END
        yield conversation, first, symbols, [cost - min(after) for cost in after], last
        after = before([matrix[i:i + 4] for i in range(0, 16, 4)], after)


def followed(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Pieces in order, with the edits for the state in which each is reached."""
    current, state = object(), 0
    for conversation, first, symbols, edits, ends in pieces:
        if conversation != current:
            current, state = conversation, 0
        yield conversation, first, symbols, edits[state]
        state = ends[state]


def placed_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conversation, turn, role, text, digest, place)``: turns numbered by conversation, turn, role and text."""
    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    return numbered(rows.withColumn("digest", F.sha2("text", 256)), ["conversation", "turn", "role", "digest"])


def turn_symbols(placed: DataFrame) -> DataFrame:
    """``(conversation, place, symbol)`` for each turn; the first turn of a role and text in a conversation is no duplicate."""
    firsts = placed.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (F.when(F.col("end") == "", "b").when(F.col("new").isNull(), "d")
               .when(F.col("end").isin(".", "!", "?"), F.col("known")).otherwise(F.upper("known")))
    marks = placed.select("conversation", "place", end.alias("end"), known.alias("known"))
    return marks.join(firsts, "place", "left").select("conversation", "place", symbol.alias("symbol"))


def piece_edits(symbols: DataFrame) -> DataFrame:
    """``(conversation, place, symbols, edits)`` for each piece, ``place`` being that of its first turn."""
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda turn: turn.symbol)  # 4096 at most
    pieces = (symbols.groupBy("conversation", F.shiftright("place", PIECE_BITS).alias("piece"))
                     .agg(F.min("place").alias("place"), F.array_join(in_order, "").alias("symbols"))
                     .select("conversation", "place", "symbols"))
    numbers = T.ArrayType(T.IntegerType())
    schema = lambda *more: T.StructType([*pieces.schema.fields, *(T.StructField(name, kind) for name, kind in more)])
    measured = stream_rows(pieces, lambda rows: ((*row, sum(piece_matrix(row[2]), ())) for row in rows),
                           schema(("matrix", T.ArrayType(T.LongType()))))
    costed = stream_rows(measured.repartition("conversation").sortWithinPartitions("conversation", F.desc("place")), costs_after,
                         schema(("after", numbers), ("last", T.BooleanType())))
    chosen = stream_rows(costed.repartition("place"), lambda rows: ((*row[:3], *unrolled(row[2], tuple(row[3]), row[4])) for row in rows),
                         schema(("edits", T.ArrayType(T.StringType())), ("ends", numbers)))
    return stream_rows(chosen.repartition("conversation").sortWithinPartitions("conversation", "place"), followed,
                       schema(("edits", T.StringType())))


def edited_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """Turns by conversation and in order; before those of a piece stands a row with its symbols and edits."""
    placed = placed_turns(turns, *columns)
    edits = piece_edits(turn_symbols(placed))
    headed = placed.select("conversation", "place", "turn", "role", "text", F.lit(None).cast("string").alias("edits")).unionByName(
        edits.select("conversation", "place", F.lit(None).cast(placed.schema["turn"].dataType).alias("turn"),
                     F.lit(None).cast("string").alias("role"), F.col("symbols").alias("text"), "edits"))
    return headed.repartition("conversation").sortWithinPartitions("conversation", "place", F.col("edits").isNull())


def with_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, turn, role, text, symbol, edits) for each turn of ``edited_turns``."""
    piece: Iterator = iter(())
    for conversation, _, turn, role, text, edits in rows:
        if edits is None:
            yield conversation, turn, role, text, *next(piece)
        else:
            piece = zip(text, edits.split(" "))


def new_turns(role: str, text: str, edits: str) -> Iterator[tuple[str, str | None, str | None]]:
    """(edit, role, text) for each edit of a turn; a deleted turn has neither."""
    for edit, initial in zip(edits[::2], edits[1::2]):
        yield {"D": (edit, None, None), "K": (edit, role, text)}.get(edit) or (edit, ROLES[initial], text if edit == "R" else "")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per edit: ``conv_col, line, edit, turn, role, text``, the repaired conversations and their audit in one.

    ``edit`` is K (kept), R (given to the other role), I (an empty turn put in) or D (deleted);
    ``line`` numbers the turns of the repaired conversation from 0 and is null, like role and text,
    where a turn was deleted. Turns are taken by ``turn_col``, nulls first, then by role and text.
    Blank turns and those whose role and text came before are always deleted. Null roles and texts
    count as one space; a null conversation id is a conversation of its own. Repeated rows are
    duplicates. An empty table gives an empty result.
    """
    rows = edited_turns(turns, conv_col, turn_col, role_col, text_col)

    def lines(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(with_edits(parts), key=lambda row: row[0]):
            line = 0
            for _, turn, role, text, _, edits in group:
                for edit, new_role, new_text in new_turns(role, text, edits):
                    yield conversation, None if edit == "D" else line, edit, None if edit == "I" else turn, new_role, new_text
                    line += edit != "D"

    return stream_rows(rows, lines, T.StructType([
        T.StructField(conv_col, rows.schema["conversation"].dataType), T.StructField("line", T.LongType()), T.StructField("edit", T.StringType()),
        T.StructField("turn", rows.schema["turn"].dataType), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def report(conversation: object, turns: Iterator[tuple]) -> tuple:
    """Counts of a conversation's faults, the cost and initials of its edits, and the digest of its repaired text."""
    counts, audit, digest, empty = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), True
    first = previous = None
    said = None
    for _, turn, role, text, symbol, edits in turns:
        if turn is not None:
            if previous is None:
                first = turn
            counts["gaps"] += 0 if turn == previous else 1  # distinct turns so far
            previous = turn
        counts["blank"] += symbol == "b"
        counts["duplicate"] += symbol == "d"
        counts["truncated"] += symbol.isupper()
        counts["illegal"] += said is not None and said + role[:1] not in ("su", "ua", "au")
        said = role[:1]
        for edit, new_role, new_text in new_turns(role, text, edits):
            audit.append(edit)
            counts["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (symbol.isupper() and edit in "KR")
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{new_role}:{new_text}".encode())
                empty = False
    counts["gaps"] = 0 if first is None else previous - first + 1 - counts["gaps"]
    return conversation, *counts.values(), "".join(audit), digest.hexdigest()


def conversation_reports(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts the whole turn numbers missing between the least and the greatest; ``illegal``
    the neighbours, before repair, whose roles may not follow each other; each turn has one fault at
    most, in the order of the columns. ``audit`` has the initials of all edits in order and
    ``repaired_sha256`` the digest of the lines ``role:text``. See ``repair_conversations`` for
    nulls, ties and repeated rows.
    """
    rows = edited_turns(turns, conv_col, turn_col, role_col, text_col)
    schema = T.StructType([T.StructField(conv_col, rows.schema["conversation"].dataType), *(T.StructField(name, T.LongType()) for name in COUNTS),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return stream_rows(rows, lambda parts: (report(*group) for group in groupby(with_edits(parts), key=lambda row: row[0])), schema)
