"""Repair of conversations whose turns are missing, doubled, cut off or in the wrong roles.

A repaired conversation follows the role grammar::

    conversation -> nothing | turns | system turns
    turns        -> user assistant | turns user assistant

A generalised LR parser reads the rows of a conversation in order. At each row
it may keep it, give it another role, delete it, or insert an empty turn before
it, each at a price. All parses go on side by side; those whose stacks have the
same top can only end alike, so of them the cheapest goes on.
"""

from __future__ import annotations

import hashlib
from collections import deque
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.session import ship_package

# The automaton of the grammar: state and role initial to the next state; symbols that a rule's end takes off the
# stack; the state after a rule, by the state below it; and the states in which a conversation may end.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
REDUCE = {3: 2, 7: 3}
GOTO = {0: 4, 1: 5}
ENDS = {0, 4, 5}

NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
SETTLE_ROWS = 256
OUT_ROWS = 4096

EDITS = ("conv_id long, step long, edit string, turn long, role string, text string, fault string, "
         "illegal boolean, cost long")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


@lru_cache(maxsize=None)
def push(stack: tuple[int, ...], initial: str) -> tuple[int, ...] | None:
    """The stack after a turn of this role, or None where the grammar allows none."""
    state = SHIFT.get((stack[-1], initial))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCE:
        stack = stack[:-REDUCE[state]]
        stack = (*stack, GOTO[stack[-1]])
    return stack


def _offer(heads: dict, cost: int, edits: str, stack: tuple[int, ...] | None) -> bool:
    """Let a parse go on unless another with the same stack top is cheaper, or as cheap and first by its edits."""
    if stack is None or (stack[-1] in heads and heads[stack[-1]][:2] <= (cost, edits)):
        return False
    heads[stack[-1]] = (cost, edits, stack)
    return True


def _with_inserts(heads: dict) -> dict:
    todo = list(heads.values())
    while todo:
        cost, edits, stack = todo.pop()
        for initial in NAMES:
            grown = push(stack, initial)
            if _offer(heads, cost + INSERT_COST, edits + "I", grown):
                todo.append(heads[grown[-1]])
    return heads


class Repair:
    """The repair of one conversation, fed row by row: (turn, role, text, fault, illegal)."""

    def __init__(self):
        self.heads = {0: (0, "", (0,))}
        self.stack, self.rows = (0,), deque()

    def add(self, row: tuple) -> list[tuple]:
        """Take the next row; returns the edits that are certain by now."""
        _, role, _, fault, _ = row
        after: dict = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for cost, edits, stack in _with_inserts(self.heads).values():
            _offer(after, cost + DELETE_COST, edits + "D", stack)
            if fault not in (BLANK, DUPLICATE):
                _offer(after, cost + extra, edits + "K", push(stack, role[:1]))
                for initial in NAMES:
                    if initial != role[:1]:
                        _offer(after, cost + extra + REROLE_COST, edits + "R", push(stack, initial))
        self.heads = after
        self.rows.append(row)
        return self._settle() if len(self.rows) % SETTLE_ROWS == 0 else []

    def end(self) -> list[tuple]:
        """The remaining edits of the cheapest parse that ends a conversation."""
        best = min(head for top, head in _with_inserts(self.heads).items() if top in ENDS)
        self.heads = {best[2][-1]: best}
        return self._settle()

    def _settle(self) -> list[tuple]:
        """Apply the edits that all parses share, so that a long conversation isn't held in memory."""
        shared = commonprefix([edits for _, edits, _ in self.heads.values()])
        self.heads = {top: (cost, edits[len(shared):], stack) for top, (cost, edits, stack) in self.heads.items()}
        done = []
        for edit in shared:
            turn, role, text, fault, illegal = (None, "", "", None, None) if edit == "I" else self.rows.popleft()
            if edit in "IR":
                role = next(name for initial, name in NAMES.items() if push(self.stack, initial) and initial != role[:1])
            if edit != "D":
                self.stack = push(self.stack, role[:1])
            cost = {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
            cost += TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0
            done.append((edit, turn, role, text, fault, illegal, cost))
        return done


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) follow the grammar.

    Rows are read by turn, nulls first; rows of equal turn by role, then text. A null
    role or text counts as empty. Returns a row per edit, those of a conversation
    together and in order: step (from 0); edit: K keeps a row, R gives it another
    role, D deletes it, I inserts an empty turn; turn, role and text, as they are
    after the edit (D: as they were); fault: blank, duplicate (role and text were
    there before), truncated (no sentence end) or null; illegal: the row may not
    follow the one before it in the input; and cost. The repaired conversation is
    its edits without D. Blank and duplicate rows are always deleted. Of equally
    cheap repairs the one whose edits come first by letter is taken. Rows with a
    null conv_id form one conversation; an empty table gives no rows; other
    columns are not read.

    Each conversation is streamed through one task, and sorts can spill, so a very long one is never held in memory.
    """
    ship_package(turns.sparkSession)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    marked = rows.withColumn("_copy", copy).withColumn(
        "fault", F.when(last == "", BLANK).when(F.col("_copy") > 1, DUPLICATE).when(~last.isin(*".!?"), TRUNCATED))
    schema = _arrow_schema(EDITS)

    def repair(batches):
        now, state, before, step, out = None, None, None, 0, []

        def put(edits):
            nonlocal step
            for edit, turn, role, text, fault, illegal, cost in edits:
                out.append((now, step, edit, turn, role, text, fault, illegal, cost))
                step += 1

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != now:
                    if state is not None:
                        put(state.end())
                    now, state, before, step = conv_id, Repair(), None, 0
                illegal = before is not None and before + role[:1] not in LEGAL_PAIRS
                before = role[:1]
                put(state.add((turn, role, text, fault, illegal)))
                if len(out) >= OUT_ROWS:
                    yield _batch(out, schema)
                    out = []
        if state is not None:
            put(state.end())
        yield _batch(out, schema)

    return (marked.sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "role", "text", "fault")
            .mapInArrow(repair, EDITS))


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """A row per conversation of ``repair_conversations``' result, which must come as that function returns it.

    gaps counts the turn numbers missing between the first and the last; blank,
    duplicate, truncated and illegal count such rows of the input; audit joins the
    edits; repaired_sha256 is the digest of the repaired ``role:text`` lines.
    """
    schema = _arrow_schema(SUMMARY)

    def summarize(batches):
        now, started, digest, audit, sums, lines, turns, out = None, False, None, [], {}, 0, (None, None, 0), []

        def close():
            low, high, distinct = turns
            out.append((now, high - low + 1 - distinct if distinct else 0, sums[BLANK], sums[DUPLICATE], sums[TRUNCATED],
                        sums["illegal"], sums["cost"], "".join(audit), digest.hexdigest()))

        for batch in batches:
            for conv_id, _, edit, turn, role, text, fault, illegal, cost in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not started or conv_id != now:
                    if started:
                        close()
                    now, started, digest, audit, lines, turns = conv_id, True, hashlib.sha256(), [], 0, (None, None, 0)
                    sums = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
                audit.append(edit)
                sums["cost"] += cost
                sums["illegal"] += bool(illegal)
                if fault:
                    sums[fault] += 1
                if turn is not None and turn != turns[1]:
                    turns = (turn if turns[0] is None else turns[0], turn, turns[2] + 1)
                if edit != "D":
                    digest.update((("\n" if lines else "") + f"{role}:{text}").encode())
                    lines += 1
            if len(out) >= OUT_ROWS:
                yield _batch(out, schema)
                out = []
        if started:
            close()
        yield _batch(out, schema)

    return edits.mapInArrow(summarize, SUMMARY)
