"""The cheapest edits that make a chat conversation well-formed again.

A conversation is well-formed when an optional system turn is followed by pairs
of a user and an assistant turn. Turns can be kept, given another role, deleted
or inserted. Blank and repeated turns must go; keeping a truncated one costs
extra. The search is iterative-deepening A*: depth first in the alphabetical
order of the edits' initials, under a cost bound that rises to the next cost met.
States that failed are remembered with the budget they failed on. The first
accepted path is therefore the cheapest, and the first in the alphabet of those.

Long conversations are cut into stretches. A stretch is searched once for every
expectation it can begin and end with, and the results are joined from the end.
Two paths through a stretch that cost the same differ within it, so the joined
path is also the first of all. The work grows with the turns.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP_COST, REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 0, 3, 3, 4, 3
DELETE, INSERT, KEEP, REROLE = "DIKR"
# What the turns so far call for: anything, a user turn, or an assistant turn.
# A conversation may end at its start and after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_MAY_END = (START, AFTER_ASSISTANT)
_NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
_LEGAL_PAIRS = ("su", "ua", "au")
STRETCH = 10

_SPACE = r"\x20\x09-\x0D"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"


def _role_due(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _least_costs(turns: list[tuple[str, str]]) -> list[int]:
    """For every position, what the turns from there on cost at least.

    Besides the turns' own faults, two neighbours that cannot follow each other
    need an edit. Only pairs without a common turn are counted. An edit that
    deletes a truncated turn costs just 1 more than keeping it.
    """
    own, pairs = [0], [0, 0]
    later: list[tuple[str, str]] = []
    least = [0]
    for initial, fault in reversed(turns):
        own.append(own[-1] + (DELETE_COST if fault in (BLANK, DUPLICATE) else TRUNCATED_COST if fault == TRUNCATED else 0))
        if fault not in (BLANK, DUPLICATE):
            edit = 0
            if later and initial + later[-1][0] not in _LEGAL_PAIRS:
                edit = DELETE_COST - TRUNCATED_COST if TRUNCATED in (fault, later[-1][1]) else min(REROLE_COST, INSERT_COST)
            pairs.append(max(pairs[-1], edit + pairs[-2]))
            later.append((initial, fault))
        least.append(own[-1] + pairs[-1])
    return least[::-1]


def cheapest_edits(turns: list[tuple[str, str]], begin: int, ends: tuple[int, ...], last: bool) -> tuple[int, str, int] | None:
    """(cost, edits, end state) of the best way through ``turns``, pairs of role initial and fault.

    Only the ``last`` stretch may insert after its final turn. None if no way
    leads to one of the ``ends``.
    """
    if max(ends) <= AFTER_SYSTEM and begin > max(ends):
        return None
    n, least = len(turns), _least_costs(turns)
    if max(ends) <= AFTER_SYSTEM and not last:
        # Nothing but a system turn can be left.
        least = [DELETE_COST * max(0, n - i - (begin < max(ends))) for i in range(n + 1)]
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []
    above = math.inf

    def search(i: int, state: int, budget: int) -> int | None:
        """The end state if the turns from ``i`` on can be repaired within ``budget``."""
        nonlocal above
        if i == n and state in ends:
            return state
        if least[i] > budget:
            above = min(above, least[i] - budget)
            return None
        if failed.get((i, state), -1) >= budget:
            return None
        initial, fault = turns[i] if i < n else ("", "")
        due = _role_due(state)[0]
        steps = []
        if i < n:
            steps.append((DELETE, DELETE_COST, i + 1, state))
        if i < n or last:
            steps.append((INSERT, INSERT_COST, i, _NEXT[state, due]))
        if i < n and fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if (state, initial) in _NEXT:
                steps.append((KEEP, KEEP_COST + extra, i + 1, _NEXT[state, initial]))
            steps.append((REROLE, REROLE_COST + extra, i + 1, _NEXT[state, due]))
        for edit, cost, then, after in steps:
            if cost > budget:
                above = min(above, cost - budget)
                continue
            path.append(edit)
            end = search(then, after, budget - cost)
            if end is not None:
                return end
            path.pop()
        failed[i, state] = budget
        return None

    # Any stretch can be repaired by deleting all its turns and inserting a few, if its end can be reached at all.
    bound, most = least[0], DELETE_COST * n + 4 * INSERT_COST
    while bound <= most:
        failed.clear()
        above = math.inf
        end = search(0, begin, bound)
        if end is not None:
            return bound, "".join(path), end
        bound += above
    return None


def repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation."""
    starts = list(range(0, len(turns), STRETCH)) or [0]
    if len(starts) == 1:
        return cheapest_edits(turns, START, _MAY_END, True)[:2]
    # Per stretch and state before it: cost to the end, own edits, state after it.
    ways: list[dict[int, tuple[int, str, int]]] = []
    for start in reversed(starts):
        stretch, rest = turns[start:start + STRETCH], ways[-1] if ways else None
        here = {}
        for begin in range(4) if start else (START,):
            if rest is None:
                options = [cheapest_edits(stretch, begin, _MAY_END, True)]
            else:
                found = (cheapest_edits(stretch, begin, (end,), False) for end in rest)
                options = [(cost + rest[end][0], edits, end) for cost, edits, end in filter(None, found)]
            here[begin] = min(filter(None, options))
        ways.append(here)
    state, edits, total = START, [], ways[-1][START][0]
    for here in reversed(ways):
        _, own, state = here[state]
        edits.append(own)
    return total, "".join(edits)


def repaired_lines(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of every turn after the edits; ``rows`` are role and text in order."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        role = role if edit == KEEP else _role_due(state)
        state = _NEXT[state, role[:1]]
        yield f"{role}:{text}"


def _faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role's initial, digest and first fault of every turn.

    A duplicate has the role and text of an earlier turn. Turns are compared by
    digest, so no text is moved and repeated texts spread over the conversations.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
             .when(~F.col("text").rlike(f"[.!?][{_SPACE}]*\\z"), TRUNCATED).otherwise(SOUND))
    return (turns.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), _digest(), fault.alias("fault"))
            .withColumn("fault", F.when((F.col("fault") != BLANK) & (seen > 1), DUPLICATE).otherwise(F.col("fault"))))


def _digest() -> Column:
    return F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("digest")


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one partition, its rows one after another."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def judge_conversation(turns: Iterator[tuple[int | None, str, str]]) -> tuple:
    """``_COUNTS`` and the edits of a conversation, given as turn number, role initial and fault in order."""
    codes, numbers, first, before = [], 0, None, None
    for number, initial, fault in turns:
        codes.append((initial, fault))
        if number is not None and number != before:
            first = number if first is None else first
            numbers, before = numbers + 1, number
    faults = Counter(fault for _, fault in codes)
    illegal = sum(a[0] + b[0] not in _LEGAL_PAIRS for a, b in pairwise(codes))
    cost, edits = repair(codes)
    gaps = before - first + 1 - numbers if numbers else 0
    return gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, edits


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, cost, edits and a digest of the repaired turns.

    ``turns`` has conv_id, turn, role and text. Columns: conv_id, gaps, blank,
    duplicate, truncated, illegal (neighbours whose roles cannot follow each
    other), cost, edits (initials of delete, insert, keep and rerole) and
    repaired_sha256, over the lines ``role:text``. Turns go by number, NULL
    first, equal numbers by role; a NULL role or text reads as one space. Rows
    with a NULL conv_id are one conversation. Other columns play no part.

    Turns stream through the tasks. A conversation's texts are never held
    together, only a short code for each of its turns.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))
    id_type = rows.schema["conv_id"].dataType
    conv_id = ("conv_id", to_arrow_type(id_type))
    judged_schema = pa.schema([conv_id, *((name, pa.int64()) for name in _COUNTS), ("edits", pa.string())])
    final_schema = pa.schema([*judged_schema, ("repaired_sha256", pa.string())])
    as_text = lambda *last: ", ".join([f"conv_id {id_type.simpleString()}", *(f"{c} long" for c in _COUNTS), *(f"{c} string" for c in last)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, *judge_conversation(row[1:] for row in group)) for key, group in groupby(_rows(batches), itemgetter(0)))
        return _batches(found, judged_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for key, group in groupby(_rows(batches), itemgetter(0)):
                verdict = next(group)[3]
                sha = hashlib.sha256()
                for number, line in enumerate(repaired_lines(verdict["edits"], (row[1:3] for row in group))):
                    sha.update(("\n" if number else "").encode() + line.encode())
                yield key, *(verdict[name] for name in (*_COUNTS, "edits")), sha.hexdigest()
        return _batches(results(), final_schema)

    judged = (_in_order(_faults(rows), "turn", "initial", "digest").select("conv_id", "turn", "initial", "fault")
              .mapInArrow(judge, as_text("edits")))
    verdict = F.struct(*_COUNTS, "edits")
    # The verdict comes before the conversation's turns.
    heads = judged.select("conv_id", F.lit(0).alias("part"), verdict.alias("verdict"))
    texts = rows.select("conv_id", F.lit(1).alias("part"), "turn", F.left("role", F.lit(1)).alias("initial"), _digest(), "role", "text")
    return (_in_order(heads.unionByName(texts, allowMissingColumns=True), "part", "turn", "initial", "digest")
            .select("conv_id", "role", "text", "verdict").mapInArrow(digest, as_text("edits", "repaired_sha256")))
