"""Repairs the turns of conversations by weighted interval parsing.

A well-formed conversation is an optional system turn, then user and assistant turns in
pairs, or nothing at all. Each span of turns is parsed under a grammar whose nonterminals say
"these edits lead from one point of such a conversation to another", and keeps the cheapest
edits for each. Parsing goes from single turns up to the whole conversation.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE, SENTENCE_ENDS = " \t\n\v\f\r", (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
#: Cost of each edit; keeping or relabelling a turn that breaks off costs TRUNCATED more.
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATED = 1

START, SYSTEM, ASKED, ANSWERED = range(4)
#: Where a turn leads, by its role's initial; a conversation may end at START or ANSWERED.
STEPS = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: Rules of the grammar in Chomsky normal form: (a, c) becomes (a, b) and (b, c).
RULES = tuple(itertools.product(range(4), repeat=3))

#: The cheapest (cost, edits) of a span for each pair of points. Equally cheap edits of a span never
#: begin with one another, so the first in ASCII order stays first whatever follows.
Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for between, edits in options:
        if between not in cell or edits < cell[between]:
            cell[between] = edits
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    return _least(((a, c), (left[a, b][0] + right[b, c][0], left[a, b][1] + right[b, c][1]))
                  for a, b, c in RULES if (a, b) in left and (b, c) in right)


def _insertions() -> Cell:
    """What inserted turns alone can reach, over any number of them."""
    none = {(point, point): (0, "") for point in range(4)}
    one = {(a, b): (COSTS["I"], "I") for (a, role), b in STEPS.items() if role in ROLES}
    cell: Cell = {}
    while (wider := _least(itertools.chain(none.items(), one.items(), combine(cell, cell).items()))) != cell:
        cell = wider
    return cell


INSERTIONS = _insertions()


@functools.cache
def turn_cell(kind: str) -> Cell:
    """The cell of one turn, with insertions before and after it. ``kind`` is the initial of its
    role, in upper case if the turn breaks off, or ``-`` if the turn has to go."""
    extra = TRUNCATED if kind.isupper() else 0
    edits = [((point, point), (COSTS["D"], "D")) for point in range(4)]
    for (a, role), b in STEPS.items() if kind != "-" else ():
        if role == kind.lower():
            edits.append(((a, b), (COSTS["K"] + extra, "K")))
        if role in ROLES:
            edits.append(((a, b), (COSTS["R"] + extra, "R")))
    return combine(combine(INSERTIONS, _least(iter(edits))), INSERTIONS)


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and edits that repair turns of these kinds; of equally cheap ones, the first in ASCII order.

    Every split of a span gives the same best cell, since the grammar has a nonterminal for
    each pair of points. So neighbouring spans are combined two by two, and the number of
    steps grows with the turns, not with their cube.
    """
    spans = [turn_cell(kind) for kind in kinds]
    while len(spans) > 1:
        spans = [combine(*pair) if len(pair) == 2 else pair[0] for pair in itertools.batched(spans, 2)]
    return min(spans[0][START, end] for end in (START, ANSWERED) if (START, end) in spans[0]) if spans else (0, "")


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``edits`` make of ``turns``: K keep, R give the role that is due,
    D delete, I insert an empty turn of the role that is due."""
    rest, point, repaired = iter(turns), START, []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        initial = role[0] if edit == "K" else "a" if point == ASKED else "u"
        repaired.append((role if edit == "K" else ROLES[initial], text))
        point = STEPS[point, initial]
    return repaired


def repair(turns: Sequence[tuple[int | None, str, str]]) -> tuple:
    """Faults, cost, edits and repaired turns of one conversation's (turn, role, text) rows."""
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        words = text.rstrip(SPACE)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if not words.endswith(SENTENCE_ENDS) else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        kind = role[:1] if role[:1] in ("s", "u", "a") else "o"
        kinds.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in itertools.pairwise(initials))
    cost, edits = cheapest_edits("".join(kinds))
    repaired = [{"role": r, "text": t} for r, t in apply_edits([t[1:] for t in turns], edits)]
    return (gaps, *faults.values(), illegal, cost, edits, repaired)


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
REPAIRS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired array<struct<role: string, text: string>>")


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and the repaired turns.

    The rows of a conversation are taken by turn number, those without one first, and then by
    role and text. ``gaps`` counts turn numbers missing inside the range. Each turn counts for
    its first fault: ``blank``; ``duplicate`` (an earlier turn has its role and text);
    ``truncated`` (it ends without ``.``, ``!`` or ``?``). ``illegal`` counts neighbours that can't
    follow each other. ``audit`` has a letter per edit, as in :func:`apply_edits`; blank and
    duplicate turns are always deleted.

    The rows are shuffled once and sorted within their partition, so a task reads one
    conversation after the other and holds a single one, whose repaired turns are one value
    of the result. A null role or text is an empty one, rows with a null id are one
    conversation, other columns are ignored, and an empty table gives no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list, ids: pa.DataType) -> pa.RecordBatch:
            conversations, values = zip(*found)
            columns = list(zip(*(repair(turns) for turns in values)))
            return pa.RecordBatch.from_arrays(
                [pa.array(conversations, ids), *[pa.array(c, pa.int64()) for c in columns[:6]],
                 pa.array(columns[6], pa.string()), pa.array(columns[7], TURNS)],
                names=[id_col, *[c.split()[0] for c in REPAIRS.split(", ")[:7]], "repaired"])

        last, turns, ids = None, [], pa.null()
        for batch in batches:
            ended, ids = [], batch.schema.field(0).type
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conversation != last:
                    ended.append((last, turns))
                    turns = []
                last = conversation
                turns.append((turn, role or "", text or ""))
            if ended:
                yield result(ended, ids)
        if turns:
            yield result([(last, turns)], ids)

    columns = [F.col(c) for c in (id_col, turn_col, role_col, text_col)]
    in_order = rows.select(*columns).repartition(id_col).sortWithinPartitions(*columns)
    return in_order.mapInArrow(scan, f"`{id_col}` {id_type}, {REPAIRS}")
