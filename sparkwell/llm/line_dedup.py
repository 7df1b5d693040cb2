"""Removes passages that an earlier document already holds, by aligning documents word by word."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.storage import stored

#: Bytes between ASCII white space, as ``bytes.split`` finds them.
WORD = re.compile(rb"\S+")


def anchors(a: Sequence[int], b: Sequence[int], lo: tuple[int, int], hi: tuple[int, int]) -> list[tuple[int, int]]:
    """Patience anchors of ``a[lo:hi]`` and ``b[lo:hi]``: lines that occur once in each, the
    longest series of them that keeps its order in both. Where there are none, the first
    occurrence of a line in one is matched with the first in the other, and so on."""
    def places(seq: Sequence[int], start: int, stop: int) -> dict[int, list[int]]:
        at: dict[int, list[int]] = {}
        for i in range(start, stop):
            at.setdefault(seq[i], []).append(i)
        return at

    here, there = places(a, lo[0], hi[0]), places(b, lo[1], hi[1])
    common = [(at, there[line]) for line, at in here.items() if line in there]
    found = sorted((i[0], j[0]) for i, j in common if len(i) == len(j) == 1) or sorted(
        pair for i, j in common for pair in zip(i, j))
    tails: list[int] = []
    chain: list[tuple[int, int, int]] = []  # position in a, in b, index of the one before it in its series
    at: list[int] = []
    for i, j in found:
        k = bisect_left(tails, j)
        chain.append((i, j, at[k - 1] if k else -1))
        tails[k:k + 1], at[k:k + 1] = [j], [len(chain) - 1]
    series, k = [], at[-1] if at else -1
    while k >= 0:
        series.append(chain[k][:2])
        k = chain[k][2]
    return series[::-1]


def aligned(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of positions of equal lines, rising in both documents."""
    pairs, todo = [], [((0, 0), (len(a), len(b)))]
    while todo:
        (i, j), (m, n) = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            pairs.append((m, n))
        if i < m and j < n:
            series = anchors(a, b, (i, j), (m, n))
            for p, q in series:
                todo.append(((i, j), (p, q)))
                pairs.append((p, q))
                i, j = p + 1, q + 1
            if series:
                todo.append(((i, j), (m, n)))
    return sorted(pairs)


def over_runs(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each run of ``size`` values, the ``join`` of two shorter runs that cover it, and so on."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = join(values[:-step], values[step:])
        length += step
    return values


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a * np.uint64(0x9E3779B97F4A7C15) + b
        return both ^ both >> np.uint64(31)
    return over_runs(words, size, mixed)


def passage_marks(words: np.ndarray, min_words: int) -> np.ndarray:
    """For each run of ``min_words`` words, the least hash of the runs half as long in it.

    Equal runs have equal marks, and neighbouring runs mostly share one.
    """
    half = (min_words + 1) // 2
    return over_runs(run_hashes(words, half), min_words - half + 1, np.minimum)


def covered(runs: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a marked run of ``size`` words; ``runs`` marks runs by their first word."""
    edges = np.zeros(len(runs) + size, np.int64)
    edges[:len(runs)] += runs
    edges[size:] -= runs
    return np.cumsum(edges)[:-1] > 0


def cut_lines(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts and hashes of the lines of a text, given its words' hashes.

    A line begins at a word that, with its successor, has the least hash of some ``window``
    neighbours. So the words alone place the breaks, wherever a layout wraps its text: lines
    have ``window`` words at most, and a passage of three windows holds a whole line that is
    the same in every document.
    """
    if len(words) < window:
        starts = np.zeros(min(len(words), 1), np.int64)
    else:
        pairs, edge = run_hashes(np.append(words, words[-1]), 2), np.zeros(window - 1, np.uint64)
        least = np.concatenate([edge, over_runs(pairs, window, np.minimum), edge])
        starts = np.union1d([0], np.flatnonzero(pairs == over_runs(least, window, np.maximum)))
    if not len(starts):
        return starts, words
    place = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    mixed = (words ^ place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return starts, np.add.reduceat(mixed ^ mixed >> np.uint64(31), starts)


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start on."""
    done, step, size = 0, 32, min(len(a), len(b))
    while done < size:
        differ = np.flatnonzero(a[done:min(done + step, size)] != b[done:min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def shared_words(later: np.ndarray, earlier: np.ndarray, min_words: int, every_run: bool = False) -> np.ndarray:
    """Which words of ``later`` lie in blocks of at least ``min_words`` words that ``earlier`` has too.

    Both are cut into lines and aligned by patience diff; aligned lines grow word by word at
    both ends. Lines that the alignment left out, as passages in another order do, are
    aligned again until none is left, and further copies of a block that was found count too.
    A passage whose lines all occur elsewhere in ``earlier`` can still be missed;
    ``every_run`` looks up all runs of ``min_words`` words that are left.
    """
    if min(len(later), len(earlier)) < min_words:
        return np.zeros(len(later), bool)
    runs = run_hashes(later, min_words)
    found = np.zeros(len(runs), bool)
    (starts, lines), (old_starts, old_lines) = (cut_lines(w, max(min_words // 3, 1)) for w in (later, earlier))
    left = np.flatnonzero(np.isin(lines, old_lines))
    known = np.flatnonzero(np.isin(old_lines, lines))
    old = old_lines[known].tolist()
    while len(left) and (pairs := aligned(lines[left].tolist(), old)):
        ends: dict[int, int] = {}  # by distance between the two places, where the last block ended
        before = found.sum()
        for line, other in pairs:
            i, j = int(starts[left[line]]), int(old_starts[known[other]])
            if i < ends.get(i - j, 0):
                continue
            start = i - equal_words(later[:i][::-1], earlier[:j][::-1])
            ends[i - j] = end = i + equal_words(later[i:], earlier[j:])
            found[start:max(end - min_words + 1, start)] = True
        if found.sum() > before:
            found |= np.isin(runs, runs[found])
        left = np.delete(left, [line for line, _ in pairs])
        left = left[~covered(found, min_words)[starts[left]]]
    if every_run:
        found |= np.isin(runs, run_hashes(earlier, min_words))
    return covered(found, min_words)


def without_words(text: str, spans: Sequence[int]) -> str:
    """``text`` without the words of ``spans``, which are starts and ends by turns.

    Of the white space around a gap one side stays: a line break if there is one.
    """
    data = text.encode()
    at = [m.span() for m in WORD.finditer(data)]
    runs: list[list[int]] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    if runs == [[0, len(at)]]:
        return ""
    out, done = [], 0
    for start, end in runs:
        left, right = at[start - 1][1] if start else 0, at[end][0] if end < len(at) else len(data)
        before, after = data[left:at[start][0]], data[at[end - 1][1]:right]
        out += [data[done:left], after if end == len(at) or start and b"\n" in after and b"\n" not in before else before]
        done = right
    return b"".join([*out, data[done:]]).decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50, every_run: bool = False) -> DataFrame:
    """Delete from each text the passages that a document with a smaller id already has.

    A passage is a run of at least ``min_words`` equal words, wherever it begins and ends in a
    line and whatever the white space between its words. Returns ``docs`` with every row and
    column, ``text_col`` shortened; a text that only repeats earlier ones becomes empty.

    Of texts with the same words, only the first is compared with others. Marks, of which a
    text has about one per ``min_words / 4`` words, tell which parts of which documents can be
    repeated, and only there every run of ``min_words`` words is hashed.
    Each hash links the documents that hold it to the earliest one, never all to all, so the
    links grow with the text; the earliest holder of a passage keeps it. Linked pairs meet
    with only the stretches that may be repeated, which are aligned line by line
    (:func:`shared_words`, also for ``every_run``), and the common blocks are deleted from the
    later document.

    Null and empty texts, rows without an id and rows equal in id and text pass as they
    are towards each other; rows with one id and different texts count as different
    documents. An empty table gives an empty table.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def hashes(found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))

    def lists(rows: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rows, np.empty(0, np.uint64)]).view(np.int64)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, marks = [], [], []
            for text in batch.column(2):
                words = hashes(text.as_py().encode().split())
                found = passage_marks(words, min_words)
                sizes.append(len(words))
                same.append(xxhash.xxh3_128_digest(words))
                marks.append(np.unique(found[np.flatnonzero(np.diff(found, append=~found[-1:]))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), lists(marks)],
                names=["id", "version", "n_words", "same", "marks"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts, runs = [], [], []
            for text, shared in zip(batch.column(2), batch.column(3)):
                found = hashes(text.as_py().encode().split())
                repeated = np.isin(passage_marks(found, min_words), shared.values.to_numpy().view(np.uint64))
                runs.append(np.unique(run_hashes(found, min_words)[repeated]))
                at = np.flatnonzero(covered(repeated, min_words))
                gaps = np.flatnonzero(np.diff(at) != 1) + 1
                words.append(np.insert(found[at], gaps, 0))
                starts.append(at[[0, *gaps]].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(words), lists(starts), lists(runs)],
                                             names=["id", "version", "words", "starts", "runs"])

    def held_by_several(holders: DataFrame) -> DataFrame:
        """Each holder of a hash that another document has too, with the first document that has it."""
        first = holders.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
        return holders.join(first.drop("last"), "hash")

    doc = F.struct("id", "version")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    marked = stored(texts.mapInArrow(
        mark, f"id {id_type}, version bigint, n_words bigint, same binary, marks array<bigint>"), "passage-marks").where(
        F.col("n_words") >= min_words)
    originals = stored(marked.groupBy("same").agg(F.min(F.struct("id", "version", "marks")).alias("first")).select("first.*"),
                       "marks-of-originals")
    copies = marked.join(originals, ["id", "version"], "left_anti").select(
        "id", "version", F.array(F.lit(0).cast("long"), "n_words").alias("gone")).distinct()
    shared = held_by_several(originals.select(doc.alias("doc"), F.explode("marks").alias("hash"))).groupBy(
        "doc.id", "doc.version").agg(F.collect_set("hash").alias("shared"))
    hashed = stored(texts.join(shared, ["id", "version"]).dropDuplicates(["id", "version"]).select(
        "id", "version", "text", "shared").mapInArrow(
        scan, f"id {id_type}, version bigint, words array<bigint>, starts array<bigint>, runs array<bigint>"), "passage-words")
    pairs = held_by_several(hashed.select(doc.alias("doc"), F.explode("runs").alias("hash"))).where(
        "doc != first").select("doc", "first").distinct()
    new = hashed.select(doc.alias("doc"), "words", "starts")
    old = hashed.select(doc.alias("first"), F.col("words").alias("old"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for columns in zip(*batch.columns[2:]):
                new, starts, old = (c.values.to_numpy() for c in columns)
                # Gaps between stretches are zeros; a gap must not equal a gap of the other document.
                gone = shared_words(new.view(np.uint64), np.where(old == 0, 1, old).view(np.uint64), min_words, every_run)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                gaps = np.flatnonzero(new == 0)
                stretch = np.searchsorted(gaps, edges[::2])
                shift = starts - np.concatenate([[0], gaps + 1])
                spans.append(edges + np.repeat(shift[stretch], 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.int64()))],
                                             names=["id", "version", "gone"])

    # A document has no more pairs than words, and a pair sends only where its passages start and end.
    gone = pairs.join(new, "doc").join(old, "first").select("doc.id", "doc.version", "words", "starts", "old").mapInArrow(
        align, f"id {id_type}, version bigint, gone array<bigint>").groupBy("id", "version").agg(
        F.flatten(F.collect_list("gone")).alias("gone"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([None if spans is None else without_words(text, spans.tolist()) for text, spans in zip(texts, gone)],
                         dtype=object)

    # The rows travel as one struct, so no column of theirs can clash with a name used here.
    # Deletions grow with the documents, so they are never broadcast.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    gone = stored(gone.unionByName(copies), "passage-deletions")
    text, change = F.col("row")[text_col], F.col("gone").isNotNull()
    shorter = F.when(change, without(F.when(change, text), F.col("gone"))).otherwise(text)
    return (rows.join(gone.hint("merge"), ["id", "version"], "left")
                .select(F.col("row").withField(text_col, shorter).alias("row")).select("row.*"))
