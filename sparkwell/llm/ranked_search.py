"""Ranked lexical search: the documents that match each query best, by exact integer scores.

A grid with a row per term and a column per document holds the impact of the term on the
document. A K2-treap keeps it as a quadtree whose cells know the greatest impact inside them.
For a query, the cells of all its terms' rows add up to a bound on the score of any document
in a range of columns, so the search follows the most promising ranges first and stops when no
range left can reach the documents already found.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwell.llm.storage import stored
from sparkwell.llm.words import words_of

#: For a cell's four child bits and a quadrant: how many children come before it.
BEFORE = np.array([[bin(bits & ((1 << q) - 1)).count("1") for q in range(4)] for bits in range(16)], np.uint8)


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 31 bits of ``x`` with a zero bit before each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """Impacts (at least 1) of terms ``rows`` on documents ``columns``, each pair once.

    Level 0 is the whole square; a cell has up to four children, row half first. A level keeps,
    in the order of a quadtree walk, every non-empty cell's greatest impact, a bit per child,
    and the place of its first child in the next level. Empty cells take no space.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        cells = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(cells, kind="stable")
        cells, greatest = cells[order], impacts[order].astype(np.int32)
        self.greatest, self.children, self.first_child = [greatest], [], []
        for _ in range(self.height):
            starts = np.flatnonzero(np.append(True, (cells[1:] >> np.uint64(2)) != (cells[:-1] >> np.uint64(2))))
            bits = np.left_shift(1, (cells & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            self.children.append(np.bitwise_or.reduceat(bits, starts))
            self.first_child.append(starts.astype(np.int32))
            greatest, cells = np.maximum.reduceat(greatest, starts), cells[starts] >> np.uint64(2)
            self.greatest.append(greatest)
        for levels in (self.greatest, self.children, self.first_child):
            levels.reverse()

    def halves(self, level: int, cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ranges of columns at ``level``, given by the cells of ``rows`` in them (one line per
        range, -1 for an empty cell): the cells in each range's two halves, and their impacts."""
        row_half = (rows >> (self.height - level - 1)) & 1
        quadrant = 2 * row_half + np.arange(2)[:, None]
        bits, first = self.children[level][cells], self.first_child[level][cells]
        bits[cells < 0] = 0
        there = (bits[:, None, :] >> quadrant) & 1
        below = np.where(there, first[:, None, :] + BEFORE[bits[:, None, :], quadrant], -1).reshape(-1, len(rows))
        return below, np.where(below < 0, 0, self.greatest[level + 1][below])


def best_columns(treap: K2Treap, rows: np.ndarray, weights: np.ndarray, k: int, width: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` columns with the greatest sum of weighted impacts over ``rows`` and these sums; columns
    whose sum is 0 are left out, and of equal ones the lower come first.

    A heap holds groups of column ranges of one level, by their best bound. Each step takes up
    to ``width`` ranges from the best group and halves them; halves that can't reach the
    ``k``-th best column so far are dropped, equal ones are kept.
    """
    columns, sums, least, order = np.empty(0, np.int64), np.empty(0, np.int64), 1, itertools.count()
    bound = int(treap.greatest[0].max(initial=0)) * int(weights.sum())
    heap = [(-bound, next(order), 0, np.zeros(1, np.int64), np.array([bound]), np.zeros((1, len(rows)), np.int32))]
    while heap and -heap[0][0] >= least:
        _, _, level, ranges, bounds, cells = heapq.heappop(heap)
        if len(ranges) > width:
            heapq.heappush(heap, (-int(bounds[width]), next(order), level, ranges[width:], bounds[width:], cells[width:]))
            ranges, cells = ranges[:width], cells[:width]
        if level < treap.height:
            below, impacts = treap.halves(level, cells, rows)
            bounds, ranges = impacts @ weights, (2 * ranges[:, None] + np.arange(2)).ravel()
            level += 1
        else:  # a grid of a single column
            below, bounds = cells, bounds[:width]
        if level < treap.height:
            keep = np.flatnonzero(bounds >= least)
            keep = keep[np.argsort(-bounds[keep], kind="stable")]
            if len(keep):
                heapq.heappush(heap, (-int(bounds[keep[0]]), next(order), level, ranges[keep], bounds[keep], below[keep]))
            continue
        found = bounds >= least
        columns, sums = np.append(columns, ranges[found]), np.append(sums, bounds[found])
        best = np.lexsort((columns, -sums))[:k]
        columns, sums = columns[best], sums[best]
        if len(columns) == k:
            least = max(int(sums[-1]), 1)
    return columns, sums


def term_counts(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Documents with a term at all: ``id_col``, ``n`` (their terms with repeats), and the numbers and
    counts of those that ``terms`` lists."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, ends, numbers, counts = [], [], [0], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = words_of(text)
                if words:
                    found = Counter(map(terms.get, words))
                    found.pop(None, None)
                    numbers.extend(found)
                    counts.extend(found.values())
                    kept.append(row)
                    lengths.append(len(words))
                    ends.append(len(numbers))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], names=[id_col, "n", "terms", "counts"])

    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {id_type}, n bigint, terms array<int>, counts array<int>")


def search(docs: DataFrame, queries: list[set[bytes]], k: int, id_col: str = "doc_id", text_col: str = "text",
           columns: int = 16_384) -> DataFrame:
    """The ``k`` best documents per query: ``query`` (its place in the list), ``rank``, ``id_col``, ``score``.

    Texts are read once, for the counts of the queries' terms, which are written to the shared
    folder. Spark sums them up to the corpus figures that weights and impacts need. Each task
    then builds a treap per ``columns`` documents and answers every query from it, and the
    best of all treaps are ranked per query, at most ``k`` of each task being shuffled.
    """
    terms = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    counted = stored(term_counts(docs, terms, id_col, text_col), "term-counts")
    total, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    # Terms in order of frequency share cells with their like, which keeps the bounds of rare ones low.
    row_of = np.empty(len(terms), np.int64)
    row_of[np.argsort(-holding, kind="stable")] = np.arange(len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    asked = [np.array(sorted(terms[t] for t in query), np.int64) for query in queries]
    id_type = docs.schema[id_col].dataType.simpleString()

    def answer(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.take(pa.compute.sort_indices(table.column(0), null_placement="at_start"))
        n, numbers, tf = (table.column(c).combine_chunks() for c in (1, 2, 3))
        m = 50 + 50 * n.to_numpy() * total // length
        column = np.repeat(np.arange(len(n)), np.diff(numbers.offsets.to_numpy()))
        tf = tf.flatten().to_numpy().astype(np.int64)
        treap = K2Treap(row_of[numbers.flatten().to_numpy()], column, 1_000_000_000 * tf // (1000 * tf + 20 * m[column]))
        for query, query_terms in enumerate(asked):
            found, scores = best_columns(treap, row_of[query_terms], weight[query_terms], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), query), pa.int32()),
                 table.column(0).take(pa.array(found)).combine_chunks(), pa.array(scores)], names=["query", id_col, "score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= columns:
                yield from answer(pa.Table.from_batches(waiting))
                waiting = []
        if sum(map(len, waiting)):
            yield from answer(pa.Table.from_batches(waiting))

    found = counted.where(F.size("terms") > 0).mapInArrow(scan, f"query int, `{id_col}` {id_type}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", id_col, "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block: int = 5_000) -> DataFrame:
    """The ``k`` documents of ``docs`` that match each text of ``items`` best: ``item_col``, ``rank`` (from 1),
    ``id_col`` and ``score``; documents that score 0 are left out, and equal scores go by ascending id.

    With N documents that have terms, L terms in all of them, and df documents holding a term, the
    term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has
    ``m = 50 + 50nN div L``, and a term that it holds tf times adds its weight times
    ``1000000000tf div (1000tf + 20m)``, all in whole numbers.

    The items are asked in blocks of ``block``, each of which reads the documents once; tasks
    and driver hold one block of items. Items with the same id are one item with the terms of
    all; one without terms, as with a null text, has no results. Null texts of ``docs`` match
    nothing, repeated documents are ranked as often as they occur, other columns are ignored.
    """
    spark, item_type = docs.sparkSession, items.schema[item_col].dataType
    merged = items.groupBy(F.col(item_col).alias("item")).agg(F.collect_list(item_text_col).alias("texts")).orderBy("item")
    results = []
    for asked in itertools.batched(merged.toLocalIterator(), block):
        queries = [set(itertools.chain.from_iterable(map(words_of, item.texts))) for item in asked]
        names = spark.createDataFrame([(number, item.item) for number, item in enumerate(asked)],
                                      f"query int, `{item_col}` {item_type.simpleString()}")
        best = search(docs, queries, k, id_col, text_col)
        results.append(stored(names.join(best, "query").select(item_col, "rank", id_col, "score"), "ranked-documents"))
    if not results:
        return spark.createDataFrame([], f"`{item_col}` {item_type.simpleString()}, rank int, "
                                         f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score bigint")
    whole = results[0]
    for part in results[1:]:
        whole = whole.union(part)
    return whole
