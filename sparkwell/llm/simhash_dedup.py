"""Near-duplicate groups by SimHash fingerprints, searched through an index of positional bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.components import connected_components
from sparkwell.llm.storage import stored

#: Any five of eight byte positions include three of the first four or three of the last four,
#: so two fingerprints that share five bytes share one of these eight postings.
POSTINGS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: bit k is set if it is set in over half of the shingles' XXH64 values.

    A-Z are lower-cased, words are runs of characters other than ASCII white space, repeated
    shingles count each time. Fewer words than ``shingle`` form one; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()] if len(words) > shingle else [0]
    stops = (ends[shingle - 1:] - 1).tolist() if len(words) > shingle else [len(whole)]
    total, set_bits = len(starts), np.zeros(64, np.int64)
    hashes = np.fromiter((digest(whole[i:j], seed) for i, j in zip(starts, stops)), np.uint64, total)
    for part in range(0, total, 1 << 16):
        set_bits += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def near_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints within ``distance`` bits: pairs that share enough bytes, then verified."""
    differ = left[:, None] ^ right[None, :]
    shared = np.zeros(differ.shape, np.uint8)
    for byte in range(8):
        shared += (differ & np.uint64(0xFF << 8 * byte)) == 0
    i, j = np.nonzero(shared >= 8 - distance)
    near = np.bitwise_count(differ[i, j]) <= distance
    return i[near], j[near]


def spanning_links(prints: np.ndarray, other: np.ndarray | None, distance: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``distance`` would, without cycles.

    Compares ``prints`` with ``other``, or among themselves, a block of rows at a time.
    """
    right = prints if other is None else other
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    links = []
    step = max(1, (1 << 20) // max(1, len(right)))
    for start in range(0, len(prints), step):
        i, j = near_pairs(prints[start:start + step], right, distance)
        for a, b in zip(prints[start + i].tolist(), right[j].tolist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, b))
    return links


def fingerprint_links(prints: DataFrame, distance: int = 3, block: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``print``) at most ``distance`` bits apart.

    ``distance`` is at most 3: then two such fingerprints have at least five of their eight
    bytes in common and meet in a posting of three positional bytes. There the shared bytes
    of each pair are tallied, pairs with too few are dropped and the others verified. Every
    posting with more than ``block`` fingerprints is split into blocks, and each pair of
    blocks is compared in a task of its own, so no task holds more than two blocks. Links
    that a posting's other links imply are left out.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index finds pairs at most 3 bits apart")
    keys = [sum((F.shiftright("print", 8 * p).bitwiseAND(255) * F.lit(1 << 8 * k) for k, p in enumerate(at)), F.lit(n << 24))
            for n, at in enumerate(POSTINGS)]
    posted = stored(prints.select("print", F.explode(F.array(*[k.cast("int") for k in keys])).alias("key")), "postings")
    sizes = posted.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = posted.join(sizes, "key").withColumn("own", F.expr("pmod(xxhash64(print), blocks)").cast("int"))
    # Block i meets block j in the cell (i, j), i <= j; a posting of one block has one cell.
    cells = dealt.select("print", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).select(
        "print", "key", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "own")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> list[tuple[int, int]]:
            found, cuts = [], np.flatnonzero((np.diff(rows[:, 1:4], axis=0) != 0).any(axis=1)) + 1
            for cell in np.split(rows, cuts) if len(rows) else []:
                if len(cell) > 1:
                    prints, first = cell[:, 0].view(np.uint64), cell[:, 4] == cell[:, 2]
                    one = cell[0, 2] == cell[0, 3]
                    found += spanning_links(prints if one else prints[first], None if one else prints[~first], distance)
            return found

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            if not len(rows):
                continue
            # The last cell may go on in the next batch.
            tail = np.flatnonzero((rows[:, 1:4] != rows[-1, 1:4]).any(axis=1))
            start = tail[-1] + 1 if len(tail) else 0
            if start or held and (held[-1][-1, 1:4] != rows[0, 1:4]).any():
                yield batch_of(links(np.concatenate([*held, rows[:start]])))
                held = []
            held.append(rows[start:])
        if held:
            yield batch_of(links(np.concatenate(held)))

    return (cells.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                 .select("print", "key", "i", "j", "own").mapInArrow(tally, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint every text and group those that links of at most ``distance`` bits connect.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group. Equal fingerprints are compared once, so
    groups of copies cost no more than one text. Null and empty texts have fingerprint 0 and
    group like any other; rows without an id get their group but never name it (a group
    without any id has a null one); repeated rows stay repeated.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=[id_col, "print"])

    prints = stored(docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, print bigint"), "fingerprints")
    least = stored(prints.groupBy("print").agg(F.min(id_col).alias("_least")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(least, distance))
    named = groups.join(least, groups["node"] == least["print"]).groupBy("component").agg(F.min("_least").alias("_first"))
    grouped = groups.join(named, "component").select(F.col("node").alias("print"), "_first")
    by_print = least.join(grouped, "print", "left").select("print", F.coalesce("_first", "_least").alias("component_id"))
    return prints.join(by_print, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id names their near-duplicate group, and those without an id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, distance)
    others = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    # The ids grow with the documents, so they are never broadcast.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
    return rows.join(others.hint("merge"), "id", "left_anti").select("row.*")
