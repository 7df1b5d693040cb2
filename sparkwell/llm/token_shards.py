"""Token-id files: documents in id order, compressed per shard by a pair grammar.

A token store is a Parquet folder with one row per shard: ``shard`` (rising in document
order), ``ids`` and ``n_tokens`` (per document), ``ends`` (per document, the end of its
symbols), ``symbols`` and ``rules``, and ``lengths``, the number of tokens that each rule
expands to. Numbers in the binary columns are little-endian unsigned 32-bit integers.
Any document, or any stretch of one, decodes without the rest of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.llm.tokens import chunk_tokenizer

STORE = ("shard bigint, n_tokens array<bigint>, ends array<bigint>, first_rule bigint, symbols binary, "
         "rules binary, lengths binary")


def _find(known: np.ndarray, pairs: np.ndarray, bits: int = 18) -> tuple[np.ndarray, np.ndarray]:
    """Where ``pairs`` has one of the sorted ``known`` pairs, and which.

    A table by hash answers for all but the few known pairs that share a slot with another;
    only what falls into such slots is searched for.
    """
    def slot(pair: np.ndarray) -> np.ndarray:
        return (pair * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(64 - bits)

    own, slots, which = slot(known), slot(pairs), np.arange(len(known), dtype=np.int32)
    table = np.zeros(1 << bits, np.int32)
    table[own] = which
    kind = table[slots]
    found = known[kind] == pairs
    lost = np.flatnonzero(table[own] != which)
    if len(lost):
        shared = np.zeros(1 << bits, bool)
        shared[own[lost]] = True
        rest = np.flatnonzero(shared[slots] & ~found)
        kind[rest] = lost[np.minimum(np.searchsorted(known[lost], pairs[rest]), len(lost) - 1)]
        found[rest] = known[kind[rest]] == pairs[rest]
    at = np.flatnonzero(found)
    return at, kind[at]


def compress(tokens: np.ndarray, ends: np.ndarray, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Replace frequent pairs of neighbouring symbols by new symbols until none is frequent.

    ``ends`` has the position after each document. Every round counts all pairs and replaces
    those that occur ``least`` times, until there are none; no pair spans two documents. Returns the symbols, the documents' ends among them,
    the rules (one row of two symbols each) and the first rule's symbol.
    """
    seq = tokens.astype(np.int64)
    last = np.zeros(len(seq), bool)
    last[np.asarray(ends, np.int64) - 1] = True
    first = made = int(seq.max(initial=0)) + 1
    rules: list[np.ndarray] = [np.empty((0, 2), np.int64)]
    # A round leaves no frequent pair of the symbols it began with, so the next one counts only pairs with a new symbol.
    places = np.flatnonzero(~last[:-1])
    while len(places):
        pairs = seq[places] << 32 | seq[places + 1]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(starts, append=len(ordered))
        best = ordered[starts[counts >= least]]
        if not len(best):
            break
        frequent, kind = _find(best, pairs)
        at = places[frequent]
        # Of overlapping pairs (neighbouring positions), every other one is replaced.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        at, kind = at[run % 2 == 0], kind[run % 2 == 0]
        used = np.bincount(kind, minlength=len(best)) > 0
        seq[at], last[at] = made + (np.cumsum(used) - 1)[kind], last[at + 1]
        kept = np.ones(len(seq), bool)
        kept[at + 1] = False
        seq, last = seq[kept], last[kept]
        rules.append(np.stack([best[used] >> 32, best[used] & 0xFFFFFFFF], axis=1))
        new = seq >= made
        places = np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])
        made += int(used.sum())
    return seq, np.flatnonzero(last) + 1, np.concatenate(rules), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Tokens that each rule expands to; a rule refers only to tokens and earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        sides = np.where(rules >= first, lengths[np.maximum(rules - first, 0)], 1) if len(rules) else rules
        if np.array_equal(total := sides.sum(axis=1, dtype=np.int64), lengths):
            return lengths
        lengths = total


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The tokens of ``symbols``, any slice of a shard's symbols."""
    size = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    size[ruled] = lengths[symbols[ruled] - first]
    at = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint32)
    while len(symbols):
        ruled = symbols >= first
        out[at[~ruled]] = symbols[~ruled]
        rule, at = symbols[ruled] - first, at[ruled]
        left, right = rules[rule, 0], rules[rule, 1]
        width = np.ones(len(left), np.int64)
        nested = left >= first
        width[nested] = lengths[left[nested] - first]
        symbols, at = np.concatenate([left, right]), np.concatenate([at, at + width])
    return out


def write_token_store(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2, shard_tokens: int = 1_000_000) -> None:
    """Tokenize whole texts and write them to a new token store at ``path``, in ascending id order.

    A document is the ids of its text under the tokenizer file ``tokenizer``, then
    ``end_id``. Documents are range-partitioned by id, so shards are made in parallel, each
    of whole documents and about ``shard_tokens`` tokens. A null text is empty, null ids come
    first, rows with equal ids are all kept, in order of their text, and an empty table
    makes an empty store.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = chunk_tokenizer(tokenizer).encode
        end, number = np.array([end_id], np.uint32), TaskContext.get().partitionId() << 32
        ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            symbols, ends, rules, first = compress(np.concatenate(parts), np.cumsum([len(p) for p in parts]))
            binary = [a.astype("<u4").tobytes() for a in (symbols, rules, rule_lengths(rules, first))]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_arrow)), pa.array([number], pa.int64()),
                 pa.array([[len(p) for p in parts]], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([first], pa.int64())] + [pa.array([b], pa.binary()) for b in binary],
                names=["ids", *(c.split()[0] for c in STORE.split(", "))])

        for batch in batches:
            id_arrow = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                parts.append(np.concatenate([encode(text.as_py() or ""), end]))
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield shard()
                    ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield shard()

    (docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
         .mapInArrow(shards, f"ids array<{id_type}>, {STORE}").write.parquet(path))


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id",
                     broadcast_shards: int = 100_000) -> DataFrame:
    """Decode a token store: ``id_col``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers), one row per document."""
    store = spark.read.parquet(path)
    id_type = store.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                symbols, rules, lengths = (np.frombuffer(shard[k].as_py(), "<u4").astype(np.int64)
                                           for k in ("symbols", "rules", "lengths"))
                tokens = expand(symbols, rules.reshape(-1, 2), lengths, shard["first_rule"].as_py())
                sizes = shard["n_tokens"].values.to_numpy(zero_copy_only=False)
                starts = np.cumsum(sizes) - sizes
                raw = pa.array([tokens[a:a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [shard["ids"].values, pa.array([shard["shard"].as_py()] * len(sizes), pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), raw],
                    names=[id_col, "shard", "start", "n_tokens", "token_ids"])

    decoded = store.mapInArrow(decode, f"`{id_col}` {id_type}, shard bigint, start bigint, n_tokens bigint, "
                                       "token_ids binary")
    # One row per shard, so the running sum orders a list a million times shorter than the tokens.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    # Sixteen bytes per shard: sent to every task while there are few shards, else joined by shuffle.
    if store.count() <= broadcast_shards:
        offsets = F.broadcast(offsets)
    return decoded.join(offsets, "shard").select(
        id_col, (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "token_ids")
