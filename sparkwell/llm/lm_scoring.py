"""Scores documents with an n-gram language model of the corpus itself, by stupid backoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.storage import stored

#: Bits of an n-gram's hash that are kept beside the bits that name its part of the count table.
GRAM_BITS = 40
GRAM_BYTES = 5


def squeeze(numbers: np.ndarray, width: int) -> bytes:
    """Unsigned numbers of ``width`` bytes, compressed; the bytes of each weight form a block."""
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [stream.compress(plane.tobytes()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for plane in planes]
    return b"".join([*blocks, stream.flush()])


def unsqueeze(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(data), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view("<u8").ravel()


def grams_of(words: np.ndarray, place: np.ndarray, order: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each word, up to ``order`` words long.

    ``words`` are word hashes, ``place`` each word's position in its document. Returns the
    distinct n-grams in rising order and, per length and word, the index of its n-gram among
    them, or -1 where the document has fewer words before.
    """
    keys, key = [], np.zeros(len(words), np.uint64)
    for n in range(order):
        # Grow every n-gram by the word n places back; its length is part of the hash.
        back = np.concatenate([np.zeros(min(n, len(words)), np.uint64), words[:len(words) - n]])
        key = (key ^ back) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n + 1)
        key ^= key >> np.uint64(29)
        keys.append(key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - GRAM_BITS - part_bits))
    held = np.stack([place >= n for n in range(order)])
    grams, inverse = np.unique(np.stack(keys)[held], return_inverse=True)
    index = np.full((order, len(words)), -1, np.int64)
    index[held] = inverse
    return grams, index


def backoff_scores(totals: np.ndarray, index: np.ndarray, document: np.ndarray, place: np.ndarray,
                   corpus_words: int, backoff: float) -> np.ndarray:
    """Log score of each word: that of its longest n-gram which other documents have.

    ``totals`` are the corpus counts of the n-grams; a document's own are taken off, so that
    it doesn't vouch for itself. A word that no other document has scores as if seen once.
    """
    order, size = index.shape
    others = np.zeros((order, size), np.int64)
    for n in range(order):
        held = np.flatnonzero(index[n] >= 0)
        _, same, own = np.unique(document[held] * np.int64(len(totals)) + index[n][held],
                                 return_inverse=True, return_counts=True)
        others[n, held] = totals[index[n][held]] - own[same]
    own_words = np.bincount(document, minlength=1)[document]
    score = np.log(backoff) * np.minimum(place, order - 1) - np.log(corpus_words - own_words + 1)
    for n in range(order):
        # The context is the n-gram one shorter that ends a word earlier.
        context = np.concatenate([[0], others[n - 1, :-1]]) if n else corpus_words - own_words
        seen = others[n] > 0
        steps = np.minimum(place, order - 1) - n
        score[seen] = (np.log(backoff) * steps + np.log(others[n].clip(1)) - np.log(np.maximum(context, others[n]).clip(1)))[seen]
    return score


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3,
                          backoff: float = 0.4, chunk_words: int = 750_000) -> DataFrame:
    """``id_col``, ``n_words``, ``log_score`` (summed over words) and ``word_score`` (its mean) per row.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space. All texts
    count, whole. They are read into chunks of about ``chunk_words`` words. Each chunk sends
    its distinct n-grams, with their counts, to the parts of the count table that their hashes
    name, where the counts of all chunks are added up and joined back to each chunk's n-grams.
    An n-gram that is in every document thus arrives once per chunk, not once per use. Both
    the parts and the chunks grow in number with the corpus and not in size.

    A null or empty text has no words, ``log_score`` 0 and a null ``word_score``. Repeated
    rows count as often as they occur; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        known: dict[bytes, int] = {}
        ids: list = []
        lengths: list[int] = []
        words: list[int] = []

        def chunk() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
            used = np.array(words, np.int64)
            # Common words get low numbers, and words that are as common stand by hash: both take less room.
            order = np.lexsort((hashes, -np.bincount(used, minlength=len(known))))
            number_of = np.empty(len(known), np.uint64)
            number_of[order] = np.arange(len(known), dtype=np.uint64)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(id_arrow)), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([squeeze(np.diff(hashes[order], prepend=np.uint64(0)), 8)], pa.binary()),
                 pa.array([squeeze(number_of[used], 4)], pa.binary())],
                names=["chunk", "ids", "lengths", "hashes", "words"])

        for batch in batches:
            id_arrow = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = (text.as_py() or "").encode().lower().split()
                ids.append(key)
                lengths.append(len(found))
                words.extend([known.setdefault(word, len(known)) for word in found])
                if len(words) >= chunk_words:
                    yield chunk()
                    ids, lengths, words, number = [], [], [], number + 1
                    known.clear()
        if ids:
            yield chunk()

    chunks = stored(docs.select(id_col, text_col).mapInArrow(
        read, f"chunk bigint, ids array<{id_type}>, lengths array<bigint>, hashes binary, words binary"), "word-chunks")
    size = chunks.select("chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).agg(
        F.count("n"), F.sum("n")).first()
    part_bits, corpus_words = max(4, int(size[0]).bit_length()), int(size[1] or 0)

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.asarray(row["lengths"], np.int64)
        words = np.cumsum(unsqueeze(row["hashes"], 8), dtype=np.uint64)[unsqueeze(row["words"], 4).astype(np.int64)]
        place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return lengths, place, *grams_of(words, place, order, part_bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield batch.slice(k, 1).to_pylist()[0]

    def table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], names=names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            _, _, grams, index = unpack(row)
            counts = np.bincount(index[index >= 0], minlength=len(grams))
            cuts = np.searchsorted(grams >> np.uint64(GRAM_BITS), np.arange((1 << part_bits) + 1, dtype=np.uint64))
            low = grams & np.uint64((1 << GRAM_BITS) - 1)
            # The n-grams of a part rise, so the steps between them are sent, which take less room.
            yield table([(part, row["chunk"], squeeze(np.diff(low[a:b], prepend=np.uint64(0)), GRAM_BYTES), squeeze(counts[a:b], 4))
                         for part, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a],
                        ["part", "chunk", "grams", "counts"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add(part: int, held: list[tuple]) -> pa.RecordBatch:
            grams = np.concatenate([g for _, g, _ in held])
            _, same = np.unique(grams, return_inverse=True)
            sums = np.bincount(same, np.concatenate([c for _, _, c in held]))[same].astype(np.uint64)
            ends = np.cumsum([len(g) for _, g, _ in held])
            return table([(chunk, part, squeeze(sums[e - len(g):e], 6)) for (chunk, g, _), e in zip(held, ends)],
                         ["chunk", "part", "totals"], [pa.int64(), pa.int32(), pa.binary()])

        part, held = None, []
        for row in rows(batches):
            if row["part"] != part and held:
                yield add(part, held)
                held = []
            part = row["part"]
            held.append((row["chunk"], np.cumsum(unsqueeze(row["grams"], GRAM_BYTES)), unsqueeze(row["counts"], 4)))
        if held:
            yield add(part, held)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_arrow = batch.schema.field("ids").type.value_type
            for row in rows(iter([batch])):
                lengths, place, _, index = unpack(row)
                totals = [unsqueeze(t["totals"], 6).astype(np.int64) for t in row["totals"] or []]
                sums = np.zeros(len(lengths))
                if totals:
                    document = np.repeat(np.arange(len(lengths)), lengths)
                    words = backoff_scores(np.concatenate(totals), index, document, place, corpus_words, backoff)
                    sums = np.bincount(document, words, minlength=len(lengths))
                mean = [s / n if n else None for s, n in zip(sums.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], id_arrow), pa.array(lengths), pa.array(sums), pa.array(mean, pa.float64())],
                    names=[id_col, "n_words", "log_score", "word_score"])

    sent = chunks.mapInArrow(send, "part int, chunk bigint, grams binary, counts binary").repartition(F.col("part"))
    totals = (sent.sortWithinPartitions("part", "chunk").mapInArrow(total, "chunk bigint, part int, totals binary")
                  .groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("totals")))
    return chunks.join(totals, "chunk", "left").mapInArrow(
        score, f"`{id_col}` {id_type}, n_words bigint, log_score double, word_score double")
