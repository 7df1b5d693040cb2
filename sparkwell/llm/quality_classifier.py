"""Scores text quality by how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.sampling import sample_by_class, unit_hash
from sparkwell.llm.storage import stored


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the logistic weights that turn their difference into a score.

    Without labels of both kinds there are no dictionaries, and every text scores ``prior``.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float
    block: int
    level: int


def blocks_of(text: str | None, size: int) -> list[bytes]:
    """The whole text in pieces of at most ``size`` bytes, so that the dictionaries count from start to end."""
    raw = (text or "").encode()
    return [raw[i:i + size] for i in range(0, len(raw), size)]


class Compressors:
    """Compresses with both dictionaries of a model."""

    def __init__(self, good: bytes, bad: bytes, block: int, level: int):
        self._block = block
        self._by = []
        for raw in (good, bad):
            data = zstandard.ZstdCompressionDict(raw)
            data.precompute_compress(level=level)
            self._by.append(zstandard.ZstdCompressor(level=level, dict_data=data, write_dict_id=False,
                                                     write_checksum=False, write_content_size=False))

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """1, the compressed-size difference per byte of text, the text's length (log) and their product."""
        good, bad, size = 0, 0, 0
        for part in blocks_of(text, self._block):
            size += len(part)
            good += len(self._by[0].compress(part))
            bad += len(self._by[1].compress(part))
        gain, length = 10 * (bad - good) / max(size, 1), float(np.log1p(size)) - 6
        return 1.0, gain, length, gain * length


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained from ``samples``, or their own bytes where there are too few to train on."""
    size = min(size, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(max(size, 1), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:max(size, 256)]


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a small ridge that keeps it finite."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (weight * (y - p)) - ridge * w)
        w = w + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample_docs: int = 4000, sample_blocks: int = 10_000,
                      dictionary: int = 112_640, block: int = 1024, level: int = 3) -> QualityModel:
    """Learn to tell texts labelled 1 (good) from those labelled 0.

    Uses about ``sample_docs`` labelled documents of each kind, chosen by a hash of their
    id: half of them, cut into blocks, of which at most ``sample_blocks`` of each kind, for
    the dictionaries; the others, whole, for the weights. Each kind counts in the weights as
    often as it is labelled. These bounds hold at any size of the tables.
    """
    kinds = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen, counts = sample_by_class(kinds, "label", "id", sample_docs)
    total = sum(counts.values())
    prior = counts.get(1, 0) / total if total else 0.5
    nothing = QualityModel(b"", b"", (), prior, block, level)
    if len(counts) < 2:
        return nothing
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                       .join(stored(chosen, "labelled-ids"), "id").withColumn("part", unit_hash("id", 1)), "labelled-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [blocks_of(t.as_py(), block) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([p for ps in parts for p in ps], pa.binary())], names=["part"])

    made = []
    for label in (1, 0):
        own = texts.where((F.col("part") < 0.5) & (F.col("label") == label)).select("text").mapInArrow(cut, "part binary")
        made.append([bytes(r[0]) for r in own.orderBy(F.xxhash64("part")).limit(sample_blocks).collect()])
    if not all(made):
        return nothing
    good, bad = (build_dictionary(m, dictionary) for m in made)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = Compressors(good, bad, block, level)
        for batch in batches:
            x = np.array([by.features(t.as_py()) for t in batch.column(0)]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), *(pa.array(c) for c in x.T)],
                                             names=["label", "a", "b", "c", "d"])

    rows = texts.where("part >= 0.5").select("text", "label").mapInArrow(
        measure, "label int, a double, b double, c double, d double").collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, 5)
    y = table[:, 0]
    if len(set(y.tolist())) < 2:
        return nothing
    weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    return QualityModel(good, bad, tuple(logistic_fit(table[:, 1:], y, weight)), prior, block, level)


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """The probability, from a text alone, that it is good; whole texts are read.

    Null and empty texts get the score that the weights give to no evidence.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        by = Compressors(model.good, model.bad, model.block, model.level) if model.weights else None
        for texts in batches:
            if by:
                x = np.array([by.features(text) for text in texts]).reshape(-1, 4)
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))
            else:
                yield pd.Series(np.full(len(texts), float(model.prior)))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row, in one pass without a shuffle; repeated rows stay repeated."""
    return docs.select(id_col, quality_score(model, text_col).alias("score"))


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, as they are read."""
    return docs.where(quality_score(model, text_col) >= least)
