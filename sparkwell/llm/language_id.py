"""Language identification with string kernels: shared character n-grams, landmarks, kernel ridge."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.sampling import sample_by_class, unit_hash

#: n-grams of one to three characters hash to so many slots (a power of two).
BITS = 13
_PART = 1 << 20


def present_ngrams(text: str | None) -> np.ndarray:
    """Which n-grams of one to three characters the lower-cased text has, as 0 and 1."""
    present = np.zeros(1 << BITS, np.float32)
    text = (text or "").lower()
    scatter, mix = np.uint64(11400714819323198485), np.uint64(0x9E3779B1)
    for start in range(0, len(text), _PART):
        chars = np.frombuffer(text[start:start + _PART + 2].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        grams = chars + np.uint64(1)
        for n in range(3):
            if n:
                grams = grams[:-1] * mix + chars[n:]
            present[grams * scatter >> np.uint64(64 - BITS)] = 1
            if len(grams) < 2:
                break
    return present


def normalised(present: np.ndarray) -> np.ndarray:
    """Rows scaled so that their products are the kernel: shared n-grams over the root of both counts."""
    return present / np.sqrt(np.maximum(present.sum(axis=-1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and the matrix that maps a text's normalised n-grams to a value for each."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_docs: int = 1000, landmarks: int = 24, ridge: float = 1.0) -> LanguageModel:
    """Learn the languages of ``lang_col`` from about ``sample_docs`` texts of each, chosen by a hash of the id.

    The kernel of two texts is the number of n-grams they share, scaled by how many each
    has. ``landmarks`` texts of each language span the Nyström approximation of that kernel,
    and one ridge regression per language against all others is solved in it. Rows without a
    text or a language are not used; without any, the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen, counts = sample_by_class(rows.where("text IS NOT NULL"), "lang", "id", sample_docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(present_ngrams(t.as_py()) > 0).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(bits, pa.binary())],
                                             names=["lang", "at", "bits"])

    sample = sorted(tuple(r) for r in chosen.select("text", "lang", unit_hash("id", 1).alias("at")).mapInArrow(
        scan, "lang string, at double, bits binary").collect())
    languages = tuple(sorted(counts))
    if not sample:
        return LanguageModel((), np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0), np.float32))
    spoken = np.array([languages.index(lang) for lang, _, _ in sample])
    grams = normalised(np.unpackbits(np.frombuffer(b"".join(bytes(b) for _, _, b in sample), np.uint8)
                                     .reshape(len(sample), -1), axis=1).astype(np.float32))
    marks = grams[np.concatenate([np.flatnonzero(spoken == k)[:landmarks] for k in range(len(languages))])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    known = (grams @ marks.T) @ root
    target = np.where(spoken[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however few texts it has.
    weight = (1 / np.bincount(spoken, minlength=len(languages)).clip(1))[spoken][:, None] * len(sample) / len(languages)
    solved = np.linalg.solve(known.T @ (weight * known) + ridge * np.eye(root.shape[1]), known.T @ (weight * target))
    return LanguageModel(languages, marks, (root @ solved).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text under a
    model without languages. Texts are scored by matrix products, some hundred at a time.
    Repeated rows stay repeated, other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(1).to_pylist()
                spoken = np.array([bool(model.languages and t and any(map(str.isalpha, t))) for t in texts])
                found, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                if spoken.any():
                    grams = normalised(np.stack([present_ngrams(t) for t, s in zip(texts, spoken) if s]))
                    values = grams @ model.landmarks.T @ model.weights
                    found[spoken] = np.array(model.languages, object)[values.argmax(axis=1)]
                    scores[spoken] = (values.max(axis=1).clip(-1, 1) + 1) / 2
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string()), pa.array(scores)],
                                                 names=[id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {id_type}, lang_pred string, score double")
