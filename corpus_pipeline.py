"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a table; all but the last return
the columns of ``docs``. :func:`run` writes every stage's result to the shared folder and
reads it again for the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.decontamination import drop_contaminated
from sparkwell.llm.line_dedup import drop_repeated_passages
from sparkwell.llm.packing import pack_documents
from sparkwell.llm.quality_classifier import drop_low_quality
from sparkwell.llm.queries import fitted_quality_model, table
from sparkwell.llm.simhash_dedup import keep_one_of_each_group
from sparkwell.llm.storage import stored
from sparkwell.llm.tokens import tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, fitted_quality_model(spark, tables_dir))


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and count the characters that are left."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
