"""The corpus operators applied to whole tables, each as a job of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm import (conversation_repair, decontamination, html_extraction, language_id, license_scan, line_dedup,
                           lm_scoring, packing, quality_classifier, quality_rules, ranked_search, simhash_dedup,
                           token_shards)
from sparkwell.llm.tokens import tokenizer_file
from sparkwell.session import new_work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, so that every job holds out the same ones."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that benchmark passages cover, the items they come from, and
    whether the document is contaminated: it has hits, and they are a twentieth of its words."""
    hits = decontamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       decontamination.contaminated().alias("contaminated"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier document has."""
    return line_dedup.drop_repeated_passages(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text; a quarter of the documents is
    held out of the training."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.where(fold(4) != 2))
    return language_id.predict_language(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the other documents' n-grams predict every document's words."""
    return lm_scoring.language_model_scores(table(spark, tables_dir, "documents"))


def fitted_quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.QualityModel:
    """The quality model learnt from the labels; a fifth of the documents is held out."""
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0)
    return quality_classifier.fit_quality_model(table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, and whether it is kept at a score of 0.3."""
    scores = quality_classifier.score_quality(table(spark, tables_dir, "documents"), fitted_quality_model(spark, tables_dir))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(pages, html_extraction.fit_content_model())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_store_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a new token store, read it back, and return where each document's
    tokens start, how many they are, and their checksum."""
    path = new_work_dir(spark, "token-store")
    token_shards.write_token_store(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_shards.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, failed rules, and the verdicts of the base and current policy."""
    ledger = quality_rules.rule_ledger(table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.rejected_by("base").alias("base_failed"),
                         (~quality_rules.rejected_by("v1")).alias("kept"), "failed_rules")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation of ``turns``, its cheapest repair, and a hash of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return conversation_repair.repair_conversations(turns).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where it does so in one of the fixed phrases."""
    found = license_scan.scan_licences(table(spark, tables_dir, "documents"))
    fixed = F.filter("licences", lambda d: d["fixed_phrase"])
    starts = F.transform(fixed, lambda d: d["first_word"])

    def joined(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(fixed).alias("base_labels"), joined(F.col("licences")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licences", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
