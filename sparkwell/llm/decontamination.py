"""Finds benchmark passages in documents with a prefix-filtered join of word shingles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.storage import stored

#: A run of digits, a-z and characters outside ASCII, in text whose A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for a document itself among its shingles' hashes.
DOCUMENT = 0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The lower-cased words of a text, an empty list for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def shingles(size: int) -> Column:
    """Hashes of every ``size`` consecutive entries of column ``words``, in order."""
    parts = ", ".join(f"words[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size(words) >= {size} THEN transform(sequence(0, size(words) - {size}), "
                  f"i -> xxhash64({parts})) ELSE CAST(array() AS array<bigint>) END")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 3,
                   id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items.

    A passage is ``window`` consecutive words of an item, or a shorter item whole. Returns
    one row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a passage) and ``item_ids``, the sorted ids, as text, of the items with an
    occurrence.

    Each passage is a set of shingles, ordered from the rarest in the documents. A document
    that holds the whole passage holds its rarest shingle, so that one is the prefix to join
    on. Its place in the document and in the item says where the item would start; the
    length of both bounds which passages fit there. Those are verified: every shingle of the
    passage, by its 64-bit hash, must stand at its place. Passages shorter than ``shingle``
    words use shingles of their own length.

    The texts are read once; only the places of shingles that some item has are kept. Null
    texts have no words. Items without words match nothing, repeated items count once, items
    without an id add hits but no id. Repeated rows of ``docs`` stay repeated, and an empty
    table of items gives documents without hits.
    """
    listed = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    listed = stored(listed.where("size(words) > 0").distinct().withColumn("item_key", F.xxhash64("item", "words")), "items")
    # At most ``shingle`` values: the lengths that passages need.
    most = F.least(F.size("words"), F.lit(min(shingle, window)))
    sizes = sorted(r[0] for r in listed.select(most).distinct().collect()) or [shingle]
    by_size = [listed.where(most == size).select(
        "item_key", F.size("words").alias("length"), F.least(F.size("words"), F.lit(window)).alias("passage"),
        F.lit(size).alias("size"), F.posexplode(shingles(size)).alias("pos", "hash")) for size in sizes]
    parts = stored(reduce(DataFrame.union, by_size), "item-shingles")

    # Besides its shingles, every document has one entry at place -1 that passes the join too.
    whole = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(DOCUMENT).alias("hash")))
    tokens = F.flatten(F.array(whole, *[F.transform(shingles(size), lambda h, i: F.struct(i.alias("pos"), h.alias("hash")))
                                        for size in sizes]))
    known = parts.select("hash").union(parts.sparkSession.range(1).select(F.lit(DOCUMENT))).distinct()
    key = [F.xxhash64(id_col, text_col).alias("key"), F.xxhash64(text_col).alias("version")]
    seen = (docs.select(F.col(id_col).alias("id"), *key, words(F.col(text_col)).alias("words"))
                .select("id", "key", "version", F.size("words").alias("n"), F.explode(tokens).alias("t"))
                .select("id", "key", "version", "n", F.col("t.pos").alias("at"), F.col("t.hash").alias("hash"))
                .join(known, "hash", "left_semi"))
    seen = stored(seen, "shingle-places")
    places = seen.where("at >= 0").select("key", "version", "n", "at", "hash")

    # Each passage of an item, by its first word, has its rarest shingle as prefix.
    rarity = places.groupBy("hash").count()
    firsts = F.sequence(F.greatest(F.lit(0), F.col("pos") + F.col("size") - F.col("passage")),
                        F.least("pos", F.col("length") - F.col("passage")))
    prefix = (parts.join(rarity, "hash").select("item_key", "length", "passage", "hash", "pos", "count", F.explode(firsts).alias("first"))
                   .groupBy("item_key", "length", "passage", "first").agg(F.min(F.struct("count", "hash", "pos")).alias("rarest"))
                   .select("item_key", "length", "passage", "rarest.hash", "rarest.pos").distinct())
    shift = F.col("at") - F.col("pos")
    laid = places.join(prefix, "hash").where(
        F.col("passage") <= F.least("n", F.col("n") - shift, shift + F.col("length")))
    laid = laid.select("key", "version", "item_key", shift.alias("shift")).distinct()

    # The item's shingles that the document has at their places, and the passages they complete.
    held = (places.join(parts, "hash").select("key", "version", "item_key", "passage", "size", "pos", shift.alias("shift"))
                  .join(laid, ["key", "version", "item_key", "shift"], "left_semi")
                  .groupBy("key", "version", "item_key", "shift", "passage", "size")
                  .agg(F.array_sort(F.collect_set("pos")).alias("pos")))
    held = held.withColumn("more", F.col("passage") - F.col("size")).where("size(pos) > more")
    starts = F.expr("transform(filter(sequence(0, size(pos) - more - 1), i -> pos[i + more] = pos[i] + more), i -> pos[i])")
    hits = (held.withColumn("starts", starts).where("size(starts) > 0")
                .withColumn("hit", F.expr("flatten(transform(starts, s -> sequence(shift + s, shift + s + passage - 1)))"))
                .join(listed.select("item_key", "item"), "item_key"))

    nothing = F.lit(None)
    rows = seen.where("at < 0").select("id", "key", "version", "n", nothing.cast("string").alias("item"),
                                       nothing.cast("array<int>").alias("hit")).unionByName(
        hits.select(nothing.cast(docs.schema[id_col].dataType).alias("id"), "key", "version", nothing.cast("int").alias("n"), "item", "hit"))
    found = rows.groupBy("key", "version").agg(
        F.max("id").alias(id_col), F.max("n").cast("long").alias("n_words"), F.count("n").cast("int").alias("copies"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("item_ids"))
    return found.select(id_col, "n_words", "n_hit", "item_ids", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def contaminated(least_share: int = 20) -> Column:
    """True if a document has hits and at least one word in ``least_share`` is hit."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated; rows without an id always stay."""
    bad = benchmark_hits(docs, items, id_col=id_col, text_col=text_col, item_col=item_col,
                         item_text_col=item_text_col).where(contaminated()).select(F.col(id_col).alias("id")).distinct()
    # The ids grow with the documents, so they are never broadcast.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
    return rows.join(bad.hint("merge"), "id", "left_anti").select("row.*")
