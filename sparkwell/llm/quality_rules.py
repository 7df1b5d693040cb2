"""Rule ledger: measure each text once, keep one failure bit per rule, judge by policies later."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule of the ledger: texts for which the SQL condition ``fails`` holds get bit ``bit``.

    A bit's meaning never changes once ledgers with it are stored; new rules take new bits.
    """

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 50"),
    Rule("repeated_words", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "10 * n_dup_lines > 3 * n_lines"),
    Rule("long_words", 4, "word_chars > 25 * n_words"),
)

#: Rule names by policy version. A policy is a choice among stored bits, so a new one needs no new scan of texts.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "long_words"),
}


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice, the first time included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text; a null text has no words."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    spaces = len(raw) - len(raw.translate(None, SPACE))
    return (len(words), len(text or "") - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate every rule once per document: ``id_col``, the measures and ``failed_rules``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line of the text, ``n_symbols`` the characters
    ``#*$%&|<>``. One pass over the texts, without a shuffle. A null text measures zero
    throughout; repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measure(text.as_py()) for text in batch.column(1)]
            columns = zip(*values) if values else [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(c, pa.int64()) for c in columns],
                                             names=[id_col, *MEASURES])

    measured = docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {id_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in rules]
    ledger = bits[0]
    for bit in bits[1:]:
        ledger = ledger.bitwiseOR(bit)
    return measured.withColumn("failed_rules", ledger)


def policy_mask(policy: str, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the rules that ``policy`` names."""
    return sum(1 << rule.bit for rule in rules if rule.name in POLICIES[policy])


def rejected_by(policy: str, rules: Sequence[Rule] = RULES) -> Column:
    """True for ledger rows that fail a rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def policy_ablation(ledger: DataFrame, policy: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of ``policy`` does: documents it rejects, and those that only it rejects.

    Works on the bits alone, in one aggregation over the distinct failure patterns.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules))).alias("bits")).count()
    one_each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                                   for r in rules if r.name in POLICIES[policy]]))
    return (patterns.select("bits", "count", one_each.alias("r"))
                    .groupBy(F.col("r.rule").alias("rule"))
                    .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
                         F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_by_it")))
