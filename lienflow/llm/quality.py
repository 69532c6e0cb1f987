"""Quality rules as a ledger: every rule is evaluated once per document, and stored as one bit.

The ledger keeps the measurements and a bit per failed rule. A policy is a named set of rules, so
judging documents under another policy, or asking what a rule alone removes, reads the ledger and
never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.columns import BLANKS, joined, let, split_words, windows

SYMBOLS = "#*$%&|<>"
MEASUREMENTS = {"of_words": ("n_words", "word_chars", "n_repeat_words"), "of_lines": ("n_lines", "n_dup_lines")}

# Each rule's bit is its place here; true means that the document fails it. Append new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs more than once, its first occurrence included."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        # A window adds its eight words, or those before the next repeated window.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(8), F.coalesce(F.get(s, i + 1) - x, F.lit(8)))), F.lit(0), lambda a, b: a + b
        ))

    def unless_distinct(hashes: Column, repeated: Callable[[Column], Column]) -> Column:
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(repeated(h)))

    # Most texts repeat no four words in a row, so they can't repeat eight.
    fours = windows(F.transform(words, lambda w: F.xxhash64(w)), 2)
    return unless_distinct(fours, lambda h: unless_distinct(joined(h, 4), covered))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of every text and ``failed_rules``, a bit for each failed rule.

    A null or empty text has no words and fails ``few_words`` alone. Columns of ``docs`` named like
    a measurement are replaced; others stay, and so do repeated rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    measured = docs.withColumns({
        "of_words": let(split_words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )),
        "of_lines": let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        )),
        # Most texts have no symbol, which a search finds sooner than a count.
        "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))).otherwise(0).cast("long"),
    })
    fields = {f: measured[s][f] for s, names in MEASUREMENTS.items() for f in names}
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumns(fields).drop("of_words", "of_lines").withColumn("failed_rules", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that pass a policy, unchanged, also where their columns are named like a measurement."""
    return quality_ledger(docs.select(F.struct("*").alias("row"), "text")).where(passes(policy)).select("row.*")


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else, which dropping it would free."""
    bits = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(bits.bitwiseAND(F.lit(mask((rule,))).cast("long")) != 0).alias("failed"),
            F.count_if(bits == mask((rule,))).alias("failed_alone"),
        )
        for rule in POLICIES[policy]
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of policy v1 for every document."""
    ledger = quality_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_rules",
    )
