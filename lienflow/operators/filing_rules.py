"""Learning from the words of page 1 which extraction rule a filing needs.

A filing is judged by the marker words of each rule: words that stand on far more pages of that
rule than of the others. They are counted in all filings but those of its own fold, so the type
under which a filing itself is indexed never speaks for it. Counts and weights are whole numbers,
so the outcome doesn't depend on the order in which Spark adds them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lienflow.operators.words import non_blank, word_rows

RULES = ("none", "state", "federal")
FOLDS = 5
# Most marker words of a rule, and how much larger its share of pages with the word must be.
MARKERS = 20
LEAST_LIFT = 0.2
# Stands for the page itself in the counts; recognised words are never empty here.
PAGE = ""


def page_words(raw: DataFrame, page: int = 1) -> DataFrame:
    """(document_id, fold, words): the distinct non-blank words of one page, as written, of every filing that has any."""
    words = word_rows(raw.where(F.col("page") == page)).where(non_blank())
    fold = F.pmod(F.xxhash64("document_id"), F.lit(FOLDS)).cast("int")
    return words.groupBy("document_id").agg(F.collect_set("text").alias("words")).select("document_id", fold.alias("fold"), "words")


def marker_weights(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(fold, word, weights): how much a word speaks for each rule, learnt from the other folds.

    ``rules`` holds (document_id, rule) once each. The row of ``PAGE`` holds what every page starts with.
    There are at most ``FOLDS * (1 + MARKERS * len(RULES))`` rows, whatever the input's size.
    """
    seen = pages.join(rules, "document_id").select("fold", "rule", F.explode(F.concat(F.array(F.lit(PAGE)), "words")).alias("word"))
    learnt = [F.array(*[F.count_if((F.col("fold") != fold) & (F.col("rule") == rule)) for rule in RULES]) for fold in range(FOLDS)]
    counts = seen.groupBy("word").agg(F.array(*learnt).alias("n")).select("word", F.posexplode("n").alias("fold", "n"))
    totals = counts.where(F.col("word") == PAGE).select("fold", F.col("n").alias("pages"))

    def share(chosen: list[int]) -> Column:
        held, of = (sum((F.get(c, F.lit(i)) for i in chosen), F.lit(0)) for c in ("n", "pages"))
        return (held + 1) / (of + 2)

    numbers = range(len(RULES))
    lifts = F.array(*[share([i]) - share([j for j in numbers if j != i]) for i in numbers])
    shares = F.array(*[share([i]) for i in numbers])
    best = Window.partitionBy("fold", "rule").orderBy(F.desc("lift"), "word")
    markers = (
        counts.where(F.col("word") != PAGE).join(F.broadcast(totals), "fold").select("fold", "word", shares.alias("shares"), F.posexplode(lifts).alias("rule", "lift"))
        .where(F.col("lift") >= LEAST_LIFT).withColumn("place", F.row_number().over(best)).where(F.col("place") <= MARKERS)
        .groupBy("fold", "word").agg(F.first("shares").alias("shares"))
    )
    whole = lambda x: F.round(1000 * x).cast("long")
    present = markers.select("fold", "word", F.transform("shares", lambda p: whole(F.ln(p) - F.ln(1 - p))).alias("weights"))
    absent = markers.groupBy("fold").agg(F.array(*[F.sum(whole(F.ln(1 - F.get("shares", F.lit(i))))) for i in numbers]).alias("absent"))
    start = F.array(*[whole(F.ln(F.get("pages", F.lit(i)) + 1)) + F.coalesce(F.get("absent", F.lit(i)), F.lit(0)) for i in numbers])
    return present.union(totals.join(absent, "fold", "left").select("fold", F.lit(PAGE), start))


def predicted_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(document_id, predicted_rule) of every filing of ``pages``, by the marker words on its page."""
    words = pages.select("document_id", "fold", F.explode(F.concat(F.array(F.lit(PAGE)), "words")).alias("word"))
    weighed = words.join(F.broadcast(marker_weights(pages, rules)), ["fold", "word"])
    scores = [F.struct(F.sum(F.get("weights", F.lit(i))).alias("score"), F.lit(rule).alias("rule")) for i, rule in enumerate(RULES)]
    return weighed.groupBy("document_id").agg(F.greatest(*scores)["rule"].alias("predicted_rule"))
