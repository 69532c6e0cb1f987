"""Finding benchmark items in training documents, with some words changed.

Spaced seeds are hashes of words at fixed distances that ignore the words between, so a changed word
harms few of them. The masks are chosen so that wherever the allowed changes stand, one mask still fits
between them; every seed of the benchmark is looked up at every position of the documents, so no
overlap is missed. Around each hit the two texts are laid side by side and their equal words counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.columns import let, split_words

PUNCTUATION = ".,;:!?\"'()[]{}<>*_"

# An overlap holds in a run of this many words, or the whole item if it is shorter.
OVERLAP_WORDS = 20
SIMILARITY = 0.8

# The places that seeds read. The first two together survive any four changes in 20 words.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 3), (0, 1, 2), (0, 1), (0,))
SPACED = 0b11
# Short items whose allowed changes can break both of those, by their words: the longest run that survives.
RUNS = {1: 5, 2: 4, 3: 3, 4: 2, 5: 4, 6: 3, 7: 3, 10: 3, 11: 3, 12: 2, 15: 3}
# The masks, a bit for each, of items of 1, 2, ... words; the last also serves all longer items.
MASKS_BY_WORDS = [1 << RUNS[n] if n in RUNS else SPACED for n in range(1, OVERLAP_WORDS + 1)]
# Bits per seed, and most numbers of 64 bits, of the filter that documents' seeds pass before they are joined to the benchmark's.
FILTER_BITS, FILTER_LIMIT = 16, 1 << 20


def word_keys(text: Column) -> Column:
    """A hash for every word, the same in upper and lower case and with punctuation around it."""
    return F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(F.btrim(w, F.lit(PUNCTUATION))))


def seeds(keys: Column, masks: Column) -> Column:
    """The seeds of every mask whose bit is set in ``masks``: an array of (seed, at)."""

    def by_mask(k: Column, number: int) -> Column:
        mask = MASKS[number]
        starts = F.when((masks.bitwiseAND(1 << number) != 0) & (F.size(k) > mask[-1]), F.sequence(F.lit(0), F.size(k) - mask[-1] - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(F.xxhash64(F.lit(number), *[F.get(k, at + i) for i in mask]).alias("seed"), at.alias("at")))

    return let(keys, lambda k: F.concat(*[by_mask(k, n) for n in range(len(MASKS))]))


def known(seed: Column, among: DataFrame) -> Column:
    """False for most seeds that are not in ``among``, and true for all that are."""
    size = min(FILTER_LIMIT, 1 << (FILTER_BITS * among.count() // 64).bit_length())
    place, bit = (lambda s: F.pmod(F.shiftright(s, 6), F.lit(size)).cast("int")), (lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63).cast("int")))
    filled = among.groupBy(place(F.col("seed")).alias("place")).agg(F.bit_or(bit(F.col("seed"))).alias("bits"))
    every = among.sparkSession.range(size).select(F.col("id").cast("int").alias("place")).join(filled, "place", "left")
    bits = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))), lambda x: x["bits"]))
    return F.get(bits.scalar(), place(seed)).bitwiseAND(bit(seed)) != 0


def rows_with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` whole, as ``row``, so that none of its columns can clash, and its ``leaks``."""
    items = benchmark.select("item_id", word_keys(F.coalesce(F.col("text"), F.lit(""))).alias("item")).where(F.size("item") > 0).distinct()
    masks = F.get(F.array(*map(F.lit, MASKS_BY_WORDS)), F.least(F.size("item"), F.lit(OVERLAP_WORDS)) - 1)
    items = items.select("item_id", "item", F.xxhash64("item_id", "item").alias("number"), masks.alias("masks"))
    item_seeds = items.select("number", F.explode(seeds(F.col("item"), F.col("masks"))).alias("s")).select("number", "s.seed", F.col("s.at").alias("item_at"))
    needed = items.agg(F.coalesce(F.bit_or("masks"), F.lit(0)).alias("masks"))
    # Hits belong to a text under an id, so rows that share an id, or have none, meet the hits of their own text alone.
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    hits = (
        docs.select(own.alias("own"), "text").join(F.broadcast(needed), F.lit(True))
        .select("own", F.explode(seeds(word_keys(F.coalesce("text", F.lit(""))), F.col("masks"))).alias("s"))
        .select("own", "s.seed", "s.at")
        .where(known(F.col("seed"), item_seeds))
        .join(item_seeds, "seed")
        .select("own", "number", (F.col("at") - F.col("item_at")).alias("at"))
        .distinct()
        .join(items.select("number", "item_id", "item"), "number")
        .groupBy("own")
        .agg(F.collect_list(F.struct("item_id", "item", "at")).alias("hits"))
    )

    def verified(doc: Column, found: Column) -> Column:
        aligned = F.transform(found, lambda h: F.struct(
            h["item_id"].alias("item_id"), h["at"].alias("at"),
            F.transform(h["item"], lambda w, i: (F.coalesce(F.get(doc, i + h["at"]) == w, F.lit(False))).cast("int")).alias("equal"),
        ))
        total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)

        def overlaps(x: Column) -> Column:
            run = F.least(F.size(x["equal"]), F.lit(OVERLAP_WORDS))
            return F.exists(F.sequence(F.lit(1), F.size(x["equal"]) - run + 1), lambda s: total(F.slice(x["equal"], s, run)) >= SIMILARITY * run)

        return F.transform(F.filter(aligned, overlaps), lambda x: F.struct(x["item_id"].alias("item_id"), x["at"].alias("at"), total(x["equal"]).alias("matched")))

    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},at:int,matched:int>>"
    leaks = let(word_keys(F.col("row.text")), lambda doc: verified(doc, F.col("hits")))
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    return rows.join(hits, "own", "left").select(
        "row", F.when(F.col("hits").isNull() | F.col("row.text").isNull(), F.array().cast(kind)).otherwise(leaks).alias("leaks")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items each text holds, as (item_id, at, matched).

    ``at`` is the word of the document where the item would begin (negative if only its end is there)
    and ``matched`` the item's words found in place. An item counts if 80 % of 20 consecutive words, or
    of the whole item if it is shorter, stand in the text in order; an item of one word counts wherever
    that word stands. Null and empty texts and items have no leaks. Rows equal in id keep their own
    results; a column of ``docs`` named ``leaks`` is replaced.
    """
    return rows_with_leaks(docs, benchmark).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "leaks"], "leaks")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    return rows_with_leaks(docs, benchmark).where(F.size("leaks") == 0).select("row.*")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    found = contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
