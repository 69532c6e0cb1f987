"""Secrets in texts: certain ones by their own form, and weak ones linked with what completes them.

A credential often comes in parts: an access identifier, a secret and an endpoint, near each other.
Each part alone may be harmless (a long random word, an address), so weak parts are reported only
where a complementary part ends or begins within the same scope. Parts that overlap don't complete each
other: an address with a random word inside is just an address. The join of parts to the parts around
them is a window over positions, so its cost follows the number of parts, not of pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienflow.llm.columns import let


def either_case(word: str) -> str:
    """A pattern for an ASCII word in upper, lower or mixed case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


SECRET_NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
OWNER_NAMES = "|".join(map(either_case, ("username", "user", "login", "client_?id", "account")))

# Certain parts: the pattern, the group whose length counts, and its least length. Spans are whole matches.
# Each pattern comes with characters that every match holds, to pass over most texts quickly.
CERTAIN = {
    "assign": (rf"""({SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "[:=]"),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, "[0-9a-f]{32}"),
}
# Weak parts: a name of an owner, a word that looks drawn at random, an address of a service.
WEAK = {
    "owner": (rf"""(?<![A-Za-z0-9_])(?:{OWNER_NAMES})["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{{3,}}""", 0, 3, "[:=]"),
    "word": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{24,}", 0, 24, "[A-Za-z0-9+/_=-]{24}"),
    "endpoint": (r"(?:https?|s3|ftp|jdbc:[a-z0-9]+|[a-z]+sql|mongodb|redis|amqps?)://[A-Za-z0-9._~:@/?&=%-]+", 0, 8, "://"),
}
KINDS = [*CERTAIN, *WEAK]
# A weak part counts only with one of these at most SCOPE characters before or after it: together they give access.
COMPLETED_BY = {"owner": ("assign", "hex", "word"), "word": ("access", "owner", "endpoint"), "endpoint": ("assign", "access", "hex", "word")}
SCOPE = 300


def bits(kinds: tuple[str, ...]) -> int:
    return sum(1 << KINDS.index(k) for k in kinds)


def pieces(text: Column, kind: str) -> Column:
    """A kind's matches, left to right without overlap: the characters since the last one, and its own."""
    pattern, group, _, sign = (CERTAIN | WEAK)[kind]
    every = lambda g: F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(g))
    found = F.zip_with(every(0), every(group + 1), lambda m, g: F.struct(F.length(m).alias("size"), F.length(g).alias("counted")))
    # What lies between matches alternates with them, so their lengths add up to positions.
    placed = let(F.split(text, pattern, -1), lambda between: F.transform(found, lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(F.get(between, i)).alias("gap"), m["size"].alias("size"), m["counted"].alias("counted")
    )))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,counted:int>>")
    return F.when(text.rlike(sign) & text.rlike(pattern), placed).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``secrets``, spans (start, kind, end) in order of position.

    Positions count code points, ends exclusive; kinds are numbers in ``KINDS``. A null or empty text
    has no secrets. Repeated rows and null ids each keep a row of their own; other columns are left out.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    parts = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*[pieces(text, k) for k in KINDS]).alias("parts"))
        .select("row", "doc_id", F.explode_outer("parts").alias("p"))
        .select("row", "doc_id", "p.*")
        .repartition("row")
    )
    earlier = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit((CERTAIN | WEAK)[k][2]) for k in KINDS]), F.col("kind") + 1)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(earlier)).withColumns({
        "start": F.col("end") - F.col("size"),
        "kind": F.when(F.col("counted") >= least, F.col("kind")),
    })
    # The interval join of parts within a scope: which kinds end shortly before each part or begin shortly after.
    before, after = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.col("start").asc(), F.col("end").desc()))
    within_address = F.max(F.when(F.col("kind") == KINDS.index("endpoint"), F.col("end"))).over(before) > F.col("start")
    placed = placed.withColumn("within", F.coalesce(within_address, F.lit(False)))
    placed = placed.withColumn("kind", F.when(~((F.col("kind") == KINDS.index("word")) & F.col("within")), F.col("kind")))
    # Only the nearest part of a kind can overlap this one, and the next but one of that kind can't.
    own = Window.partitionBy("row", "kind").orderBy("start")
    placed = placed.withColumns({"prior": F.lag("end").over(own), "later": F.lead("start").over(own)})
    of_kind = lambda i, *c: F.when(F.col("kind") == i, F.struct(*c))
    linked = placed.withColumns({f"last_{i}": F.max(of_kind(i, "end", "prior")).over(before) for i in range(len(KINDS))})
    linked = linked.withColumns({f"next_{i}": F.min(of_kind(i, "start", "later")).over(after) for i in range(len(KINDS))})

    def near(i: int) -> Column:
        last, following = F.col(f"last_{i}"), F.col(f"next_{i}")
        end = F.when(last["end"] <= F.col("start"), last["end"]).otherwise(last["prior"])
        start = F.when(following["start"] >= F.col("end"), following["start"]).otherwise(following["later"])
        return F.when((F.col("start") - end <= SCOPE) | (start - F.col("end") <= SCOPE), 1 << i).otherwise(0)

    completed_by = F.element_at(F.array(*[F.lit(bits(COMPLETED_BY.get(k, ()))) for k in KINDS]), F.col("kind") + 1)
    completed = reduce(Column.bitwiseOR, map(near, range(len(KINDS)))).bitwiseAND(completed_by) != 0
    linked = linked.withColumn("counts", F.col("kind").isNotNull() & ((F.col("kind") < len(CERTAIN)) | completed))
    return linked.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("counts"), F.struct("start", "kind", "end")))).alias("secrets")
    ).drop("row")


def spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``. Other texts and the number of rows are unchanged."""
    # Spans belong to a text, so rows that share an id, or have none, meet the spans of their own text alone.
    own = F.struct("doc_id", F.md5("text").alias("text"))
    found = find_secrets(docs.select(own.alias("doc_id"), "text")).where(F.size("secrets") > 0).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "secret_doc")

    def kept(text: Column, spans: Column) -> Column:
        # Spans of different kinds may overlap: copy from the furthest end so far to the next start.
        first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
        copied = F.aggregate(spans, first, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)).alias("out")
        )).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))))
        return let(copied, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))

    # Rows travel whole, so no column can clash.
    joined = docs.select(F.struct("*").alias("row"), own.alias("secret_doc")).join(found, "secret_doc", "left")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(kept(F.col("row.text"), F.col("secrets")))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the certain kinds, a digest of their spans, and all spans."""
    certain = F.filter("secrets", lambda s: s["kind"] < len(CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(spelled(certain), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))
