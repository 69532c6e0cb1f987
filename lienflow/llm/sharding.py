"""Placing records into weighted shards by rendezvous hashing.

A record's key and the list of shards decide its place: every shard draws a score from the key, and
the best one takes the record. With another shard, only the records that it wins move; with one
less, only its own do. Larger weights win proportionally more keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Numbering splits each shard into this many parts, so that no task numbers a whole shard.
PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``. A null key is a key like any other."""

    def score(shard: int) -> Column:
        # The top 53 bits as a number in (0, 1]; -ln(u) / weight is the first arrival of a shard's own clock.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / F.lit(2.0**53)
        return F.struct((-F.log(u) / F.lit(float(weights[shard]))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[score(s) for s in range(len(weights))]))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Each document's shard and its slot there, numbered from 0 without gaps.

    ``grown`` lists the weights after a change; ``grown_shard`` says where the document goes then
    (null without it). A null text has size 1 and the checksum of no bytes. Rows that are equal in
    id and text lie in one shard, each in a slot of its own: they are counted before the shuffle, so
    a row repeated very often costs no more than any other.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part")
    shard = rendezvous_shard(F.col("doc_id"), weights).alias("shard")
    # At most shards x PARTS rows, whatever the input, from the ids alone.
    parts = docs.select(shard, part).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("shard").orderBy("part")) - F.col("held")
    )
    text = F.coalesce(docs["text"], F.lit(""))
    rows = (
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .groupBy("doc_id", "size", "text_crc32")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("*", shard, part, (rendezvous_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("upto", F.sum("copies").over(within))
        .join(F.broadcast(parts.drop("held")), ["shard", "part"])
        .withColumn("slot", F.explode(F.sequence(F.col("before") + F.col("upto") - F.col("copies"), F.col("before") + F.col("upto") - 1)))
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight equal shards, and where each would lie with a ninth."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), [1.0] * 8, [1.0] * 9)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
