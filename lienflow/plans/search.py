"""A stored search index over recognised pages: which pages hold a term, and where on the page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.functions.text import PY_WHITESPACE, is_confident
from lienflow.operators import words as W
from lienflow.plans.recognition import CONFIDENT_SQL, LATEST_WORDS_SQL
from lienflow.session import fresh_folder
from lienflow.sources.tables import Tables

PAGE = ["document_id", "page"]
# Words that one task of building the index works on, so that its memory doesn't grow with the table.
TASK_WORDS = 500_000
INDEX = "term string, document_id long, page int, positions array<int>"
# What is stripped from both ends of a term: all but letters, combining marks and decimal digits.
_ENDS = r"^[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+$"


def terms(text: F.Column) -> F.Column:
    """The search terms of a word: its pieces between white space, stripped and in lower case."""
    pieces = F.split(F.translate(text, PY_WHITESPACE, " " * len(PY_WHITESPACE)), " ")
    return F.array_remove(F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, _ENDS, ""))), "")


def page_terms(raw_words: DataFrame) -> DataFrame:
    """(term, document_id, page, positions): the places of each term among the latest confident words of each page."""
    latest = W.latest_recognition(raw_words.select(*PAGE, "recognized_at", "level", "conf", "word_idx", "text"))
    words = W.word_rows(latest).where(is_confident("conf"))
    found = words.select(*PAGE, "word_idx", F.explode(terms(F.col("text"))).alias("term"))
    return found.groupBy("term", *PAGE).agg(F.array_sort(F.collect_set("word_idx")).alias("positions"))


def build_index(raw_words: DataFrame, folder: str) -> None:
    """Write the index to ``folder``, replacing an older one.

    Files cover ranges of terms and are sorted within, so a lookup opens one file, or those of a term
    that is so common that its pages fill several, and skips all other row groups by their statistics.
    """
    tasks = max(int(raw_words.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw_words.count() // TASK_WORDS + 1)
    rows = page_terms(raw_words.repartition(tasks, *PAGE))
    rows.repartitionByRange(tasks, "term", *PAGE).sortWithinPartitions("term", *PAGE).write.mode("overwrite").parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(folder)


def find_phrase(spark: SparkSession, folder: str, phrase: str) -> DataFrame:
    """(document_id, page, position) where the words of ``phrase`` stand one after the other."""
    wanted = spark.createDataFrame([(phrase,)], "text string").select(terms(F.col("text"))).first()[0]
    found = None
    for offset, term in enumerate(wanted):
        places = read_index(spark, folder).where(F.col("term") == term).select(*PAGE, F.explode("positions").alias("position"))
        places = places.withColumn("position", F.col("position") - offset)
        found = places if found is None else found.join(places, [*PAGE, "position"], "left_semi")
    return spark.createDataFrame([], "document_id long, page int, position int") if found is None else found


def search_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The search index of all recognised pages, as stored."""
    folder = folder or fresh_folder(spark, "search_index")
    build_index(Tables(spark, root).ocr_words, folder)
    return read_index(spark, folder)


_SPACES = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in PY_WHITESPACE) + "]"
SEARCH_INDEX_SQL = f"""
SELECT term, document_id, page, list_sort(list(DISTINCT word_idx)) AS positions
FROM (SELECT document_id, page, word_idx, lower(regexp_replace(piece, '^[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+$', '', 'g')) AS term
      FROM (SELECT document_id, page, word_idx, unnest(regexp_split_to_array(text, '{_SPACES}+')) AS piece
            FROM ({LATEST_WORDS_SQL}) WHERE level = 5 AND {CONFIDENT_SQL}))
WHERE term <> '' GROUP BY term, document_id, page
"""
