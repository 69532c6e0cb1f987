"""Column helpers shared by the operators that run on DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often ``body`` names it.

    A plain column that a lambda mentions may be inlined there and computed for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for a null text."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    # Splitting at a single character is much faster than at a pattern, and few texts need the repair.
    return let(spaced, lambda s: F.when(
        s.contains("  ") | s.startswith(" ") | s.endswith(" ") | (s == ""), F.array_remove(F.split(s, " "), "")
    ).otherwise(F.split(s, " ")))


def joined(hashes: Column, size: int) -> Column:
    """Hashes of runs twice as long, from those of every run of ``size`` elements; none when too few."""
    return let(hashes, lambda h: F.when(F.size(h) > size, F.zip_with(
        F.slice(h, F.lit(1), F.size(h) - size), F.slice(h, F.lit(size + 1), F.size(h) - size), lambda a, b: F.xxhash64(a, b)
    )).otherwise(F.array().cast("array<bigint>")))


def windows(hashes: Column, doublings: int) -> Column:
    """Hashes of every run of 2 ** doublings consecutive elements; none when there are fewer elements."""
    for k in range(doublings):
        hashes = joined(hashes, 2**k)
    return hashes
