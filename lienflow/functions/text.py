"""Column functions for recognised text, amounts and object keys.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default (str.isspace()).
PY_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Characters a money amount is made of; everything else is deleted before the amount rule.
CURRENCY_CHARS_PATTERN = r"[^0-9$.,]"
# An amount text that is a complete amount with cents.
AMOUNT_PATTERN = r"^[0-9,]*\.[0-9]{2}$"
# Recognition confidence (truncated to an integer) must exceed this.
CONFIDENCE_FLOOR = 60

STATE_LIEN = "Notice of State Tax Lien"
FEDERAL_LIEN = "Notice of Federal Tax Lien"
FINANCING_STATEMENT = "Lien Financing Stmt"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_confident(conf: Column | str = "conf") -> Column:
    """True when the confidence truncated toward zero exceeds 60, as int(conf) > 60."""
    c = _col(conf)
    return (c >= F.lit(CONFIDENCE_FLOOR + 1)) & ~F.isnan(c)


def clean_text(text: Column | str) -> Column:
    """Newlines become spaces, form feeds are deleted, Python whitespace is stripped from both ends."""
    return F.btrim(F.translate(_col(text), "\n\f", " "), F.lit(PY_WHITESPACE))


def encode_text(text: Column | str) -> Column:
    """The text as UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")


def currency_chars(text: Column | str) -> Column:
    """Delete every character except ASCII digits, '$', '.' and ','."""
    return F.regexp_replace(_col(text), CURRENCY_CHARS_PATTERN, "")


def total_amount_text(chars: Column | str) -> Column:
    """The amount after the last '$': up to two characters past the next '.', else only one character.

    No '$' gives ''. Applied to the output of :func:`currency_chars`.
    """
    s = _col(chars)
    tail = F.substring_index(s, "$", -1)
    dot = F.instr(tail, ".")
    return (
        F.when(F.instr(s, "$") == 0, F.lit(""))
        .when(dot == 0, F.left(tail, F.lit(1)))
        .otherwise(F.left(tail, dot + 2))
    )


def parse_amount(amount_text: Column | str) -> Column:
    """``decimal(18,2)`` of an amount text with exactly two decimals, commas ignored; else null."""
    t = _col(amount_text)
    return F.when(
        t.rlike(AMOUNT_PATTERN),
        F.regexp_replace(t, ",", "").try_cast("decimal(18,2)"),
    )


def tokenize(text: Column | str) -> Column:
    """Split on the space character only and drop empty pieces; tabs stay inside tokens."""
    return F.array_remove(F.split(_col(text), " "), "")


def base_name(key: Column | str) -> Column:
    """The part of a key after its last '/'."""
    return F.substring_index(_col(key), "/", -1)


def file_stem(key: Column | str) -> Column:
    """Base name without its last extension; leading dots never start an extension."""
    return F.regexp_replace(base_name(key), r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")


def template_type(stem: Column | str) -> Column:
    """The stem after its first hyphen, or '' when it has none."""
    return F.regexp_extract(_col(stem), r"(?s)^[^-]*-(.*)$", 1)


def file_suffix(key: Column | str) -> Column:
    """Text after the last '.' of the base name; '' when there is none or that dot starts the name."""
    name = base_name(key)
    last_dot = F.length(name) - F.length(F.substring_index(name, ".", -1))
    return F.when(last_dot <= 1, F.lit("")).otherwise(F.substring_index(name, ".", -1))


def page_scan_key(document_id: Column | str) -> Column:
    """Object key of a filing's page-1 scan: ``id-<id>-pagenum-1.tiff``."""
    return F.concat(F.lit("id-"), _col(document_id).cast("string"), F.lit("-pagenum-1.tiff"))
