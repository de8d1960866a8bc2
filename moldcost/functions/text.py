"""Name normalisation and Unicode-aware text helpers.

Names are compared after NFKC, lower-casing, removing white space and company
suffixes, and turning the kanji numerals 一 to 九 into digits, so that width, case,
spacing and suffix variants of one name meet.  Spark has no NFKC function, so that
one step is an Arrow-batched pandas UDF; the rest are built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Kanji numerals one to nine and the digits that replace them.
KANJI_DIGITS = "一二三四五六七八九"
ASCII_DIGITS = "123456789"

# Company suffixes removed from names (after NFKC, ㈱ and （株） read as (株)).
COMPANY_SUFFIXES = ["株式会社", "(株)"]


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC of each value; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def nfkc_lower(c: Column) -> Column:
    """NFKC then lower case, the form questions are searched in."""
    return F.lower(nfkc(c))


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_name(c: Column) -> Column:
    """The matching form of a name mention or master name."""
    out = F.regexp_replace(nfkc_lower(c), r"(?U)\s+", "")
    for suffix in COMPANY_SUFFIXES:
        out = F.replace(out, F.lit(suffix), F.lit(""))
    return F.translate(out, KANJI_DIGITS, ASCII_DIGITS)


def normalize_text_py(v: str) -> str:
    """The same normalisation in plain Python, for constants such as catalog synonyms."""
    out = unicodedata.normalize("NFKC", v).lower()
    out = "".join(ch for ch in out if not ch.isspace())
    for suffix in COMPANY_SUFFIXES:
        out = out.replace(suffix, "")
    return out.translate(str.maketrans(KANJI_DIGITS, ASCII_DIGITS))
