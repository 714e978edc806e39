"""Return-flag text to boolean.

Return sheets carry the flag as free text (``Yes``, `` yes ``, ``Y``,
``No``, empty, NULL ...). These expressions read it after stripping edge
white space and ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts, compared after trimming and lower-casing.
TRUE_FLAG_TEXTS = ("yes", "y", "true", "t", "1")
FALSE_FLAG_TEXTS = ("no", "n", "false", "f", "0")


def _clean(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def flag_is_true(text: Column | str) -> Column:
    """True when the flag text means yes; false for anything else, NULL included."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(_clean(text).isin(*TRUE_FLAG_TEXTS), F.lit(False))


def parse_flag(text: Column | str) -> Column:
    """Boolean of the flag text: true, false, or NULL when it is neither."""
    text = F.col(text) if isinstance(text, str) else text
    clean = _clean(text)
    return (
        F.when(clean.isin(*TRUE_FLAG_TEXTS), F.lit(True))
        .when(clean.isin(*FALSE_FLAG_TEXTS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
