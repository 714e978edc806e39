"""Tests and casts of CSV field text for the load types.

Type names follow the warehouse's: INTEGER, FLOAT64, BOOLEAN, STRING, DATE
and TIMESTAMP. Every test is NULL-tolerant at the call site: a NULL
(empty) field always passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.flags import FALSE_FLAG_TEXTS, TRUE_FLAG_TEXTS

INTEGER = "INTEGER"
FLOAT64 = "FLOAT64"
BOOLEAN = "BOOLEAN"
STRING = "STRING"
DATE = "DATE"
TIMESTAMP = "TIMESTAMP"
KNOWN_TYPES = (INTEGER, FLOAT64, STRING, BOOLEAN, TIMESTAMP, DATE)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

SPARK_TYPES = {
    INTEGER: "bigint", FLOAT64: "double", BOOLEAN: "boolean", STRING: "string",
    DATE: "date", TIMESTAMP: "timestamp",
}


def is_integer_text(v: Column) -> Column:
    """Optional sign and digits, within the 64-bit range."""
    return v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()


def is_decimal_text(v: Column) -> Column:
    """Optional sign, digits with an optional fraction, optional exponent."""
    return v.rlike(DECIMAL_PATTERN)


def is_true_false_text(v: Column) -> Column:
    """'true' or 'false' in any case (what inference calls BOOLEAN)."""
    return F.lower(v).isin("true", "false")


def is_flag_text(v: Column) -> Column:
    """Any boolean spelling a load accepts: yes/no, true/false, y/n, t/f, 1/0, any case."""
    return F.lower(v).isin(*TRUE_FLAG_TEXTS, *FALSE_FLAG_TEXTS)


def is_date_text(v: Column) -> Column:
    """Exactly YYYY-MM-DD naming a real calendar day."""
    return v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


TIMESTAMP_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}.*)?$"


def is_timestamp_text(v: Column) -> Column:
    """A date or date-time text Spark can read as a timestamp (cheap pattern test first)."""
    return v.rlike(TIMESTAMP_PREFIX) & F.try_to_timestamp(v).isNotNull()


def flag_value(v: Column) -> Column:
    low = F.lower(v)
    return F.when(low.isin(*TRUE_FLAG_TEXTS), F.lit(True)).when(low.isin(*FALSE_FLAG_TEXTS), F.lit(False))


def parses_as(v: Column, type_name: str) -> Column:
    """True when the (non-NULL) text loads as ``type_name``; unknown type names never load."""
    checks = {
        INTEGER: is_integer_text, FLOAT64: is_decimal_text, BOOLEAN: is_flag_text,
        DATE: is_date_text, TIMESTAMP: is_timestamp_text,
    }
    if type_name == STRING:
        return F.lit(True)
    if type_name not in checks:
        return F.lit(False)
    return checks[type_name](v)


def cast_text(v: Column, type_name: str) -> Column:
    """The typed value of a text that passed :func:`parses_as`."""
    if type_name == INTEGER:
        return v.try_cast("bigint")
    if type_name == FLOAT64:
        return v.try_cast("double")
    if type_name == BOOLEAN:
        return flag_value(v)
    if type_name == DATE:
        return F.try_to_date(v, "yyyy-MM-dd")
    if type_name == TIMESTAMP:
        return F.try_to_timestamp(v)
    return v
