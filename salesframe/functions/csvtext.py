"""CSV text and column-name expressions, evaluated inside Spark.

A staged line is split into fields on commas outside double quotes;
enclosing quotes are removed and a doubled quote inside them reads as one
quote. Splitting is one regular-expression scan per line in the JVM, so a
landing folder of any size is parsed by the executors in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field follows a comma (one is put before the line), and is a run of texts
# without commas and of quoted texts, in any order. A quote that isn't closed
# reaches to the line's end. All quantifiers are possessive, so matching never
# backtracks or recurses and fields thousands of characters long are safe.
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

UNNAMED_FIELD = "unnamed_field"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_csv_fields(line: Column | str) -> Column:
    """Array of the line's field texts (quotes removed); an empty field is empty text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def null_if_empty(fields: Column) -> Column:
    """The same array with empty fields as NULL."""
    return F.transform(fields, lambda f: F.when(f == "", F.lit(None).cast("string")).otherwise(f))


def normalize_name(name: Column | str) -> Column:
    """Safe lower-case column name of a header text.

    Each run of characters other than ASCII letters and digits becomes one
    '_', edge '_' are stripped and the result is lower-cased; nothing left
    gives 'unnamed_field' and a leading digit gets the prefix 'n_'.
    """
    cleaned = F.lower(F.regexp_replace(F.regexp_replace(F.coalesce(_c(name), F.lit("")), "[^A-Za-z0-9]+", "_"), "^_+|_+$", ""))
    return (
        F.when(cleaned == "", F.lit(UNNAMED_FIELD))
        .when(cleaned.rlike("^[0-9]"), F.concat(F.lit("n_"), cleaned))
        .otherwise(cleaned)
    )


def dedupe_names(names: Column | str) -> Column:
    """Make an array of names unique, left to right.

    A name keeps its text if no earlier position took it; otherwise it takes
    ``name_k`` for the lowest k >= 1 that no earlier position took. So
    ``a, a, a`` and ``a, a_1, a`` both give ``a, a_1, a_2``.
    """
    def step(taken: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(taken) + 1), lambda k: F.concat(name, F.lit("_"), k.cast("string"))
        )
        free = F.filter(candidates, lambda c: ~F.array_contains(taken, c))
        chosen = F.when(~F.array_contains(taken, name), name).otherwise(F.element_at(free, 1))
        return F.concat(taken, F.array(chosen))

    return F.aggregate(_c(names), F.array().cast("array<string>"), step)
