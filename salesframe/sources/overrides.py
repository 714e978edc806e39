"""Column type overrides kept as a JSON file: ``{table: {column: type name}}``.

A missing file, unreadable JSON or a wrong shape is not fatal: it is
logged as a warning and the load falls back to plain inference (no
overrides). The result has the shape of the ``type_overrides`` table.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("salesframe")

OVERRIDE_SCHEMA = "table_name string, column_name string, type_name string"


def overrides_from_mapping(spark: SparkSession, mapping: dict) -> DataFrame:
    rows = [
        (table, column, type_name)
        for table, columns in mapping.items()
        for column, type_name in (columns or {}).items()
    ]
    return spark.createDataFrame(rows, OVERRIDE_SCHEMA)


def read_overrides_json(spark: SparkSession, path: str) -> DataFrame:
    """Overrides from a JSON file; no overrides (with a warning) when it is missing or malformed."""
    try:
        text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    except Exception as err:  # missing file: plain inference
        log.warning("no override file at %s (%s); using plain inference", path, type(err).__name__)
        return spark.createDataFrame([], OVERRIDE_SCHEMA)
    try:
        mapping = json.loads(text)
        if not isinstance(mapping, dict) or not all(isinstance(v, dict) for v in mapping.values()):
            raise ValueError("expected an object of objects")
        return overrides_from_mapping(spark, mapping)
    except ValueError as err:
        log.warning("override file %s is malformed (%s); using plain inference", path, err)
        return spark.createDataFrame([], OVERRIDE_SCHEMA)
