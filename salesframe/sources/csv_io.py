"""CSV sink and typed CSV source that round-trip every value exactly.

Files are UTF-8 with a header line and RFC 4180 quoting (a quote inside a
quoted field is doubled). Edge spaces are kept, an empty text is written
as ``""`` and read back as empty text while NULL is an empty field,
timestamps keep microseconds with their offset, and doubles are written
with enough digits to read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# When reading, an unquoted empty field is first turned into this token and
# then into NULL, while a quoted empty field stays empty text. (With the
# default empty token both would become NULL.)
_READ_NULL_TOKEN = "\u0000"

#: Rows in a CSV file. One task reads a file whole if quoted fields may hold line breaks.
FILE_ROWS = 100_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def csv_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}"


def write_csv(df: DataFrame, folder: str, table: str) -> str:
    """Write ``df`` as the CSV folder ``folder/table``, replacing an earlier export; files hold ``FILE_ROWS`` rows at most."""
    path = csv_path(folder, table)
    df.write.mode("overwrite").options(**_COMMON, maxRecordsPerFile=FILE_ROWS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files against an explicit schema, skipping the header line.

    ``multi_line`` is needed only when quoted fields hold line breaks; it
    stops a file from being split across tasks, so it is off by default.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON, multiLine=str(multi_line).lower(), mode="FAILFAST", nullValue=_READ_NULL_TOKEN)
        .csv(path)
    )
