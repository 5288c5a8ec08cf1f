"""Read and write tables as CSV, JSON, ORC or Parquet files for exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.sources.tables import Table

# RFC 4180 quoting. An unquoted empty field is null and a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default, Spark truncates timestamps to millisecond precision on write.
FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

_READ_OPTIONS = {
    # With the default nullValue, Spark would also read a quoted empty field as null.
    "csv": {
        **_CSV_OPTIONS,
        "nullValue": "\0",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **FULL_PRECISION_OPTIONS},
    "json": FULL_PRECISION_OPTIONS,
    "orc": {},
    "parquet": {},
}


def read(spark: SparkSession, path: str, file_format: str, table: Table) -> DataFrame:
    """Read a file or directory using the schema of ``table``, failing on malformed records.

    Strings may contain line breaks, so CSV files are not splittable. Export large tables as multiple files.
    """
    return spark.read.load(path, file_format, table.ddl, **_READ_OPTIONS[file_format])


def write(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new directory."""
    df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])
