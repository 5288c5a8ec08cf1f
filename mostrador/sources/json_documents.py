"""Read and write document collections as JSON Lines, with ``specs`` nested as document stores expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.sources.schemas import TABLES
from mostrador.sources.tables import Table


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write one document per line to a new directory. ``specs`` is embedded unparsed and must be valid JSON or null."""
    base_json = F.to_json(
        F.struct(*(name for name in documents_df.columns if name != "specs"))
    )
    # Valid JSON has raw line breaks only between tokens, so they are safe to replace.
    specs_fragment = F.concat(
        F.lit(',"specs":'), F.regexp_replace("specs", r"[\r\n]", " ")
    )
    documents_df.select(
        F.concat_ws(
            "", F.left(base_json, F.length(base_json) - 1), specs_fragment, F.lit("}")
        )
    ).write.text(path)


def read_documents(
    spark: SparkSession, path: str, table: Table = TABLES["catalogo"]
) -> DataFrame:
    """Read JSON Lines using the schema of ``table``, with ``specs`` as a JSON string. Fail on malformed records."""
    return spark.read.schema(table.ddl).option("mode", "FAILFAST").json(path)
