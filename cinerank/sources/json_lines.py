"""JSON lines sink and reader.

Spark writes one UTF-8 object per line with every column as a key, doubles in their
shortest exact decimal form, so reading back with the declared schema returns the
same values to the last bit. Titles keep quotes, commas and Unicode as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of JSON lines files (fails if the folder exists)."""
    df.write.option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by ``write_json_lines`` with a declared schema (no inference)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
