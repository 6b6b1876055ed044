"""Small DataFrames built from in-memory rows, such as a fitted model or its metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from mappings, keeping only the columns in ``schema``.

    Converting through Arrow gives Spark a local relation of known size; a plain list would become
    an RDD that starts Python workers on every use.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
