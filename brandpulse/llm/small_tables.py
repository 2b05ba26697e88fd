"""Tables of a few rows that the driver has, as Spark tables without Python tasks."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of ``rows`` with the columns of a DDL string."""
    kind = T.StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in kind]
    arrays = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, kind)]
    return spark.createDataFrame(pa.table(arrays, names=kind.names), kind)
