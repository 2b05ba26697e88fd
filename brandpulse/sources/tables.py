"""Reading the delivered tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brandpulse.schema import TABLE_SCHEMAS
from brandpulse.session import table_path


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps written without a zone read back as TIMESTAMP_NTZ.
    ts = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, ts) and isinstance(declared, ts)


def enforce_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``declared`` and project it to exactly those columns and types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        *[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table, checking it against its declared schema.

    Only the footer is read to check the schema; the scan stays lazy, so
    filters and column pruning still reach the Parquet reader.
    """
    declared = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return enforce_schema(df, declared, name)
