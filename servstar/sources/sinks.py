"""Writing tables by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UnexpectedColumns(ValueError):
    """Raised when rows carry columns that the target table lacks; nothing was written."""


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns of ``schema``, bound by name in any order; missing ones are NULL."""
    extra = sorted(set(df.columns) - set(schema.names))
    if extra:
        raise UnexpectedColumns(f"columns unknown to the target: {', '.join(extra)}")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append_by_name(df: DataFrame, path: str, schema: StructType) -> None:
    """Append rows to a Parquet table of the given schema; see :func:`bind_by_name`."""
    bind_by_name(df, schema).write.mode("append").parquet(path)
