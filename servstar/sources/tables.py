"""Reading the raw input tables by name, conformed to their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servstar.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Columns are bound by name, never by position; a missing column fails
    with an analysis error and extra columns are left out.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    """Location of one table inside a folder of tables (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from Parquet, conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), RAW_SCHEMAS[name])


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None where there is none yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class RawTables:
    """Lazy access to the raw tables stored under one folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def require(self, *names: str) -> None:
        """Fail before any work if one of the named tables is missing."""
        missing = []
        for name in names:
            try:
                getattr(self, name).schema  # resolving the relation checks the path
            except Exception as exc:  # analysis error for a missing path
                missing.append(f"{name}: {exc.__class__.__name__}")
        if missing:
            raise FileNotFoundError("missing input tables: " + "; ".join(missing))
