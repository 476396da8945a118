"""Headed CSV files as inputs and outputs.

The reader takes every field as text and then casts by header name, so a
file with reordered columns loads the same and a malformed value fails the
cast instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servstar.sources.tables import conform

# Field texts read as missing values, as spreadsheet exports write them.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "NULL", "null", "nan"]

# Stands for an empty field while parsing; no text has it.
NO_VALUE = "\x01"


def read_csv(spark: SparkSession, path: str, schema: StructType,
             missing_tokens: list[str] | None = None,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
             optional: tuple[str, ...] = (), multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file or folder of part files into ``schema`` by column name.

    Columns named in ``optional`` may be absent from the file and are then NULL.
    An empty field is NULL and a quoted empty one (``""``) is empty text, unless
    ``missing_tokens`` has the empty text too. Large files are split among
    tasks; fields with line breaks need ``multi_line``, which reads a file whole.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", multi_line).option("nullValue", NO_VALUE).csv(path))
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    cleaned = []
    for f in schema.fields:
        if f.name not in raw.columns and f.name in optional:
            cleaned.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f.name)
        text = F.when(~text.isin(tokens), text)
        if f.dataType.simpleString() == "timestamp_ntz":
            cleaned.append(F.to_timestamp_ntz(text, F.lit(timestamp_format)).alias(f.name))
        elif f.dataType.simpleString() in ("bigint", "int"):
            # integral columns may be written as 90.0 by spreadsheet tools
            cleaned.append(text.cast("double").cast(f.dataType).alias(f.name))
        else:
            cleaned.append(text.cast(f.dataType).alias(f.name))
    return conform(raw.select(*cleaned), schema)


def write_csv(df: DataFrame, path: str,
              timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> None:
    """Write a headed CSV folder; NULL becomes an empty field, empty text a quoted one; text keeps its edge spaces."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", timestamp_format).option("dateFormat", "yyyy-MM-dd")
       .csv(path))


# The four inputs of a warehouse load, as ``<folder>/<name>.csv`` (file or folder of parts).
CSV_INPUTS = ("clienti", "fornitori", "operatori", "richieste")


def read_csv_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four load inputs from CSV; fail before any work if one is missing.

    Request files exported without an arrival time (``ricevuto_il``) load
    with it NULL: each request is then expected once.
    """
    from servstar.schemas import RAW_SCHEMAS
    tables, missing = {}, []
    for name in CSV_INPUTS:
        path = f"{folder.rstrip('/')}/{name}.csv"
        try:
            tables[name] = read_csv(spark, path, RAW_SCHEMAS[name], optional=("ricevuto_il",))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(f"{name}: {exc.__class__.__name__}")
    if missing:
        raise FileNotFoundError("missing input files: " + "; ".join(missing))
    return tables
