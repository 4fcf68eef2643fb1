"""CSV files with headers, read by position with an explicit schema. Malformed records never fail a job.

A missing, empty or unparseable field becomes null without affecting other fields. Extra fields are
dropped, whitespace is preserved, quotes in quoted fields are escaped by doubling, and backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FloatType, IntegerType, StructType

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(2**18),
}
_FILE_OPTIONS = {**_DIALECT, "header": "true", "recursiveFileLookup": "true"}

# Stricter than Spark's casts, which also accept surrounding whitespace, "12f" and non-ASCII digits.
_NUMBER_PATTERNS = {
    IntegerType(): r"\A[+-]?[0-9]+\z",
    FloatType(): r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z",
}


def read_csv(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read a file, or all files under a directory. ``options`` are passed to Spark's CSV reader."""
    reader = spark.read.schema(_to_string_schema(schema)).options(
        **{**_FILE_OPTIONS, **options}
    )
    return reader.csv(path).select(*_cast_columns(schema))


def stream_csv(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream files from a directory, using the same parsing rules as ``read_csv``."""
    reader = spark.readStream.schema(_to_string_schema(schema)).options(
        **{**_FILE_OPTIONS, **options}
    )
    return reader.csv(path).select(*_cast_columns(schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files, each with a header. Booleans are formatted as ``True`` and ``False``."""
    boolean_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    formatted_df = df.withColumns(
        {name: F.initcap(F.col(name).cast("string")) for name in boolean_cols}
    )
    formatted_df.write.options(**_DIALECT, header="true").csv(path)


def with_csv_fields(df: DataFrame, csv_col: str, schema: str) -> DataFrame:
    """Parse the CSV record in ``csv_col`` and append its fields as columns."""
    record = F.from_csv(csv_col, _to_string_schema(schema), _DIALECT)
    return df.withColumn("_record", record).select(
        *df.columns, *_cast_columns(schema, "_record.")
    )


def _to_string_schema(schema: str) -> str:
    return ", ".join(f"{name} string" for name in StructType.fromDDL(schema).names)


def _cast_columns(schema: str, prefix: str = "") -> list[Column]:
    def cast_or_null(raw_value: Column, data_type: DataType) -> Column:
        pattern = _NUMBER_PATTERNS.get(data_type)
        is_valid = raw_value != "" if pattern is None else raw_value.rlike(pattern)
        return F.when(is_valid, raw_value.try_cast(data_type))

    return [
        cast_or_null(F.col(prefix + field.name), field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
