"""Flat files that lose nothing: text, nulls, empty values and lists come back as they were.

Every row is one line of a CSV file with a header, so large files are read by
many tasks at once.  In a field a backslash always begins one of these:

    \\N null    \\e empty text    \\n \\r \\0 line breaks and the zero character    \\b a backslash

Lists, maps and structs are written as JSON, all else as Spark casts it to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from starloom.sources.layers import newest, write_together

NULL, EMPTY = "\\N", "\\e"
#: The backslash comes first when writing and last when reading.
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_NESTED = (ArrayType, MapType, StructType)


def _written(field: StructField) -> Column:
    text = F.to_json(f"`{field.name}`") if isinstance(field.dataType, _NESTED) else F.col(f"`{field.name}`").cast("string")
    escaped = text
    for plain, escape in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(plain), F.lit(escape))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).otherwise(escaped).alias(field.name)


def _value(name: str, kind: DataType) -> Column:
    text = F.col(f"`{name}`")
    for plain, escape in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    text = F.when(F.col(f"`{name}`") == EMPTY, "").when(F.col(f"`{name}`") != NULL, text)
    if isinstance(kind, _NESTED):
        return F.from_json(text, kind).alias(name)
    return (text if isinstance(kind, StringType) else text.cast(kind)).alias(name)


def export_flat_file(df: DataFrame, path: str) -> None:
    df.select(*map(_written, df.schema)).write.options(**_CSV).csv(path)


def import_flat_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file written by ``export_flat_file``, with its declared types.  A value
    that doesn't fit its type stops the import rather than becoming null."""
    text = StructType([StructField(f.name, StringType()) for f in schema])
    return spark.read.schema(text).options(**_CSV).option("enforceSchema", "false").csv(path).select(*[_value(f.name, f.dataType) for f in schema])


def stage_flat_file(spark: SparkSession, path: str, schema: StructType, root: str, table: str) -> DataFrame:
    """Replaces the staging table by what a file holds and returns it; a failed import leaves the one before."""
    write_together(spark, root, {table: import_flat_file(spark, path, schema)})
    return spark.read.parquet(f"{newest(spark, root)}/{table}.parquet")
