"""CSV interchange: write a table with a header and read it back with a declared schema.

Array columns travel as JSON text. Text is quoted and escaped so that commas, quotes and line
breaks survive. Nulls are written as ``\\N`` and empty strings as ``""``, so the two stay
distinct after a round trip. A text that is itself ``\\N`` gets one more backslash in front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"
NULL_TEXT = "\\N"


def _escaped(name: str) -> Column:
    return F.when(F.col(name).rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(name))).otherwise(F.col(name)).alias(name)


def _unescaped(name: str) -> Column:
    return F.when(F.col(name).rlike(r"^\\\\+N$"), F.expr(f"substring(`{name}`, 2)")).otherwise(F.col(name)).alias(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; nested columns become JSON text."""
    cols = [F.to_json(c.name).alias(c.name) if isinstance(c.dataType, (ArrayType, MapType, StructType))
            else _escaped(c.name) if isinstance(c.dataType, StringType) else F.col(c.name) for c in df.schema.fields]
    (df.select(*cols).write.option("header", True).option("escape", '"').option("quote", '"')
     .option("emptyValue", '""').option("nullValue", NULL_TEXT).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: the table read back with ``schema`` (JSON text parsed back into
    nested columns), and the raw lines of rows that failed to parse."""
    text_schema = StructType([StructField(f.name, StringType() if isinstance(f.dataType, (ArrayType, MapType, StructType))
                                          else f.dataType, True) for f in schema.fields]
                             + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(text_schema).option("header", True).option("multiLine", True)
           .option("escape", '"').option("quote", '"').option("encoding", encoding)
           .option("nullValue", NULL_TEXT).option("emptyValue", "")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path)).cache()
    cols = [F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType))
            else _unescaped(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return raw.where(F.col(CORRUPT).isNull()).select(*cols), raw.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
