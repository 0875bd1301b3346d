"""Write DataFrames as CSV and read them back losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit
from pyspark.sql.types import StructType

from ordermill.functions.columns import column
from ordermill.functions.numbers import NUMBER_TYPE

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}
_PLAIN_NUMBER_FORMAT = "0." + "#" * 18


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header, even if ``df`` is empty.

    Reading the files in name order preserves any sort order. Nulls are written as empty fields,
    amounts with two decimal places, and unrounded numbers without exponents or trailing zeros.

    Args:
        compression: A codec such as ``gzip``. Readers infer it from the file extension.
    """
    formatted_cols = {
        name: call_function("format_number", column(name), lit(_PLAIN_NUMBER_FORMAT))
        for name, dtype in df.dtypes
        if dtype == NUMBER_TYPE
    }
    df.withColumns(formatted_cols).write.options(**_CSV_OPTIONS).csv(
        str(path), compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` using the original DataFrame's schema."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(str(path))
    )
