"""Date format detection for sources that do not declare their format."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    mode,
    struct,
    when,
)

from ordermill.functions.dates import DATE_FORMATS, parse_date
from ordermill.functions.text import clean_text
from ordermill.model import RowLayout
from ordermill.operators.joins import sparse_lookup
from ordermill.storage.scratch import materialize

_NO_FORMAT = ""


def with_detected_dates(raw_df: DataFrame, layout: RowLayout) -> DataFrame:
    """Parse each export's ``order_date`` using only the format of its first parseable date.

    Each export is assumed to use a single format, which is added as ``date_format``. Both columns
    are null if the export has no parseable date. If the layout has no ``export_keys``, each run is
    treated as one export.
    """
    df = raw_df.withColumn("order_date", clean_text(col("order_date")))
    parsed_dates = {fmt: parse_date(col("order_date"), fmt) for fmt in DATE_FORMATS}
    row_format = coalesce(
        *(when(date.isNotNull(), fmt) for fmt, date in parsed_dates.items())
    )
    keys = [*layout.run_keys, *layout.export_keys]
    position = (
        struct(*layout.position) if len(layout.position) > 1 else col(*layout.position)
    )
    formats = (
        df.groupBy(*keys, row_format.alias("format"))
        .agg(F.min(position).alias("first"))
        .groupBy(*keys)
        .agg(
            min_by("format", when(isnotnull("format"), col("first"))).alias(
                "date_format"
            )
        )
    )
    if keys:
        df = _with_formats(df, formats, keys, layout)
    else:
        df = df.withColumn("date_format", lit(formats.first()[0]).cast("string"))
    candidates = (
        when(col("date_format") == fmt, date) for fmt, date in parsed_dates.items()
    )
    return df.withColumn("order_date", coalesce(*candidates))


def _with_formats(
    df: DataFrame, formats: DataFrame, keys: list[str], layout: RowLayout
) -> DataFrame:
    """Add each export's ``date_format``, joining only formats other than the most common one."""
    date_format = col("date_format")
    formats = formats.withColumn("date_format", coalesce(date_format, lit(_NO_FORMAT)))
    formats = materialize(formats, dense=True)
    (most_common,) = formats.agg(mode(date_format, deterministic=True)).first()
    most_common = lit(most_common or _NO_FORMAT)
    df = sparse_lookup(
        df, formats.filter(date_format != most_common), keys, spread_by=layout.position
    )
    keys_not_null = reduce(and_, map(isnotnull, keys))
    date_format = coalesce(date_format, when(keys_not_null, most_common))
    return df.withColumn("date_format", when(date_format != _NO_FORMAT, date_format))
