"""Column name validation for order tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    lit,
    sort_array,
    when,
    zip_with,
)

from ordermill.errors import SchemaError
from ordermill.model import ORDER_FIELDS


def require_order_columns(
    names: Sequence[str], required: Sequence[str] = ORDER_FIELDS
) -> None:
    """Raise a single ``SchemaError`` listing all missing and duplicate column names, if any.

    Required names are case-sensitive, and extra columns are allowed. Names that differ only in
    case count as duplicates, because they would be ambiguous in Spark.
    """
    name_counts = Counter(name.lower() for name in names)
    errors = {
        "missing required columns": {name for name in required if name not in names},
        "duplicate columns": {name for name in names if name_counts[name.lower()] > 1},
    }
    messages = [
        f"{error}: {', '.join(sorted(cols))}" for error, cols in errors.items() if cols
    ]
    if messages:
        raise SchemaError("; ".join(messages))


def resolve_name_collisions(names: Sequence[str], taken: Iterable[str]) -> list[str]:
    """Return unique column names, prefixing duplicates and names in ``taken`` with ``input_``.

    Comparison is case-insensitive, as in Spark. The empty name is always reserved.
    """
    used = {"", *map(str.lower, taken)}
    input_names = set(map(str.lower, names))
    result = []
    for name in names:
        if name.lower() in used:
            while name.lower() in used or name.lower() in input_names:
                name = f"input_{name}"
        used.add(name.lower())
        result.append(name)
    return result


def check_header(header: Column) -> dict[str, Column]:
    """Return sorted arrays of the missing, duplicate and extra names in a header array column.

    These names never become Spark columns, so the comparison is case-sensitive.
    """
    required = lit(list(ORDER_FIELDS))
    names = sort_array(header)
    next_names = F.slice(names, 2, array_size(header))
    duplicates = array_compact(
        zip_with(names, next_names, lambda a, b: when(a == b, a))
    )
    return {
        "missing_columns": sort_array(array_except(required, header)),
        "duplicate_columns": sort_array(array_distinct(duplicates)),
        "extra_columns": sort_array(array_except(header, required)),
    }
