"""Validate orders against the rules and split them into accepted and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from ordermill.functions.columns import column, with_column_evaluated_once
from ordermill.functions.text import clean_text
from ordermill.model import (
    DEFAULT_LAYOUT,
    DEFAULT_SETTINGS,
    DERIVED_COLUMNS,
    DuplicatePolicy,
    RowLayout,
    RunSettings,
)
from ordermill.operators.date_detection import with_detected_dates
from ordermill.operators.duplicates import (
    ROW_DIGEST,
    find_first_occurrences,
    flag_rows,
    keep_first,
    find_duplicate_candidates,
    row_digest,
)
from ordermill.operators.joins import join_flags
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.rules import (
    FAULT_MASK,
    violates,
    field_faults,
    is_accepted,
    build_fault_mask,
    rejection_reasons,
)
from ordermill.operators.schema import resolve_name_collisions, require_order_columns
from ordermill.storage.scratch import materialize

# True for the first occurrence of a row digest and of an order id, respectively; null afterwards.
_FIRST_OCCURRENCE_FLAGS = ("_is_original", "_owns_id")


def check_fields(raw: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normalise the rows and add the ``fault_mask`` of the twelve field rules. No shuffle."""
    normalized = normalize_orders(raw, settings.date_formats)
    return with_column_evaluated_once(
        normalized, FAULT_MASK, field_faults(settings.supported_statuses)
    )


def validate_orders(
    raw: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
    layout: RowLayout = DEFAULT_LAYOUT,
    seen: DataFrame | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Validate every row against all fourteen rules.

    Args:
        raw: The ten order fields (strings or typed), any extra columns, and the ``layout`` columns.
        seen: The ``get_first_seen_keys`` output of previous loads, whose rows are all treated as
            preceding ``raw``.
        in_place: Detect duplicates eagerly and join their flags back instead of shuffling the full
            rows. The result is the same. This pays off if all output columns will be used.

    Returns:
        Every input row, normalised, with ``row_digest``, ``fault_mask`` and
        ``rejection_reasons``. Extra columns whose names collide with ``DERIVED_COLUMNS`` are
        prefixed with ``input_``.

    Raises:
        SchemaError: A required column is missing or a column name is duplicated.
    """
    raw = _rename_colliding_columns(raw, layout)
    hashed = raw.withColumn(ROW_DIGEST, row_digest(raw, layout))
    with_dates = _with_dates(hashed, settings, layout)
    checked = check_fields(with_dates, settings)
    if in_place:
        candidates = check_fields(
            find_duplicate_candidates(_with_clean_id(with_dates), layout, seen),
            settings,
        )
        candidate_keys = candidates.select(
            *layout.row_key, "order_id", ROW_DIGEST, FAULT_MASK
        )
        keys = materialize(candidate_keys, dense=True)
        flagged_keys = _flag_first_occurrences(keys, keys, settings, layout, seen)
        flagged = join_flags(
            checked,
            flagged_keys,
            layout.row_key,
            {n: isnull(n) for n in _FIRST_OCCURRENCE_FLAGS},
        )
        flagged = flagged.withColumns(
            {name: when(~col(name), True) for name in _FIRST_OCCURRENCE_FLAGS}
        )
    else:
        flagged = _flag_first_occurrences(
            checked, _with_clean_id(hashed), settings, layout, seen
        )

    is_duplicate_row, is_duplicate_id = map(isnull, _FIRST_OCCURRENCE_FLAGS)
    if settings.duplicate_policy == DuplicatePolicy.FIRST_VALID:
        needs_id_check = is_accepted() & ~is_duplicate_row
    else:
        needs_id_check = isnotnull("order_id")
    duplicate_mask = build_fault_mask(
        {
            "duplicate_row": is_duplicate_row,
            "duplicate_order_id": needs_id_check & is_duplicate_id,
        }
    )
    return (
        flagged.withColumn(FAULT_MASK, col(FAULT_MASK) + duplicate_mask)
        .select(*map(column, dict.fromkeys([*layout.row_key, *checked.columns])))
        .withColumn("rejection_reasons", rejection_reasons())
    )


def accept_orders(
    raw: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
    layout: RowLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the same rows as ``accepted_rows(validate_orders(...))`` in one scan and one shuffle.

    An exact duplicate row always has a missing or duplicate id. When rejection reasons are not
    needed, it is therefore enough to deduplicate by order id and apply the field rules.
    """
    return accepted_rows(deduplicate_by_order_id(raw, settings, layout))


def deduplicate_by_order_id(
    raw: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
    layout: RowLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Keep one row per order id under the duplicate policy, with its field-rule ``fault_mask``."""
    checked = check_fields(
        _with_dates(_rename_colliding_columns(raw, layout), settings, layout), settings
    )
    if settings.duplicate_policy == DuplicatePolicy.FIRST_VALID:
        checked = checked.filter(is_accepted())
    return keep_first(checked, [*layout.run_keys, "order_id"], *layout.position)


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that pass all rules, with ``quantity`` cast to long."""
    accepted = validated.filter(is_accepted()).drop(
        ROW_DIGEST, FAULT_MASK, "rejection_reasons"
    )
    return accepted.withColumn("quantity", col("quantity").cast("long"))


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, with normalised values and ``rejection_reasons``."""
    rejected = validated.filter(~is_accepted()).withColumn(
        "rejection_reasons", rejection_reasons()
    )
    return rejected.drop(ROW_DIGEST, FAULT_MASK)


def get_first_seen_keys(
    validated: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
    raw: DataFrame | None = None,
    layout: RowLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the distinct row digests and order ids first seen in these rows.

    Store them and pass them as ``seen`` to deduplicate later loads against this one.

    Args:
        raw: The input of ``validated``, described by ``layout``, to recompute the digests from.
            They are larger than the compressed rows, so ``validated`` is best stored without them.
    """
    if settings.duplicate_policy == DuplicatePolicy.FIRST_VALID:
        is_first_for_id = is_accepted()
    else:
        is_first_for_id = ~violates("duplicate_order_id")
    if raw is not None:
        validated = _get_keys_with_faults(raw, validated, settings, layout)
    unique_rows = validated.filter(~violates("duplicate_row"))
    return unique_rows.select(
        ROW_DIGEST, when(is_first_for_id, col("order_id")).alias("order_id")
    )


def _get_keys_with_faults(
    raw: DataFrame, validated: DataFrame, settings: RunSettings, layout: RowLayout
) -> DataFrame:
    """Return each row's digest, cleaned id and the fault bits needed to find first-seen keys."""
    raw = _rename_colliding_columns(raw, layout)
    hashed = raw.withColumn(ROW_DIGEST, row_digest(raw, layout))
    if settings.duplicate_policy == DuplicatePolicy.FIRST_VALID:
        checked = check_fields(_with_dates(hashed, settings, layout), settings)
    else:
        checked = _with_clean_id(hashed).withColumn(FAULT_MASK, lit(0))
    keys = checked.select(*layout.row_key, ROW_DIGEST, "order_id", FAULT_MASK)
    rules = ("duplicate_row", "duplicate_order_id")
    flagged = join_flags(
        keys, validated, layout.row_key, {rule: violates(rule) for rule in rules}
    )
    duplicate_mask = build_fault_mask({rule: col(rule) for rule in rules})
    return flagged.withColumn(FAULT_MASK, col(FAULT_MASK) + duplicate_mask)


def _flag_first_occurrences(
    checked: DataFrame,
    keys: DataFrame,
    settings: RunSettings,
    layout: RowLayout,
    seen: DataFrame | None,
) -> DataFrame:
    """Add ``_FIRST_OCCURRENCE_FLAGS`` to ``checked``; ``keys`` has its cleaned ids and digests."""
    keep_first_valid = settings.duplicate_policy == DuplicatePolicy.FIRST_VALID
    id_candidates = checked.filter(is_accepted()) if keep_first_valid else keys
    first_by_digest = find_first_occurrences(keys, ROW_DIGEST, layout, seen)
    first_by_id = find_first_occurrences(id_candidates, "order_id", layout, seen)
    return flag_rows(
        flag_rows(checked, first_by_digest, "_is_original"), first_by_id, "_owns_id"
    )


def _with_clean_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn("order_id", clean_text(col("order_id")))


def _rename_colliding_columns(raw: DataFrame, layout: RowLayout) -> DataFrame:
    require_order_columns(raw.columns)
    fields = layout.fields(raw)
    reserved = (*DERIVED_COLUMNS, *layout.row_key, *layout.metadata)
    renames = {
        old: new
        for old, new in zip(fields, resolve_name_collisions(fields, reserved))
        if old != new
    }
    return raw.withColumnsRenamed(renames) if renames else raw


def _with_dates(raw: DataFrame, settings: RunSettings, layout: RowLayout) -> DataFrame:
    should_detect = settings.detect_dates and dict(raw.dtypes)["order_date"] == "string"
    return with_detected_dates(raw, layout) if should_detect else raw
