"""Tests that ledger loads avoid unnecessary writes and shuffles."""

import random

import pyarrow.parquet as pq
import pytest

from ordermill import DuplicatePolicy, RunSettings
from ordermill.operators.duplicates import ROW_DIGEST
from ordermill.operators.validate import (
    get_first_seen_keys,
    rejected_rows,
    validate_orders,
)
from ordermill.plans import judging, ledger
from ordermill.storage.scratch import materialize
from tests.building import collect_by_position, corrections, raw_orders


def get_compression_codecs(files) -> set[str]:
    non_empty_metadata = (
        metadata for metadata in map(pq.read_metadata, files) if metadata.num_rows
    )
    return {
        metadata.row_group(0).column(0).compression for metadata in non_empty_metadata
    }


@pytest.mark.parametrize("policy", DuplicatePolicy)
def test_incremental_loads_write_digests_once_and_match_full_validation(
    spark, store, tmp_path, monkeypatch, policy
):
    def materialize_spy(validated_df, **options):
        assert ROW_DIGEST not in validated_df.columns
        return materialize(validated_df, **options)

    monkeypatch.setattr(judging, "materialize", materialize_spy)
    rng = random.Random(4)
    settings = RunSettings(duplicate_policy=policy)
    order_ids = [None, " ", "7 ", *map(str, range(30))]
    rows = [
        {"order_id": rng.choice(order_ids), "quantity": rng.choice("012")}
        for _ in range(90)
    ]
    order_ledger = ledger.Ledger(store, settings, summaries=())
    order_ledger.load("first", raw_orders(spark, *rows[:45]))
    order_ledger.load("second", raw_orders(spark, *rows[45:], first_pos=46))

    full_load_df = materialize(validate_orders(raw_orders(spark, *rows), settings))
    assert sorted(store.read("seen").collect()) == sorted(
        get_first_seen_keys(full_load_df, settings).collect()
    )
    expected = collect_by_position(rejected_rows(full_load_df), "rejection_reasons")
    assert (
        collect_by_position(store.read("quarantine"), "rejection_reasons") == expected
    )
    assert get_compression_codecs(tmp_path.glob("store/tables/**/*.parquet")) == {
        "ZSTD"
    }
