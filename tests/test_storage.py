"""Tests for the transactional table store and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ordermill.errors import SettingError
from ordermill.operators.joins import semi_join, anti_join
from ordermill.storage.scratch import (
    persistent_folder,
    materialize,
    scratch_folder,
    scratch_scope,
)
from ordermill.storage.tables import (
    MAX_SMALL_LOADS,
    Append,
    Replace,
    TableStore,
    Upsert,
)
from tests.building import collect_sorted, table


def create_monthly_upsert(spark, *rows):
    return Upsert(table(spark, "id long, month string", rows), col("month"), ["id"])


def test_load_is_idempotent(spark, store):
    changes = {"log": Append(spark.range(2)), "latest": Replace(spark.range(1))}
    applied = [store.load(name, lambda _: changes) for name in ("a", "b", "a")]
    assert applied == [True, True, False]
    assert (store.read("log").count(), store.read("latest").count()) == (4, 1)


def test_load_failing_verification_is_not_committed_and_can_be_retried(spark, store):
    def fail_verification(staged):
        assert staged.read("log").count() == 4
        raise InterruptedError

    changes = {"log": Append(spark.range(2))}
    store.load("a", lambda _: changes)
    with pytest.raises(InterruptedError):
        store.load("b", lambda _: changes, verify=fail_verification)
    assert store.read("log").count() == 2
    assert store.load("b", lambda _: changes)
    assert store.read("log").count() == 4


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    def simulate_concurrent_write(_snapshot):
        store.load("fast", lambda _: {"log": Append(spark.range(1))})
        return {"log": Append(spark.range(5))}

    with pytest.raises(FileExistsError):
        store.load("slow", simulate_concurrent_write)
    assert store.read("log").count() == 1


def test_upsert_rewrites_only_affected_month_partitions(spark, store):
    store.load(
        "a",
        lambda _: {
            "rows": create_monthly_upsert(spark, (1, "2024-01"), (2, "2024-02"))
        },
    )
    previous_snapshot = store.snapshot()
    store.load(
        "b",
        lambda _: {
            "rows": create_monthly_upsert(spark, (2, "2024-03"), (3, "2024-03"))
        },
    )
    store.load("c", lambda _: {"rows": create_monthly_upsert(spark)})
    assert collect_sorted(store.read("rows")) == [
        (1, "2024-01"),
        (2, "2024-03"),
        (3, "2024-03"),
    ]
    assert store.snapshot().periods_changed_since(previous_snapshot, "rows") == [
        "2024-02",
        "2024-03",
    ]
    assert collect_sorted(previous_snapshot.read("rows")) == [
        (1, "2024-01"),
        (2, "2024-02"),
    ]


def test_small_upsert_preserves_unaffected_files_in_partition(spark, store):
    store.load(
        "a",
        lambda _: {
            "rows": create_monthly_upsert(spark, (1, "2024-01"), (2, "2024-01"))
        },
    )
    (unaffected_file,) = store.snapshot().files["rows"]
    store.load(
        "b",
        lambda _: {
            "rows": create_monthly_upsert(spark, (3, "2024-01"), (4, "2024-01"))
        },
    )
    previous_files = store.snapshot().files["rows"]
    store.load("c", lambda _: {"rows": create_monthly_upsert(spark, (3, "2024-01"))})
    assert store.snapshot().files["rows"].keys() & previous_files.keys() == {
        unaffected_file
    }
    assert collect_sorted(store.read("rows"), "id") == [(1,), (2,), (3,), (4,)]


def test_small_files_stay_bounded_across_many_batches(spark, store):
    for batch_id in range(2 * MAX_SMALL_LOADS + 2):
        changes = {
            "log": Append(spark.range(1)),
            "rows": create_monthly_upsert(spark, (batch_id, "2024-01")),
        }
        store.load("stream", lambda _: changes, batch_id)
        for files in store.snapshot().files.values():
            assert len({Path(file).parent for file in files}) <= MAX_SMALL_LOADS
    assert (
        store.read("log").count()
        == store.read("rows").distinct().count()
        == batch_id + 1
    )


def test_stored_keys_are_prefiltered_before_shuffle(spark, as_if_large):
    stored = spark.range(100_000)
    incoming = spark.range(99_990, 100_005)
    assert collect_sorted(semi_join(stored, incoming, ["id"])) == list(
        zip(range(99_990, 100_000))
    )
    unmatched = anti_join(incoming, stored, ["id"])
    assert collect_sorted(unmatched) == list(zip(range(100_000, 100_005)))
    plan = unmatched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 100000", plan)


def test_expire_removes_only_obsolete_files_written_by_same_store(spark, store):
    def read_ids_on_disk():
        all_files_df = spark.read.parquet(
            str(store.root / "tables"), recursiveFileLookup=True
        )
        return collect_sorted(all_files_df, "id")

    def fail_verification(_staged):
        raise InterruptedError

    TableStore(spark, str(store.root)).load(
        "other", lambda _: {"rows": create_monthly_upsert(spark, (0, "a"))}
    )
    store.load(
        "a", lambda _: {"rows": create_monthly_upsert(spark, (1, "b"), (2, "c"))}
    )
    store.load(
        "b", lambda _: {"rows": create_monthly_upsert(spark, (0, "a"), (1, "b"))}
    )
    with pytest.raises(InterruptedError):
        store.load(
            "c",
            lambda _: {"rows": create_monthly_upsert(spark, (9, "a"))},
            verify=fail_verification,
        )
    assert read_ids_on_disk() == [(0,), (0,), (1,), (1,), (2,), (9,)]
    for _ in range(2):
        store.expire()
        assert read_ids_on_disk() == [(0,), (0,), (1,), (2,)]
    assert collect_sorted(store.read("rows"), "id") == [(0,), (1,), (2,)]


def test_append_rejects_mismatched_columns(spark, store):
    store.load("a", lambda _: {"log": Append(spark.range(1))})
    with pytest.raises(ValueError, match="columns differ"):
        store.load("b", lambda _: {"log": Append(spark.range(1).toDF("other"))})


def test_compaction_cannot_drop_month_partitioning(spark, store):
    store.load("a", lambda _: {"rows": create_monthly_upsert(spark, (1, "2024-01"))})
    with pytest.raises(ValueError, match="by month"):
        store.compact("rows")
    store.compact("rows", col("month"))
    assert collect_sorted(store.snapshot().read("rows", ["2024-01"])) == [
        (1, "2024-01")
    ]


def test_compaction_preserves_rows(spark, store):
    for batch_id in range(3):
        store.load("stream", lambda _: {"log": Append(spark.range(2))}, batch_id)
    store.compact("log")
    assert len(store.snapshot().files["log"]) == 1
    assert store.read("log").count() == 6


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        folder = scratch_folder(spark, "inner")
        assert materialize(spark.range(2), folder).count() == 2
    assert not folder.exists()
    assert outer_df.count() == 3


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_cluster_without_checkpoint_dir_raises_setting_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError) as exc_info:
        persistent_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
    assert exc_info.value.exit_code == 2
