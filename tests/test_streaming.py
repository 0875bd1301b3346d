"""Tests for stream restarts, micro-batch replay and late-arriving data."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.plans.ledger import Ledger
from ordermill.storage.commits import CommitLog
from ordermill.streaming.orders import (
    summary_writer,
    upload_writer,
    watch_folder,
)
from tests.building import (
    HEADER,
    corrections,
    csv_bytes,
    raw_orders,
    csv_record,
    collect_sorted,
    table,
)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_micro_batch_is_applied_exactly_once_after_crash(
    spark, store, tmp_path, after_commit
):
    class CrashingCommitLog(CommitLog):
        def add(self, version, entry):
            if after_commit:
                super().add(version, entry)
            raise InterruptedError("crash")

    raw = raw_orders(spark, {}, {})
    landing_dir = str(tmp_path / "landing")
    raw.write.parquet(landing_dir)
    stream = spark.readStream.schema(raw.schema).parquet(landing_dir)
    writer = summary_writer(stream, store, ["country"])
    store.log = CrashingCommitLog(store.log.folder)
    with pytest.raises(StreamingQueryException, match="crash"):
        run_available_now(writer)
    store.log = CommitLog(store.log.folder)
    run_available_now(writer)
    assert collect_sorted(store.read("summary")) == [("NL", 2, 4, 3000, 3000)]
    assert store.snapshot().number == 1


def test_folder_stream_continues_after_undecodable_file(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_csv = csv_bytes(HEADER, csv_record(), csv_record())
    for new_files in ({"a.csv": valid_csv, "b.csv": b"\xff"}, {"c.csv": valid_csv}):
        for name, content in new_files.items():
            (landing_dir / name).write_bytes(content)
        run_available_now(upload_writer(watch_folder(spark, landing_dir), store))
    files = collect_sorted(store.read("files"), "file_id", "cause")
    causes = {Path(path).name: cause for path, cause in files}
    assert causes == {"a.csv": None, "b.csv": "undecodable", "c.csv": None}
    assert (store.read("orders").count(), store.read("quarantine").count()) == (2, 2)


def test_landed_files_are_processed_exactly_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_csv = csv_bytes(HEADER, csv_record())
    overflow_csv = csv_bytes(HEADER, csv_record(quantity="1e18"))
    edge_case_files = {
        "old.csv": valid_csv,
        "empty.csv": b"",
        "_a.csv": valid_csv,
        "huge.csv": overflow_csv,
        ".draft": valid_csv,
    }
    for new_files in ({"new.csv": valid_csv}, edge_case_files, {}):
        for name, content in new_files.items():
            (landing_dir / name).write_bytes(content)
        if "old.csv" in new_files:
            os.utime(landing_dir / "old.csv", (0, 0))
        run_available_now(upload_writer(watch_folder(spark, landing_dir), store))
    files = collect_sorted(store.read("files"), "file_id", "cause")
    assert [(Path(path).name, cause) for path, cause in files] == [
        ("_a.csv", None),
        ("empty.csv", "empty"),
        ("huge.csv", "overflow"),
        ("new.csv", None),
        ("old.csv", None),
    ]
    assert (store.read("orders").count(), store.snapshot().number) == (3, 2)
