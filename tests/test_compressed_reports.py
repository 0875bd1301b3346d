"""Tests for compression of CSV exports and report artifacts."""

import gzip
from pathlib import Path

from ordermill import ReportFolder, current_set, run_report
from ordermill.queries.runs import export_feed
from tests.building import HEADER, collect_by_position, raw_orders


def test_compressed_export_produces_compressed_csv_artifacts(spark, tmp_path):
    notes = ["plain", 'two\r\n"lines"', None]
    feed_df = raw_orders(
        spark, *({"sales_channel": "web", "note": note} for note in notes)
    )
    feed_df.write.parquet(str(tmp_path / "order_feed.parquet"))
    export_path = export_feed(spark, tmp_path)
    output = ReportFolder(spark, tmp_path / "out", "gzip")
    assert {
        Path(file).suffix for file in spark.read.text(export_path).inputFiles()
    } == {".gz"}

    run_report(spark, export_path, output)
    published = current_set(spark, tmp_path / "out")
    assert collect_by_position(published.read("cleaned_orders"), "note") == notes
    (part_file,) = Path(published.artifacts()["rejected_orders"]).glob("part-*")
    header = f"row_pos,{HEADER},sales_channel,note,rejection_reasons\n"
    assert gzip.decompress(part_file.read_bytes()).decode() == header
