"""Tests for the command-line interface."""

from __future__ import annotations

from tablegate.cli import main
from tests.compare import collect_sorted_rows
from tests.datasets import write_csv_feeds


def test_archives_feeds_and_runs_listed_job(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "quarantine_feed_lines" in capsys.readouterr().out

    data_args = ["--data", str(tmp_path / "tables")]
    output_path = str(tmp_path / "output")
    feed_args = [f"--{name}={path}" for name, path in write_csv_feeds(tmp_path).items()]
    assert main(["archive", *feed_args, *data_args]) == 0
    assert (
        main(["run", "quarantine_feed_lines", *data_args, "--output", output_path]) == 0
    )
    quarantined_users_df = (
        spark.read.parquet(output_path)
        .where("entity = 'users'")
        .select("line_no", "line", "reason")
    )
    assert collect_sorted_rows(quarantined_users_df) == [
        (4, "3,Cy,cy@shop", "bad_email"),
        (5, "4,,di@shop.test", "incomplete"),
    ]
