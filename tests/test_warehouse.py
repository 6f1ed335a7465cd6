"""Tests for transactions and views in the Parquet warehouse."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablegate import Warehouse
from tablegate.core.scratch import ScratchSpace, get_shared_dir
from tablegate.sources.views import STANDARD_QUOTES, read_views, split_statements
from tablegate.sources.warehouse import MAX_MERGED_FOLDERS, ConcurrentCommitError
from tests.compare import collect_sorted_rows


def ids(df) -> list[int]:
    return [key for (key,) in collect_sorted_rows(df.select("id"))]


def write_numbers_table(warehouse: Warehouse, num_rows: int) -> None:
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", warehouse.spark.range(num_rows))


def test_transaction_is_visible_to_readers_only_after_commit(spark, warehouse):
    write_numbers_table(warehouse, 1)
    pre_commit_df = warehouse.read("numbers")
    with warehouse.transaction() as transaction:
        transaction.append("numbers", spark.range(1, 3))
        assert ids(transaction.read("numbers")) == [0, 1, 2]
        assert ids(Warehouse(spark, warehouse.root).read("numbers")) == [0]
    assert ids(Warehouse(spark, warehouse.root).read("numbers")) == [0, 1, 2]
    assert ids(pre_commit_df) == [0]


def test_rollback_deletes_only_files_written_by_transaction(spark, warehouse, tmp_path):
    existing_path = str(tmp_path / "existing")
    spark.range(3).write.parquet(existing_path)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.create("numbers", spark.range(0).schema)
        transaction.adopt("numbers", existing_path)
        transaction.delete("numbers", {"id": spark.range(1)})
        raise ZeroDivisionError
    assert not list((tmp_path / "warehouse" / "data").iterdir())
    assert ids(spark.read.parquet(existing_path)) == [0, 1, 2]
    with pytest.raises(LookupError):
        warehouse.read("numbers")


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(ConcurrentCommitError), warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(5))
        write_numbers_table(Warehouse(spark, warehouse.root), 2)
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_new_warehouse_instance_reads_latest_commit(spark, warehouse):
    schema = spark.range(0).schema
    for index in range(12):
        with warehouse.transaction() as transaction:
            transaction.create(f"table_{index}", schema)
        assert Warehouse(spark, warehouse.root).snapshot().has(f"table_{index}")


def get_size_in_bytes(warehouse: Warehouse, pattern: str) -> int:
    return sum(
        path.stat().st_size
        for path in Path(warehouse.root.removeprefix("file:")).glob(pattern)
    )


def read_from_new_session(warehouse: Warehouse, name: str) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.spark.newSession().sql(f"SELECT * FROM {warehouse.namespace}.{name}")
    )


def test_merge_output_and_commit_sizes_are_independent_of_table_size(large, tmp_path):
    def measure_merge_bytes(num_files: int) -> tuple[int, int]:
        warehouse = Warehouse(large, str(tmp_path / f"odd name {num_files:03d}%"))
        with warehouse.transaction() as transaction:
            transaction.replace(
                "numbers",
                large.range(0, 1000 * num_files, 1, num_files).withColumn(
                    "text", F.lit("old")
                ),
            )
        bytes_before = get_size_in_bytes(warehouse, "data/*/*.parquet")
        with warehouse.transaction() as transaction:
            transaction.merge(
                "numbers",
                large.range(-200, 1800, 200, 1).withColumn("text", F.lit("new")),
                "id",
            )
        bytes_written = get_size_in_bytes(warehouse, "data/*/*.parquet") - bytes_before
        assert warehouse.read("numbers").count() == 1000 * num_files + 1
        with warehouse.transaction() as transaction:
            transaction.delete("numbers", {"id": large.range(1)})
        assert ids(warehouse.read("numbers").where("text = 'new'")) == [
            -200,
            *range(200, 1800, 200),
        ]
        return bytes_written, get_size_in_bytes(warehouse, "commits/*.json")

    assert measure_merge_bytes(2) == measure_merge_bytes(20)


def test_latest_merge_wins_in_tables_and_views_and_after_compaction(spark, warehouse):
    def make_batch(start_id: int, batch_id: int):
        return spark.range(start_id, start_id + 2, 1, 1).withColumn(
            "turn", F.lit(batch_id)
        )

    num_merges = MAX_MERGED_FOLDERS + 2
    with warehouse.transaction() as transaction:
        transaction.replace("numbers", make_batch(0, 0))
        for batch_id in range(1, num_merges + 1):
            transaction.merge("numbers", make_batch(batch_id, batch_id), "id")
    warehouse.create_views("CREATE VIEW shown AS TABLE numbers")
    expected = [(key, min(key, num_merges)) for key in range(num_merges + 2)]
    assert len(warehouse.snapshot().table("numbers").merged) == 3
    assert (
        collect_sorted_rows(warehouse.read("numbers"))
        == read_from_new_session(warehouse, "shown")
        == expected
    )
    warehouse.compact("numbers", "id")
    assert not warehouse.snapshot().table("numbers").merged
    assert read_from_new_session(warehouse, "shown") == expected


def test_views_reflect_external_commits_and_redefinitions_and_survive_catalog_rebuild(
    spark, warehouse
):
    write_numbers_table(warehouse, 3)
    warehouse.create_views(
        "CREATE VIEW some AS TABLE numbers; CREATE VIEW total AS SELECT sum(id) AS n FROM some"
    )
    warehouse.create_views(
        "CREATE VIEW odd AS FROM numbers |> WHERE id % 2 = 1; CREATE VIEW some AS TABLE odd"
    )
    assert collect_sorted_rows(warehouse.read("total")) == [(1,)]
    with Warehouse(spark.newSession(), warehouse.root).transaction() as transaction:
        transaction.append("numbers", spark.range(3, 6))
        assert read_from_new_session(warehouse, "total") == [(1,)]
    assert (
        collect_sorted_rows(warehouse.read("total"))
        == read_from_new_session(warehouse, "total")
        == [(9,)]
    )

    spark.sql(f"DROP DATABASE {warehouse.namespace} CASCADE")
    Warehouse(spark, warehouse.root).register()
    assert read_from_new_session(warehouse, "total") == [(9,)]


def test_namespaces_isolate_warehouses_from_each_other_and_from_temp_views(
    spark, tmp_path
):
    session = spark.newSession()
    session.range(7).createTempView("numbers")
    north, south = (
        Warehouse(session, str(tmp_path / name), name) for name in ("north", "south")
    )
    for num_rows, warehouse in enumerate([north, south, north], start=1):
        write_numbers_table(warehouse, num_rows)
        warehouse.create_views(
            "CREATE VIEW IF NOT EXISTS counted AS SELECT count(*) AS n FROM numbers"
        )
    sql = "SELECT (TABLE north.counted), (TABLE south.counted), count(*), current_database() FROM numbers"
    assert collect_sorted_rows(session.sql(sql)) == [(3, 2, 7, "default")]
    with pytest.raises(ValueError, match="not this warehouse's"):
        Warehouse(session, str(tmp_path / "other"), "north").register()


def test_view_script_supports_comments_quoting_and_drop_statements(warehouse):
    script = r"""
        -- it's a; b
        DROP VIEW IF EXISTS gone; create view `One` (x) as select ';\'' /* c; /* d; */ e; */;;
        /* CREATE VIEW hidden AS SELECT 1; */
        CREATE VIEW gone AS SELECT 1 AS n; DROP VIEW gone;
        CREATE OR REPLACE VIEW two AS SELECT x AS `a;b`, r'\' AS y FROM one -- f;"""
    for _ in range(2):
        warehouse.create_views(script)
        assert list(warehouse.snapshot().commit.views) == ["one", "two"]
        assert read_from_new_session(warehouse, "two") == [(";'", "\\")]


def test_backslash_is_not_an_escape_character_in_standard_sql():
    assert split_statements(r"SELECT '\'; SELECT 'a'';'", STANDARD_QUOTES) == [
        r"SELECT '\'",
        "SELECT 'a'';'",
    ]


@pytest.mark.parametrize(
    ("last", "failure"),
    [
        ("CREATE VIEW faulty AS TABLE nowhere", AnalysisException),
        ("DROP VIEW answer", AnalysisException),
        ("CREATE VIEW users AS SELECT 1 AS n", ValueError),
        ("CREATE VIEW default.elsewhere AS SELECT 1 AS n", ValueError),
        ("DROP TABLE users", ValueError),
    ],
    ids=["unknown table", "lost base", "name of a table", "other namespace", "no view"],
)
def test_failed_statement_leaves_all_views_unchanged(warehouse, last, failure):
    warehouse.create_views(
        "CREATE VIEW answer AS SELECT 1 AS n; CREATE VIEW echo AS TABLE answer"
    )
    with pytest.raises(failure):
        warehouse.create_views(
            f"CREATE VIEW answer AS SELECT 2 AS n; CREATE VIEW extra AS SELECT 3 AS n; {last}"
        )
    assert (
        read_from_new_session(warehouse, "echo") == [(1,)]
        and read_from_new_session(warehouse, "users") == []
    )
    assert not warehouse.spark.catalog.tableExists(f"{warehouse.namespace}.extra")


@pytest.mark.parametrize(
    "text", [None, "", " -- nothing yet\n", "/* CREATE VIEW a AS SELECT 1; */ ;"]
)
def test_missing_or_empty_view_file_logs_warning(spark, tmp_path, caplog, text):
    path = tmp_path / "views.sql"
    if text is not None:
        path.write_text(text)
    with caplog.at_level(logging.WARNING):
        assert read_views(spark, str(path)) == ""
    assert "stay as they are" in caplog.text


def test_scratch_tables_are_stored_in_shared_dir_and_deleted_on_exit(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    with ScratchSpace(spark, "trial") as scratch:
        assert ids(scratch.save(spark.range(2))) == [0, 1]
        assert Path(scratch.path).parent == Path(get_shared_dir(spark))
    assert not Path(scratch.path).exists()
