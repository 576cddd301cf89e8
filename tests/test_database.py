"""Test loading, merging and exporting the signups and purchases tables."""

import shutil
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from eventmere.plans.database.exports import export_sales, export_table
from eventmere.plans.database.load import (
    STEPS_DIR,
    StepError,
    database_load_job,
    load_database,
    load_remote_table,
    run_steps,
)
from eventmere.plans.database.upsert import merge_signups, signups_upsert
from eventmere.sources import jdbc
from eventmere.sources.locations import (
    dataset_path,
    load,
    read_dataset,
    create_working_copy,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    collect_multiset,
    list_data_files,
    stopping,
    write_rows,
)


def test_error_names_failed_step_and_rerun_completes_load(
    spark, odd_dir, empty_dir, tmp_path
):
    def run_load(data_dir, pattern):
        input_paths = dataset_path(data_dir, "signups"), dataset_path(
            data_dir, "purchases"
        )
        return load_database(
            spark,
            *input_paths,
            str(tmp_path / "it's a target"),
            str(steps_dir),
            pattern
        )

    steps_dir = shutil.copytree(STEPS_DIR.removeprefix("file:"), tmp_path / "steps")
    (steps_dir / "002x_broken.sql").write_text("SELECT nothing FROM nowhere;")
    run_load(empty_dir, "00?_*.sql")
    with pytest.raises(StepError, match="002x_broken.sql"):
        run_load(odd_dir, "*.sql")
    assert collect_multiset(
        read_dataset(spark, "catalog:events.signups")
    ) == collect_multiset(load(spark, odd_dir, "signups"))
    assert spark.table("events.purchases").count() == 0

    assert_matches_sql(run_load(odd_dir, "00?_*.sql").rows, database_load_job, odd_dir)
    assert collect_multiset(spark.table("events.purchases")) == collect_multiset(
        load(spark, odd_dir, "purchases")
    )


def test_step_trailing_semicolon_is_optional(spark, tmp_path):
    (tmp_path / "1.sql").write_text("SELECT 1; SELECT ';' -- the end")
    (tmp_path / "2.sql").write_text("SELECT 2; -- the end")
    assert run_steps(spark, str(tmp_path), "*.sql", {}) == ["1.sql", "2.sql"]


def test_merge_is_atomic_and_idempotent(spark, odd_dir):
    source = dataset_path(odd_dir, "event_log")
    target = create_working_copy(spark, odd_dir, "signups")
    with pytest.raises(Stopped), stopping(lambda table, _: table.location == target):
        merge_signups(spark, source, target)
    assert collect_multiset(read_dataset(spark, target)) == collect_multiset(
        load(spark, odd_dir, "signups")
    )

    first_run = merge_signups(spark, source, target)
    assert_matches_sql(first_run.rows, signups_upsert, odd_dir)
    assert all(first_run.report.values())
    second_run = merge_signups(spark, source, target)
    assert (second_run.report["inserted"], second_run.report["updated"]) == (0, 0)
    assert collect_multiset(second_run.rows.drop("action")) == collect_multiset(
        first_run.rows.drop("action")
    )


def test_export_distinguishes_null_from_empty_string(spark, tmp_path):
    source = write_rows(tmp_path / "in", "signups", [(1, "", None, at(microseconds=7))])
    export_table(spark, source, str(tmp_path / "out"))
    (path,) = list_data_files(
        export_table(spark, source, str(tmp_path / "out")).report["folder"]
    )
    assert (
        path.read_text()
        == 'user_id,country,email,ts\n1,"",,2025-03-03T00:00:00.000007Z\n'
    )


def test_sales_export_accounts_for_all_purchases_and_avoids_scientific_notation(
    spark, odd_dir, tmp_path
):
    input_paths = dataset_path(odd_dir, "purchases"), dataset_path(odd_dir, "signups")
    report = export_sales(spark, *input_paths, str(tmp_path)).report
    assert report["dropped"] > 0
    assert report["counted"] + report["dropped"] == 400
    (path,) = list_data_files(report["folder"])
    assert path.read_bytes().startswith(b"country,total_amount\n")
    assert b"E" not in path.read_bytes()


def test_remote_load_raises_on_row_count_mismatch(spark, odd_dir):
    source, target = (
        dataset_path(odd_dir, "signups"),
        "jdbc:example://host/shop#signups",
    )
    source_df = read_dataset(spark, source)
    read_jdbc_patch = patch.object(
        jdbc, "read_jdbc", side_effect=[source_df, source_df.union(source_df)]
    )
    with patch.object(DataFrameWriter, "jdbc") as mock_write, read_jdbc_patch:
        assert load_remote_table(spark, source, target).report == {"rows": 8}
        with pytest.raises(RuntimeError, match="16 rows instead of 8"):
            load_remote_table(spark, source, target)
    mock_write.assert_called_with(
        "jdbc:example://host/shop", "signups", mode="errorifexists"
    )
