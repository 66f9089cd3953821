"""Tests for warehouse tables: replace, merge, append and recovery from interrupted writes."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridweather.errors import MissingTable, SchemaMismatch
from gridweather.periods import DateRange
from gridweather.sources.folders import Folder
from gridweather.sources.tables import Table
from gridweather.sources.warehouse import Warehouse
from tests.building import day, get_file_mtimes, make_df
from tests.comparing import collect_sorted_rows

TABLE = Table(
    "t", "layer/t", keys=("fecha", "id"), date_column="fecha", preserve=("loaded",)
)
JANUARY = day(1)
FEBRUARY = day(32)
MARCH = day(61)
EXISTING_ROWS = [
    (None, "x", 0, 0),
    (JANUARY, "a", 1, 0),
    (FEBRUARY, "a", 2, 0),
    (FEBRUARY, "b", 3, 0),
]
INCOMING_ROWS = [(FEBRUARY, "a", None, 1), (MARCH, "a", 4, 1)]
EXPECTED_MERGED_ROWS = [
    *EXISTING_ROWS[:2],
    (FEBRUARY, "a", None, 0),
    EXISTING_ROWS[3],
    INCOMING_ROWS[1],
]


@pytest.fixture
def rows(spark):
    return lambda values: make_df(
        spark, "fecha date, id string, value int, loaded int", values
    )


@pytest.fixture(params=["month", "day"])
def filled(spark, request, warehouse, rows):
    """Return a warehouse whose table another writer created with monthly or daily partitions."""
    Warehouse(spark, warehouse.root.path, request.param).merge(
        TABLE, rows(EXISTING_ROWS)
    )
    return warehouse


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a write and makes it fail after a given number of renames."""
    original_move_to = Folder.move_to

    def run_with_failure(write, fail_after):
        rename_counter = count()

        def move_or_fail(folder, target):
            if next(rename_counter) == fail_after:
                raise OSError("storage went away")
            original_move_to(folder, target)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
            patch.setattr(Folder, "move_to", move_or_fail)
            write()

    return run_with_failure


def test_missing_table_raises_and_empty_table_keeps_schema(warehouse, rows):
    with pytest.raises(MissingTable):
        warehouse.read(TABLE)

    assert warehouse.replace(TABLE, rows([])).columns == [
        "fecha",
        "id",
        "value",
        "loaded",
    ]


def test_replace_removes_old_partitions(filled):
    filled.replace(TABLE, filled.read(TABLE, DateRange.day(JANUARY)))

    assert collect_sorted_rows(filled.read(TABLE)) == [EXISTING_ROWS[1]]
    assert not get_file_mtimes(filled.root.path, "_staging/**/*")


def test_schema_mismatch_raises_unless_replace_schema_is_set(filled, rows):
    mismatched_df = rows(INCOMING_ROWS).withColumn(
        "value", F.col("value").cast("string")
    )

    for write in (filled.replace, filled.merge, filled.append_new):
        with pytest.raises(SchemaMismatch, match="value"):
            write(TABLE, mismatched_df)

    assert collect_sorted_rows(filled.read(TABLE)) == EXISTING_ROWS
    assert (
        filled.replace(TABLE, mismatched_df, replace_schema=True).dtypes
        == mismatched_df.dtypes
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(filled, rows):
    january_mtimes = get_file_mtimes(filled.root.path, "**/period=202401*/*")

    for _ in range(2):
        filled.merge(TABLE, rows(INCOMING_ROWS))
        assert collect_sorted_rows(filled.read(TABLE)) == EXPECTED_MERGED_ROWS

    assert (
        january_mtimes
        and get_file_mtimes(filled.root.path, "**/period=202401*/*") == january_mtimes
    )


@pytest.mark.parametrize("partition_by, rewritten", [("month", True), ("day", False)])
def test_merge_preserves_other_days_in_same_month(
    spark, tmp_path, rows, partition_by, rewritten
):
    warehouse = Warehouse(spark, str(tmp_path), partition_by)
    warehouse.merge(TABLE, rows(EXISTING_ROWS))
    february_mtimes = get_file_mtimes(tmp_path, "**/period=202402*/*")
    batch = [(None, "x", 7, 1), (day(33), "a", 8, 1)]

    warehouse.merge(TABLE, rows(batch))

    assert collect_sorted_rows(warehouse.read(TABLE)) == [
        (None, "x", 7, 0),
        *EXISTING_ROWS[1:],
        batch[1],
    ]
    assert february_mtimes.keys().isdisjoint(get_file_mtimes(tmp_path)) == rewritten


def test_schema_evolution_adds_column_missing_from_older_partitions(filled, rows):
    filled.merge(
        TABLE,
        rows(INCOMING_ROWS[1:]).drop("value").withColumn("snow", F.lit("2")),
        widen=True,
    )

    assert collect_sorted_rows(filled.read(TABLE)) == [
        *((*row, None) for row in EXISTING_ROWS),
        (MARCH, "a", None, 1, "2"),
    ]


def test_append_inserts_each_new_key_once(filled, rows):
    for _ in range(2):
        filled.append_new(TABLE, rows(INCOMING_ROWS * 2))

    assert collect_sorted_rows(filled.read(TABLE)) == [*EXISTING_ROWS, INCOMING_ROWS[1]]


def test_append_ignores_committed_task_output_from_killed_job(filled, rows):
    task_dir = f"{filled.root.path}/{TABLE.folder}/_temporary/0/task_202401010000_0001_m_000000"
    rows(INCOMING_ROWS[1:]).write.parquet(f"{task_dir}/period=202403")

    filled.append_new(TABLE, rows(INCOMING_ROWS[1:]))

    assert collect_sorted_rows(filled.read(TABLE)) == [*EXISTING_ROWS, INCOMING_ROWS[1]]


def test_error_in_incoming_rows_leaves_table_unchanged(filled, rows):
    def inject_row_error(existing_df, batch_df):
        return existing_df.withColumn("value", F.raise_error("bad row").cast("int"))

    with pytest.raises(Exception, match="bad row"):
        filled.replace(TABLE, inject_row_error(filled.read(TABLE), None))
    with pytest.raises(Exception, match="bad row"):
        filled.merge(TABLE, rows(INCOMING_ROWS), combine=inject_row_error)

    assert collect_sorted_rows(filled.read(TABLE)) == EXISTING_ROWS


# The merge makes seven renames: one to commit, two to swap the layout, two to swap the
# February partition, one to add the March partition and one to clear the staging directory.
@pytest.mark.parametrize("renames", range(7))
def test_interrupted_merge_loses_no_rows_and_can_be_retried(
    spark, warehouse, rows, crash, renames
):
    warehouse.replace(TABLE, rows(EXISTING_ROWS))

    crash(lambda: warehouse.merge(TABLE, rows(INCOMING_ROWS)), renames)
    restarted_warehouse = Warehouse(spark, warehouse.root.path)
    mtimes_after_crash = get_file_mtimes(warehouse.root.path)

    assert collect_sorted_rows(restarted_warehouse.read(TABLE)) == (
        EXPECTED_MERGED_ROWS if renames else EXISTING_ROWS
    )
    assert get_file_mtimes(warehouse.root.path) == mtimes_after_crash

    restarted_warehouse.merge(TABLE, rows(INCOMING_ROWS))
    assert collect_sorted_rows(restarted_warehouse.read(TABLE)) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("renames", [1, 4, 7])
def test_interrupted_replace_is_completed_by_next_writer(
    spark, filled, rows, crash, renames
):
    crash(lambda: filled.replace(TABLE, rows(INCOMING_ROWS)), renames)
    assert collect_sorted_rows(filled.read(TABLE)) == INCOMING_ROWS

    filled.append_new(TABLE, rows(EXISTING_ROWS[:1]))

    parquet_df = spark.read.parquet(f"{filled.root.path}/{TABLE.folder}").drop("period")
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(filled.read(TABLE))
        == [EXISTING_ROWS[0], *INCOMING_ROWS]
    )


def test_merge_and_replace_write_once_and_retain_replaced_files(
    monkeypatch, filled, rows
):
    write_parquet = DataFrameWriter.parquet
    written_paths = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (written_paths.append(path), write_parquet(writer, path)),
    )
    files_before = {
        file.name for file in get_file_mtimes(filled.root.path, "**/*.parquet")
    }

    filled.merge(TABLE, rows(INCOMING_ROWS))
    filled.replace(TABLE, rows(INCOMING_ROWS))

    assert len(written_paths) == 2
    assert files_before <= {
        file.name for file in get_file_mtimes(filled.root.path, "_replaced/**/*")
    }


def test_root_path_can_contain_glob_characters(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "run [1] {a}"))

    for batch in (EXISTING_ROWS, INCOMING_ROWS):
        warehouse.merge(TABLE, rows(batch))

    assert collect_sorted_rows(warehouse.read(TABLE)) == EXPECTED_MERGED_ROWS
