"""Tests for the query plan and runtime properties needed to scale to large, skewed inputs."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridweather import runtime, schemas
from gridweather.analysis.station_similarity import cluster_similar_stations
from gridweather.audits.raw import profile_field_types
from gridweather.errors import InvalidArgument
from gridweather.layers import silver
from gridweather.layers.datasets import BALANCE, CLIMATE
from gridweather.layers.inventory import lookback_rows, compute_lookback_windows
from gridweather.operators import joins, neighbours
from gridweather.operators.components import connected_components
from gridweather.periods import DateRange
from gridweather.plans.ingest import land_raw
from gridweather.queries.catalog import QUERIES
from gridweather.queries.workspace import Workspace
from gridweather.sources import tables
from gridweather.sources.snapshot import Snapshot
from tests.building import (
    make_climate_payload,
    climate_row,
    day,
    feeds,
    make_raw_path,
    get_file_mtimes,
    make_df,
    payloads,
    write_raw_file,
    make_climate_record,
    make_weather_row,
)
from tests.comparing import snapshot_dir


@pytest.fixture
def data_dir():
    return snapshot_dir("sf0.001")


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(spark, monkeypatch):
    """Record every DataFrame that is subsequently checkpointed or written as Parquet."""
    dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: dfs.append(writer._df) or write_parquet(writer, path),
    )
    return dfs


@pytest.fixture
def busiest_task(spark, monkeypatch, configure):
    """Return a function that measures skew in a workload's joins on the given columns.

    Skew is the largest fraction of any one join's output rows held by a single partition.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    df_class = type(spark.range(0))
    original_join = df_class.join

    def measure_skew(workload, *columns):
        joined_dfs = []

        def record_join(left, right, on, *how):
            joined_df = original_join(left, right, on, *how)
            join_keys = map(str, on if isinstance(on, list) else [on])
            if set(join_keys) & set(columns) and "_parts" not in right.columns:
                joined_dfs.append(joined_df)
            return joined_df

        with monkeypatch.context() as patch:
            patch.setattr(df_class, "join", record_join)
            workload()
        partition_ids_per_join = (
            df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
            for df in joined_dfs
        )
        return max(
            ids.value_counts(normalize=True).max() for ids in partition_ids_per_join
        )

    return measure_skew


@pytest.mark.parametrize(
    "name",
    [
        "quality_report",
        "lookback_rows",
        "missing_raw_days",
        "validate_payloads",
        "province_monthly_climate",
        "temperature_outliers",
        "lagged_zone_correlations",
    ],
)
def test_plans_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    spark, plan, data_dir, name
):
    assert not re.search(
        "Broadcast|Python|Pandas|Cartesian", plan(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize("derive", [silver.climate_fact, silver.station_dim])
def test_partial_deduplication_runs_before_single_shuffle(
    spark, plan, data_dir, derive
):
    _, before_shuffle = plan(derive(Snapshot(spark, data_dir)["bronze_climate"])).split(
        "Exchange"
    )

    assert re.search("WindowGroupLimit .* 1, Partial", before_shuffle)


def test_deduplication_preserves_column_pruning(spark, plan, data_dir):
    fact_df = silver.climate_fact(Snapshot(spark, data_dir)["bronze_climate"])

    read_schema = re.search("ReadSchema: (.*)", plan(fact_df.select("horas_sol")))[1]

    assert re.findall(r"(\w+):", read_schema) == [
        "row_id",
        "source_file",
        "fecha",
        "indicativo",
        "sol",
    ]


def test_orphan_keys_query_aggregates_fact_rows_before_shuffle(spark, plan, data_dir):
    stages = plan(QUERIES["orphan_keys"](spark, data_dir)).split("Exchange")

    scan_stages = [
        stage for stage in stages if re.search("silver_(weather|generation)", stage)
    ]
    assert scan_stages and all(
        "HashAggregate" in stage.split("FileScan")[0] for stage in scan_stages
    )


def test_bronze_date_range_read_prunes_partitions_and_pushes_down_filters(
    spark, plan, warehouse
):
    df = make_df(
        spark, schemas.BRONZE_CLIMATE, [climate_row(n, "A", n) for n in (1, 40)]
    )
    warehouse.replace(tables.BRONZE_CLIMATE, df)

    filtered_df = warehouse.read(tables.BRONZE_CLIMATE, DateRange(day(35), day(45)))

    assert {file.split("/")[-2] for file in filtered_df.inputFiles()} == {
        "period=202402"
    }
    assert "GreaterThanOrEqual(fecha,2024-02-04), LessThan(fecha,2024-02-15)" in plan(
        filtered_df
    )


def test_quality_report_scans_each_bronze_table_once(spark, plan, written, data_dir):
    report_df = QUERIES["quality_report"](spark, data_dir)

    scanned_tables = re.findall(
        r"bronze_\w+(?=\.parquet)", "".join(map(plan, [report_df, *written]))
    )

    assert set(scanned_tables) == {"bronze_balance", "bronze_climate"}
    assert "bronze_" not in plan(report_df) and len(written) == 2


def test_raw_scan_task_count_does_not_grow_with_zone_count(spark, configure, raw):
    configure("spark.sql.files.openCostInBytes", "128m")
    parallelism = runtime.get_parallelism(spark)
    tracker = spark.sparkContext.statusTracker()
    for zone in range(parallelism + 40):
        write_raw_file(raw, make_raw_path(f"z{zone}", BALANCE.name, 1), "{}")
    previous_job_ids = set(tracker.getJobIdsForGroup())

    documents = raw.scan(BALANCE.name, DateRange.day(day(1))).collect()

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert len(documents) == parallelism + 40
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= parallelism
    )


@pytest.mark.parametrize(
    "dataset", [BALANCE, CLIMATE], ids=lambda dataset: dataset.name
)
def test_restore_bronze_uses_single_shuffle(spark, plan, written, data_dir, dataset):
    Workspace(spark, data_dir).restore_bronze(dataset)

    assert [plan(df).count("Exchange") for df in written] == [1]


def test_large_partition_is_split_into_bounded_row_groups(spark, warehouse):
    df = spark.range(250_000, numPartitions=1).select(
        F.lit(day(1)).alias("fecha"), "id"
    )

    warehouse.replace(tables.GENERATION, df)

    footers = map(
        pq.read_metadata, get_file_mtimes(warehouse.root.path, "**/*.parquet")
    )
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 250_000 and max(row_group_sizes) <= 100_000


def test_profile_field_types_uses_single_scan_without_python_udfs(
    spark, plan, raw, written
):
    land_raw(payloads(spark, make_climate_payload(1, make_climate_record("A", 1))), raw)
    written.clear()

    plans = [plan(df) for df in (profile_field_types(raw.scan()), *written)]

    assert sum("FileScan" in plan_text for plan_text in plans) == 1
    assert not re.search("Python|Pandas|Arrow|Join", "".join(plans))


def test_connected_components_avoids_skew_on_high_degree_node(spark, busiest_task):
    edges_df = spark.range(1_000).selectExpr("500L", "id")

    assert busiest_task(lambda: connected_components(edges_df), "node", "parent") < 0.35


def test_search_radius_avoids_skew_on_dense_grid_cell(spark, busiest_task):
    points_df = spark.range(1_000).selectExpr("id AS target", "0D * id AS x")
    grid = neighbours._Grid(points_df, ["x"], diagonal=1.0)

    assert (
        busiest_task(
            lambda: neighbours._with_search_radius(points_df, points_df, grid, 1),
            "level",
        )
        < 0.35
    )


def test_station_clustering_avoids_skew_on_large_zone_or_group(spark, busiest_task):
    rows = [
        make_weather_row(
            f"s{station}",
            day_num,
            float(day_num % 3 if station else -999 * (day_num % 3)),
        )
        for station in range(400)
        for day_num in range(6)
    ]

    def run_clustering():
        cluster_similar_stations(
            make_df(spark, schemas.WEATHER, rows), min_days=6, block_size=100
        )

    assert busiest_task(run_clustering, "tile_zone", "group_id") < 0.35


def test_lookback_filter_uses_aqe_skew_join_when_feeds_are_not_broadcast(
    spark, configure, plan
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    bronze_df = spark.range(20_000, numPartitions=4).select(
        F.lit(make_raw_path("z1", schemas.CLIMATE_DATASET, 1)).alias("source_file"),
        F.date_add(F.lit(day(1)), (F.col("id") % 20).cast("int")).alias("fecha"),
        "id",
    )
    windows_df = compute_lookback_windows(feeds(spark, "z1", "z2"), day(17))

    filtered_df = lookback_rows(runtime.materialize(bronze_df), "fecha", windows_df)

    assert len(filtered_df.collect()) == 14_000
    assert "skew=true" in plan(filtered_df)


def test_documents_read_by_path_are_not_auto_broadcast(spark, capsys, raw):
    land_raw(payloads(spark, make_climate_payload(1)), raw)
    large_df = spark.range(10**12).select(F.col("id").cast("string").alias("source"))

    documents_df = raw.read(
        raw.locate(feeds(spark, "z1").withColumn("raw_date", F.lit(day(1))))
    )

    for df in (
        documents_df,
        runtime.materialize(CLIMATE.entries(documents_df, ["source"])),
    ):
        large_df.join(df, "source").explain()

    assert "Broadcast" not in capsys.readouterr().out


def test_intermediate_results_are_checkpointed_to_shared_dir_once(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    files_before = get_file_mtimes(checkpoint_dir, "*/rdd-*/part-*").keys()

    materialized_df = runtime.materialize(spark.range(5).select(F.rand()))

    assert get_file_mtimes(checkpoint_dir, "*/rdd-*/part-*").keys() - files_before
    assert runtime.materialize(materialized_df) is materialized_df
    assert runtime.create_scratch_dir(spark, "test").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(InvalidArgument, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.ensure_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
