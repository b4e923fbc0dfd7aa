"""Scalability tests covering shuffles, pruning, broadcast joins and data skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railclock.datasets.tables import Tables
from railclock.jobs.archive import build_clean_folder
from railclock.operators import joins
from railclock.operators.distributions import density, histogram
from railclock.operators.encoding import ordinal_encode
from railclock.operators.profiles import delay_counts, delay_profile, ranked_profile
from railclock.operators.quantiles import with_running_counts
from railclock.operators.ranking import add_row_numbers, sort_into_partitions
from railclock.plans import audits, geography, timing, views
from railclock.plans.catalog import discover_plans
from railclock.reports.correlations import encode_trips_as_numeric
from railclock.sources.lines import parse_lines
from railclock.sources.parquet import write_table
from tests.comparison import assert_tables_equal
from tests.rows import collect_records, values

# The JVM does not JIT-compile larger methods, and interpreting them is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def clean_dir(spark, sample_dir, tmp_path_factory):
    clean_tables = Tables(spark, tmp_path_factory.mktemp("clean"))
    build_clean_folder(
        Tables(spark, sample_dir), clean_tables, ["trips", "stations", "weather_daily"]
    )
    return clean_tables.folder


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_building_trips_uses_one_shuffle_and_pushes_down_filters(
    spark, sample_dir, explain
):
    trips = views.trips_build(spark, sample_dir)
    assert count_shuffles(explain(trips)) == 1
    formatted_plan = explain(trips, "formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(observed_at\)", formatted_plan)
    assert "composition" not in formatted_plan


def test_report_on_raw_events_avoids_sort_aggregate(spark, sample_dir, explain):
    assert "SortAggregate" not in explain(timing.delays_by_weekday(spark, sample_dir))


def test_report_on_stored_trips_prunes_columns_and_partitions(
    spark, clean_dir, explain
):
    weekday_plan = explain(timing.delays_by_weekday(spark, clean_dir), "formatted")
    assert "ReadSchema: struct<arr_delay:double,weekday:int>" in weekday_plan
    holiday_plan = explain(timing.holiday_week_delays(spark, clean_dir), "formatted")
    assert re.search(r"PartitionFilters: .*file_year#\d+ = 2024", holiday_plan)
    assert "StringStartsWith(origin_name,Paris)" in holiday_plan


def test_small_lookups_are_broadcast_without_shuffling_trips(
    sliced_spark, clean_dir, explain
):
    plan = explain(views.trips_with_weather(sliced_spark, clean_dir))
    assert (plan.count("BroadcastHashJoin"), count_shuffles(plan)) == (3, 0)


def test_large_lookups_fall_back_to_shuffle_join_with_same_result(
    spark, sliced_spark, sample_dir, clean_dir, explain, monkeypatch
):
    expected = values(geography.delays_by_region_month(spark, sample_dir))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    report = geography.delays_by_region_month(sliced_spark, clean_dir)
    assert "Broadcast" not in explain(report)
    assert values(report) == expected


def test_only_tables_of_known_small_size_are_broadcastable(spark, tmp_path):
    stored_df = write_table(spark.range(10), str(tmp_path / "a 100% odd name"))
    assert joins.is_broadcastable(stored_df.groupBy("id").count())
    assert not joins.is_broadcastable(stored_df, growth=10**6)
    assert not joins.is_broadcastable(spark.range(10**12))
    assert not joins.is_broadcastable(spark.range(10**12).join(stored_df, "id", "left"))


def test_highly_compressed_file_with_many_rows_is_not_broadcastable(spark, tmp_path):
    duplicates_df = spark.range(joins.BROADCAST_ROWS + 1).selectExpr("'same' AS name")
    assert not joins.is_broadcastable(
        write_table(duplicates_df, str(tmp_path / "parquet"))
    )
    duplicates_df.write.csv(str(tmp_path / "packed"), compression="gzip")
    assert not joins.is_broadcastable(
        spark.read.csv(str(tmp_path / "packed"), duplicates_df.schema)
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 100_000

    duplicates_df.limit(10).write.csv(str(tmp_path / "plain"))
    assert joins.is_broadcastable(
        spark.read.csv(str(tmp_path / "plain"), duplicates_df.schema)
    )


def test_weather_observations_are_aggregated_before_any_shuffle(
    sliced_spark, sample_dir, explain
):
    plan = explain(Tables(sliced_spark, sample_dir).read("weather_daily"))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange hashpartitioning\(region_name.*\n.*HashAggregate", plan)


def test_preview_applies_partial_window_group_limit_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(audits.stop_event_file_preview(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_salted_join_spreads_hot_key_and_colocates_small_groups(sliced_spark):
    df = sliced_spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id DIV 30) AS key"
    )
    joined_df = joins.salted_join_to_groups(
        df, df.groupBy("key").count(), ["key"], "count", "id"
    )
    records = collect_records(joined_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row["count"] for row in records) == {30_000: 30_000, 20: 60_000}
    assert max(Counter(row["task"] for row in records).values()) < 90_000 / 5
    assert (
        len({(row["key"], row["task"]) for row in records if row["key"] is not None})
        == 3000
    )


def test_ordinal_encode_avoids_skew_when_dictionary_is_too_large_to_broadcast(
    sliced_spark, monkeypatch
):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 1 THEN format_string('%05d', id) END AS text"
    df = sliced_spark.range(60_000).selectExpr("id", text_expr)
    expected = values(ordinal_encode(df, ["text"]))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    encoded_df = ordinal_encode(df, ["text"])
    assert max(count_rows_per_partition(encoded_df)) < 60_000 / 5
    assert values(encoded_df) == expected


@pytest.mark.parametrize("operator", [density, histogram])
def test_high_cardinality_distribution_is_not_partitioned_by_group_key_alone(
    sliced_spark, explain, monkeypatch, operator
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    df = sliced_spark.range(20_000).selectExpr("'one' AS curve", "sin(id) AS x")
    plan = explain(operator(df, "x", by="curve"))
    assert not re.search(r"hashpartitioning\(curve#\d+, \d+\)", plan)


def test_large_group_is_sorted_across_multiple_partitions(sliced_spark):
    df = sliced_spark.range(7000).selectExpr("'one' AS key", "hash(id) AS value")
    sorted_df = sort_into_partitions(df, ["key", "value"])
    assert max(Counter(values(sorted_df, "slice_no")).values()) < 7000 / 4


def test_median_of_distinct_delays_is_distributed_across_partitions(sliced_spark):
    trips = sliced_spark.range(90_000).selectExpr(
        "if(id % 3 > 0, NULL, id % 50) AS key", "60 * sin(id) AS arr_delay"
    )
    running_counts = with_running_counts(delay_counts(trips, ["key"]), ["key"], "delay")
    records = collect_records(running_counts.withColumn("task", F.spark_partition_id()))
    assert len({row["task"] for row in records if row["key"] is None}) > 2

    for keys in (["key"], []):
        actual = delay_profile(trips, keys, keep_null_keys=True)
        median = F.median("arr_delay").alias("median_delay")
        expected = trips.groupBy(*keys).agg(F.count("*").alias("n_trips"), median)
        assert_tables_equal(
            actual.select(*expected.columns).toArrow(), expected.toArrow()
        )


def test_profile_of_large_input_triggers_no_jobs_or_materialization(spark):
    tracker = spark.sparkContext.statusTracker()
    initial_job_ids = set(tracker.getJobIdsForGroup())
    trips = spark.range(10**12).selectExpr("id % 7 AS key", "sin(id) AS arr_delay")
    assert ranked_profile(trips, "key", rank_by=5).inputFiles() == []
    assert set(tracker.getJobIdsForGroup()) <= initial_job_ids


def test_ranking_many_groups_avoids_single_partition(sliced_spark, explain):
    trips = sliced_spark.range(3000).selectExpr(
        "id AS key", "id % 2 * 10d AS arr_delay"
    )
    profile = delay_profile(trips, ["key"]).withColumn("report", F.lit(0))
    ranked_df = add_row_numbers(
        profile, [F.desc("late_rate_5"), "key"], "report", "sort_order", start=1
    )
    assert "SinglePartition" not in explain(ranked_df)
    expected_order = [*range(1, 3000, 2), *range(0, 3000, 2)]
    assert values(ranked_df, "sort_order", "key") == list(
        enumerate(expected_order, start=1)
    )


def test_top_n_report_computes_medians_only_for_selected_keys(
    spark, clean_dir, explain
):
    plan = explain(
        discover_plans()["worst_busy_stations"](spark, clean_dir), "formatted"
    )
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "In(dest_name" in filters for filters in pushed_filters
    )


def test_single_target_correlations_run_in_jvm_without_arrow(spark, clean_dir, explain):
    assert "Arrow" not in explain(
        discover_plans()["late_arrival_correlates"](spark, clean_dir)
    )


def test_daily_weather_is_broadcast_even_if_observations_are_large(
    sliced_spark, sample_dir, clean_dir, tmp_path, explain, monkeypatch
):
    tables = Tables(sliced_spark, tmp_path, sample_dir)
    observations = tables.read("weather_obs")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", observations.count())
    tables.write("weather_obs", observations.union(observations))
    tables.write("trips", Tables(sliced_spark, clean_dir).read("trips"))
    assert not joins.is_broadcastable(tables.read("weather_obs"))
    assert count_shuffles(explain(tables.weather_trips())) == 0


def test_codegen_for_widest_jobs_stays_under_jit_method_size_limit(
    spark, sample_dir, explain
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tables = Tables(session, sample_dir)
    lines = tables.read("stop_event_lines")
    trips = tables.enriched_trips()
    for df in (parse_lines(lines), encode_trips_as_numeric(trips)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
