"""Tests for filters, deduplication, ranking and profiles against plain Python results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railclock.operators import dedup, filters, profiles, profiling, ranking
from railclock.operators.encoding import ordinal_encode
from railclock.operators.graph import propagate_labels
from railclock.operators.nearest import SiteIndex, find_nearest_site
from tests.rows import only, collect_records, table, values


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("neither", [2])],
)
def test_range_filter(spark, closed, kept):
    assert (
        values(filters.filter_range(spark.range(5), "id", 1, 3, closed), "id") == kept
    )


def test_prefix_filter_is_literal_and_case_sensitive(spark):
    rows = [("P%x", "u"), ("Pax", "u"), ("p%", "u"), ("P%", "v")]
    df = table(spark, "a string, b string", rows)
    assert values(filters.filter_prefix(df, a="P%", b="u"), "a") == ["P%x"]
    assert filters.filter_prefix(df, a=None).count() == 4


def test_column_cleaning_helpers(spark):
    df = table(spark, "a double, b string", [(999.9, "999.9"), (1.0, None)])
    cleaned_df = filters.replace_sentinels_with_null(df, [999.9])
    assert values(cleaned_df) == [(1, None), (None, "999.9")]
    assert values(filters.fill_missing(cleaned_df, ["a"]), "a") == [0, 1]
    assert filters.drop_incomplete(cleaned_df).isEmpty()
    assert filters.select_and_rename(df, {"b": "first", "a": "b"}).columns == [
        "first",
        "b",
    ]


def test_deduplication_keeps_whole_rows(spark):
    rows = [("k", 3, 1, 1), ("k", 1, None, 2), ("k", 2, 3, 3), (None, 4, None, None)]
    df = table(spark, "key string, pos int, a int, b int", rows).repartition(3)
    assert values(dedup.dedup_first(df, ["key"], "pos"))[0] == ("k", 1, None, 2, 3)
    assert values(dedup.dedup_most_complete(df, ["key"], ["a", "b"], "pos")) == [
        ("k", 2, 3, 3, 3),
        (None, 4, None, None, 1),
    ]
    assert values(dedup.first_non_null_by_key(df, ["key"], ["a", "b"], ["pos"]))[0] == (
        "k",
        3,
        2,
    )


def test_all_duplicates_of_hot_key_are_returned_without_partition_skew(sliced_spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 3 THEN NULL ELSE id END AS key"
    duplicates_df = dedup.find_duplicate_rows(
        sliced_spark.range(9000).selectExpr("id", key_expr), ["key"], "id"
    )
    rows = collect_records(duplicates_df.withColumn("task", F.spark_partition_id()))
    group_sizes = Counter(
        (row["key"], row["n_copies"], row["first_order"]) for row in rows
    )
    assert group_sizes == {(-1, 3000, 0): 3000, (None, 2, 1): 2}
    assert max(Counter(row["task"] for row in rows).values()) < 1000


def test_delay_profile_statistics(spark):
    df = table(
        spark, "key string, arr_delay double", [("a", delay) for delay in (1, 2, 3, 10)]
    )
    row = only(profiles.delay_profile(df, ["key"]))
    assert [row[name] for name in profiles.PROFILE_COLUMNS] == [
        4,
        4,
        2.5,
        0.25,
        0.25,
        0,
        0,
        0,
    ]


def test_delay_profile_drops_null_keys_by_default(spark):
    df = table(spark, "key string, arr_delay double", [("a", 1), (None, 7), (None, 7)])
    assert values(profiles.delay_profile(df, ["key"]), "key") == ["a"]
    with_null_keys_df = profiles.delay_profile(df, ["key"], keep_null_keys=True)
    assert values(with_null_keys_df, "key", "median_delay") == [("a", 1), (None, 7)]
    assert only(profiles.delay_profile(df, []))["median_delay"] == 7


def test_frequency_operators(spark):
    df = table(
        spark, "x string", [(x,) for x in ("b", "a", "c", "b", "a", None, None, None)]
    )
    assert values(ranking.most_frequent_values(df, "x", 1)) == [("a", 2, 1)]
    assert values(ranking.filter_most_frequent(df, "x", 2), "x") == ["a", "a", "b", "b"]
    assert values(profiling.distinct_counts(df, ["x"])) == [("x", 3)]
    assert profiling.value_counts(df, ["x"]).count() == 3
    assert values(profiling.value_counts(df, ["x"], keep_null=["x"]))[0] == (
        "x",
        1,
        None,
        3,
    )


def test_ordinal_codes_follow_code_point_order_across_partitions(sliced_spark):
    rng = random.Random(3)
    alphabet = "09Aaé ～\U0001f686"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)
    ] + [None]
    rows = [(row_id, text, "same", None) for row_id, text in enumerate(texts)]
    df = table(sliced_spark, "id int, a string, b string, c string", rows)
    expected_codes = {
        text: code for code, text in enumerate(sorted(set(texts) - {None}))
    }
    assert values(ordinal_encode(df, ["a", "b", "c"])) == [
        (row_id, expected_codes.get(text, -1), 0, -1)
        for row_id, text in enumerate(texts)
    ]


def generate_points(rng, count):
    """Sample points from a dense cluster, a grid with many distance ties, and the whole globe."""
    samplers = (
        lambda: (48.85 + rng.gauss(0, 0.01), 2.35 + rng.gauss(0, 0.01)),
        lambda: (rng.randrange(-8, 9) / 4, rng.randrange(-8, 9) / 4),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    )
    return [
        (point_id, rng.randrange(3), *rng.choice(samplers)())
        for point_id in range(count)
    ]


@pytest.mark.parametrize(
    ("by", "within"), [((), None), (("day",), 0.5), (("day",), None)]
)
def test_nearest_site_matches_brute_force_search(sliced_spark, by, within):
    rng = random.Random(5)
    targets = generate_points(rng, 600)
    sites = generate_points(rng, 300)

    def find_nearest_brute_force(day, lat, lon):
        candidates = [
            ((lat - y) * (lat - y) + (lon - x) * (lon - x), site_id)
            for site_id, site_day, y, x in sites
            if not by or site_day == day
        ]
        squared_distance, site_id = min(candidates)
        return site_id if within is None or squared_distance <= within**2 else None

    null_lat_rows = [(600, 0, None, 1.0)]
    targets_df = table(
        sliced_spark, "id int, day int, lat double, lon double", targets + null_lat_rows
    )
    site_schema = "site int, day int, site_lat double, site_lon double"
    sites_df = table(sliced_spark, site_schema, sites + null_lat_rows)
    result_df = find_nearest_site(
        targets_df, sites_df if by else sites_df.drop("day"), by, within
    )
    expected = [
        (target_id, find_nearest_brute_force(*fields)) for target_id, *fields in targets
    ]
    assert values(result_df, "id", "site") == [*expected, (600, None)]


@pytest.mark.parametrize("degrees_away", [2, 20, 100])
def test_site_index_returns_few_candidates_for_distant_targets(spark, degrees_away):
    sites_df = spark.range(20_000).selectExpr(
        "10 * rand(1) AS site_lat", "10 * rand(2) AS site_lon"
    )
    ring_exprs = (
        f"5 + {degrees_away} * sin(id) AS lat",
        f"5 + {degrees_away} * cos(id) AS lon",
    )
    candidates_df = SiteIndex.of(sites_df).candidates(
        spark.range(200).selectExpr("id", *ring_exprs)
    )
    assert max(values(candidates_df.groupBy("id").count(), "count")) < 100


def test_small_groups_skip_grid_join_and_return_same_sites(
    sliced_spark, monkeypatch, capsys
):
    sliced_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    rng = random.Random(6)
    edge_cases = [(200, None, 1.0, 1.0), (201, 7, 1.0, 1.0), (202, 1, 1.0, None)] * 2
    points = generate_points(rng, 200) + edge_cases
    targets_df = table(sliced_spark, "id int, day int, lat double, lon double", points)
    site_schema = "site int, day int, site_lat double, site_lon double"
    sites_df = table(sliced_spark, site_schema, generate_points(rng, 300))

    arrow_result_df = find_nearest_site(targets_df, sites_df, ["day"])
    arrow_result_df.explain()
    assert "Join" not in capsys.readouterr().out

    monkeypatch.setattr("railclock.operators.nearest._MOST_SITES_PER_TASK", 50)
    grid_result_df = find_nearest_site(targets_df, sites_df, ["day"])
    grid_result_df.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert values(arrow_result_df) == values(grid_result_df)


def test_labels_propagate_to_any_depth(spark):
    chain = [(node, node + 1) for node in range(40)]
    edges_df = table(
        spark, "source int, node int", [*chain, *((b, a) for a, b in chain), (50, 51)]
    )
    seeds_df = table(spark, "node int, label string", [(0, "b"), (10, "a")])
    assert values(propagate_labels(edges_df, seeds_df)) == [
        (node, "b" if node < 5 else "a", min(node, abs(node - 10)))
        for node in range(41)
    ]
