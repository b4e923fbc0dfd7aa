"""Micro-batch streaming tests covering late data, corrections, restarts and batch replays."""

from datetime import date

from railclock import schemas
from railclock.streaming import stations, trips, weather
from railclock.streaming.keyed_table import KeyedTable
from railclock.streaming.replay import replay_as_stream
from tests.rehearsal import StreamHarness
from tests.rows import (
    make_arrival,
    make_departure,
    make_trip_events,
    only,
    make_stop_events_df,
    table,
    make_trips_df,
    values,
)


def test_trip_is_paired_across_restarts_and_updated_by_lower_source_order(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, trips.start_trips)
    sink = trips.trip_table(spark, str(tmp_path))
    stream.deliver(make_arrival(600, source_order=5))
    assert sink.read().isEmpty()
    stream.deliver(make_departure(source_order=9), make_arrival(900, source_order=6))
    assert values(sink.read(), "dep_order", "arr_delay") == [(9, 10)]
    stream.lose_last_commit()
    stream.deliver(make_departure(source_order=1), make_arrival(60, source_order=2))
    assert values(sink.read(), "dep_order", "arr_delay") == [(1, 1)]
    assert dict(sink.read().dtypes) == schemas.TRIPS


def test_open_trip_is_deleted_when_missing_endpoint_arrives(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, trips.start_open_trips)
    sink = trips.open_trip_table(spark, str(tmp_path))
    stream.deliver(make_departure(source_order=4), make_departure(source_order=3))
    assert values(sink.read(), "source_order", "missing_role", "n_rows") == [
        (3, "arrival", 2)
    ]
    complete_trip = [
        {**row, "source_order": 20 + i} for i, row in enumerate(make_trip_events(2))
    ]
    stream.deliver(make_arrival(source_order=8), *complete_trip)
    assert sink.read().isEmpty()
    changes_df = spark.read.parquet(f"{sink.folder}/changes-0000000001")
    assert values(changes_df, "trip_id", "missing_role") == [("00000001", None)]
    stream.lose_last_commit()
    stream.deliver()
    assert sink.read().isEmpty()


def test_correction_retracts_daily_max_delay(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, trips.start_daily_punctuality)
    rows = [
        *make_trip_events(1, 60),
        *make_trip_events(2, 6),
        *make_trip_events(3, 1, day=date(2024, 9, 1)),
    ]
    stream.deliver(*({**row, "source_order": 10 + i} for i, row in enumerate(rows)))
    stream.lose_last_commit()
    stream.deliver(make_arrival(0, source_order=1))
    daily_df = trips.daily_punctuality_table(spark, str(tmp_path)).read()
    assert values(daily_df, "n_trips", "mean_delay", "max_delay") == [
        (1, 1, 1),
        (2, 3, 6),
    ]


def test_arrivals_are_deduplicated_across_batches(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, stations.start_station_windows)
    stream.deliver(make_arrival(300), make_departure())
    stream.lose_last_commit()
    stream.deliver(make_arrival(300, engine="Y"), make_arrival(60))
    window = only(stations.station_window_table(spark, str(tmp_path)).read())
    assert (window["n_arrivals"], window["mean_delay"], window["n_late_5"]) == (2, 3, 1)


def test_weather_means_span_batches_and_batch_replay_is_idempotent(spark, tmp_path):
    places = table(spark, schemas.PLACES, [(1, "Ici", 45.0, 2.0, "south")])
    label_maps = table(spark, schemas.LABEL_MAPS, [("area", "south", "Sud")])

    def start_query(feed):
        return weather.start_weather(feed, places, label_maps)

    stream = StreamHarness(spark, tmp_path, start_query, schemas.WEATHER_OBS)
    reading = {
        "obs_date": date(2024, 1, 1),
        "lat": 45.0,
        "lon": 2.0,
        "elevation_m": 1.0,
    }
    stream.deliver(*[{**reading, "rain_in": 0.0}] * 3)
    stream.deliver({**reading, "lat": 47.0, "rain_in": 4.0, "flags": "01"})
    stream.lose_last_commit()
    stream.deliver({**reading, "elevation_m": 900.0})
    daily_row = only(weather.read_current_weather(spark, str(tmp_path)))
    assert (
        daily_row["n_obs"],
        daily_row["rain_mm"],
        daily_row["rain"],
        daily_row["snow"],
    ) == (4, 25.4, True, False)


def test_replay_runs_multiple_batches_with_restart_and_restores_spark_conf(spark):
    events = make_stop_events_df(
        spark, [row for i in range(30) for row in make_trip_events(i)]
    )
    original_conf, queries = spark.conf.getAll, []

    def start_query(feed):
        queries.append(trips.start_trips(feed))
        return queries[-1]

    output_dir = replay_as_stream(events, start_query, deal_by="source_order")
    assert trips.trip_table(spark, output_dir).read().count() == 30
    assert [[batch.batchId for batch in query.recentProgress] for query in queries] == [
        [0, 1],
        [2],
    ]
    assert spark.conf.getAll == original_conf


def test_replay_splits_rows_into_batches_without_sorting(spark, open_files):
    events = make_stop_events_df(
        spark, [row for i in range(9) for row in make_trip_events(i, i)]
    )
    output_dir = replay_as_stream(
        events, trips.start_daily_punctuality, deal_by="source_order", batches=3
    )
    assert min(open_files) > 3
    daily_df = trips.daily_punctuality_table(spark, output_dir).read()
    assert values(daily_df, "n_trips", "mean_delay", "max_delay") == [(9, 4, 8)]


def test_open_trips_are_replayed_without_sorting(spark, open_files):
    events = make_stop_events_df(
        spark, [make_departure(), *make_trip_events(2), make_departure()]
    )
    output_dir = replay_as_stream(
        events, trips.start_open_trips, deal_by="source_order", batches=2
    )
    assert min(open_files) > 2
    open_trips_df = trips.open_trip_table(spark, output_dir).read()
    assert values(open_trips_df, "source_order", "missing_role", "n_rows") == [
        (0, "arrival", 2)
    ]


def test_trips_replayed_without_sorting_match_batch_load(spark, open_files):
    trip_events = [make_trip_events(i, i) for i in range(9)] * 2
    events = make_stop_events_df(spark, [row for pair in trip_events for row in pair])
    output_dir = replay_as_stream(
        events, trips.start_trips, deal_by="source_order", batches=4
    )
    assert min(open_files) > 4
    replayed_df = trips.trip_table(spark, output_dir).read()
    assert values(replayed_df) == values(
        make_trips_df(spark, trip_events), *replayed_df.columns
    )


def test_replay_sizes_state_partitions_by_row_count_regardless_of_compression(spark):
    compressible_df = spark.range(9_000_000).selectExpr("id DIV 100000 AS stretch")
    feeds = []

    def start_query(feed):
        feeds.append(feed)
        return feed.start(feed.read({"stretch": "bigint"}).writeStream.format("noop"))

    replay_as_stream(compressible_df, start_query, deal_by="stretch")
    assert [feed.state_partitions for feed in feeds] == [5, 5]


def test_open_trips_table_is_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    original_upsert = KeyedTable.upsert

    def explain_and_upsert(keyed_table, changes, batch_id):
        changes.explain()
        return original_upsert(keyed_table, changes, batch_id)

    stream = StreamHarness(spark, tmp_path, trips.start_open_trips)
    stream.deliver(make_departure(source_order=1))
    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    stream.deliver(make_arrival(source_order=2))
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert trips.open_trip_table(spark, str(tmp_path)).read().isEmpty()


def make_daily_table(spark, table_dir):
    schema = {"on_day": "date", "x": "int"}
    return KeyedTable(
        spark, str(table_dir), schema, ["on_day"], "on_day", "x >= 0", compact_every=2
    )


def upsert(keyed_table, batch_id, values_by_day):
    rows = [(date(2024, 1, day), x) for day, x in values_by_day.items()]
    keyed_table.upsert(table(keyed_table.spark, keyed_table.schema, rows), batch_id)


def collect_values_by_day(df):
    return {day.day: x for day, x in values(df)}


def list_part_dirs(table_dir):
    """List directories containing Parquet files, with zero padding and date prefixes stripped."""
    paths = {
        str(file.parent.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")
    }
    return sorted(
        path.replace("000000000", "").replace("day=2024-01-0", "") for path in paths
    )


def test_keyed_table_is_unaffected_by_compaction_replays_and_partial_writes(
    spark, tmp_path
):
    keyed_table = make_daily_table(spark, tmp_path)
    batches = [{1: 1, 2: 1, 3: 1}, {1: 2, 2: -1}, {3: -1, 4: 3}, {2: 4}]
    for batch_id, values_by_day in [*enumerate(batches), (3, batches[3])]:
        upsert(keyed_table, batch_id, values_by_day)
    assert collect_values_by_day(keyed_table.read(before=3)) == {1: 2, 4: 3}

    (tmp_path / "changes-0000000004").mkdir()
    (tmp_path / "compacted-0000000004" / "day=2024-01-01").mkdir(parents=True)
    assert collect_values_by_day(keyed_table.read()) == {1: 2, 2: 4, 4: 3}
    assert collect_values_by_day(
        keyed_table.read(days=[date(2024, 1, 2), date(2024, 1, 9)])
    ) == {2: 4}


def test_keyed_table_read_sorts_only_after_shuffle(spark, tmp_path, capsys):
    keyed_table = make_daily_table(spark, tmp_path)
    upsert(keyed_table, 0, {1: 1, 2: 1, 3: 1})
    upsert(keyed_table, 2, {1: 0, 2: -1})
    keyed_table.read().explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Sort" in after_shuffle and "Sort" not in before_shuffle
    assert collect_values_by_day(keyed_table.read()) == {1: 0, 3: 1}


def test_compaction_skips_unchanged_partitions_and_deletes_only_its_own_superseded_files(
    spark, tmp_path
):
    keyed_table = make_daily_table(spark, tmp_path)
    for batch_id, values_by_day in enumerate(
        [{1: 0, 2: 0}, {2: 1}, {2: 2}, {2: 3}, {2: 4}, {3: 5}]
    ):
        upsert(keyed_table, batch_id, values_by_day)
    assert collect_values_by_day(keyed_table.read()) == {1: 0, 2: 4, 3: 5}
    retained_dirs = ["changes-4", "changes-5", "compacted-1/1", "compacted-3/2"]
    assert list_part_dirs(tmp_path) == [
        *retained_dirs,
        "compacted-5/2",
        "compacted-5/3",
    ]

    restarted_table = make_daily_table(spark, tmp_path)
    upsert(restarted_table, 6, {3: 6})
    upsert(restarted_table, 7, {1: 7})
    assert collect_values_by_day(restarted_table.read()) == {1: 7, 2: 4, 3: 6}
    assert set(retained_dirs) < set(list_part_dirs(tmp_path))
    superseded_dirs = [
        "compacted-0000000003",
        "changes-0000000004",
        "changes-0000000005",
    ]
    assert restarted_table.superseded() == [
        str(tmp_path / name) for name in superseded_dirs
    ]
