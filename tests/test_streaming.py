"""Streaming jobs on files the tests land themselves, in two waves with a restart between."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripworks.plans import routes
from tripworks.plans.routes import STATS_COLUMNS
from tripworks.plans.routes import route_stats
from tripworks.plans.trips import ingest_trips
from tripworks.sources import event_log as ev
from tripworks.streaming import events as ev_stream
from tripworks.streaming import trips as trip_stream

RAW_SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "PULocationID bigint, DOLocationID bigint, total_amount double, trip_distance double, "
              "passenger_count double, source_file string")


def _trip(month, minute, distance, pu=1, do=2, total=10.0, vendor=1, pickup_month=None):
    pm = pickup_month or month
    t = dt.datetime(2019, pm, 3, 10, minute)
    return (vendor, t, t + dt.timedelta(minutes=9), pu, do, total, distance, 1.0,
            f"yellow_tripdata_2019-{month:02d}.parquet")


def _raw(spark):
    # Made-up trips for the test.
    rows = [
        _trip(1, 0, 1.0), _trip(1, 1, 2.0), _trip(1, 1, 2.0),            # exact copy within a file
        _trip(2, 5, 3.0), _trip(3, 5, 1.5, pickup_month=2),              # copy of a February trip in March's file
        _trip(3, 7, None, vendor=None), _trip(3, 8, 4.0, pu=None),      # NULL vendor; NULL zone
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _land(raw, landing, months):
    month = F.regexp_extract("source_file", r"-(\d{2})\.parquet$", 1).cast("int")
    raw.where(month.isin(months)).repartition(3, "source_file").write.mode("append").parquet(landing)


def test_trip_stream_survives_a_restart(spark, scratch):
    raw = _raw(spark)
    landing, table, cp = (os.path.join(scratch, n) for n in ("landing", "trips", "cp"))
    for wave in ([3], [1, 2], []):
        if wave:
            _land(raw, landing, wave)
        trip_stream.ingest_trips_stream(spark, {landing: raw.schema}, table, cp, 1).awaitTermination()
    got = spark.read.parquet(table).select(*ingest_trips(raw).columns)
    want = ingest_trips(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_route_stats_stream_counts_late_copies_once(spark, scratch):
    raw = _raw(spark)
    landing, stats, seen, cp = (os.path.join(scratch, n) for n in ("landing", "stats", "seen", "cp"))
    for wave in ([1], [3], [2]):
        _land(raw, landing, wave)
        trip_stream.route_stats_stream(spark, {landing: raw.schema}, stats, seen, cp, 1).awaitTermination()
    got = routes.read_route_stats_table(spark, stats)
    want = route_stats(ingest_trips(raw)).select(*STATS_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # The February trip copied into March's file counts once, in February.
    feb = got.where("pickup_month = 2").first()
    assert feb.trips == 1 and feb.average_distance == 3.0


LOG = "eventlogs/eventlog_v2_app-9/events_1_app-9.zstd"


def _event_rows():
    """Made-up event-log lines for the test: one application, one stage of six tasks, one hot."""
    import json
    start = json.dumps({"Event": "SparkListenerApplicationStart", "App ID": "app-9", "App Name": "n",
                        "Timestamp": 1, "User": "u"})

    def end(i, part, dur, read):
        return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Stage Attempt ID": 0,
                           "Task End Reason": {"Reason": "Success"},
                           "Task Info": {"Task ID": i, "Partition ID": part, "Attempt": 0, "Executor ID": "1",
                                         "Host": "h", "Launch Time": 100, "Finish Time": 100 + dur},
                           "Task Metrics": {"Executor Run Time": dur,
                                            "Shuffle Read Metrics": {"Remote Bytes Read": read, "Local Bytes Read": 0}}})
    done = json.dumps({"Event": "SparkListenerStageCompleted",
                       "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0, "Number of Tasks": 6,
                                      "Submission Time": 50, "Completion Time": 9000}})
    tasks = [(LOG, 10 + i, end(i, i, 8000 if i == 0 else 100, 10**9 if i == 0 else 1000)) for i in range(6)]
    return [(LOG, 1, start)], tasks[:3], tasks[3:] + [tasks[0], (LOG, 20, done)]


def _land_lines(spark, landing, rows):
    spark.createDataFrame(rows, "log_path string, line_no bigint, line string").coalesce(1).write.mode(
        "append").parquet(landing)


def test_task_stream_waits_for_the_application_start(spark, scratch):
    starts, first, rest = _event_rows()
    landing, store, table, cp = (os.path.join(scratch, n) for n in ("landing", "store", "tasks", "cp"))
    for wave in (first, starts + rest):   # task lines arrive before their application start
        _land_lines(spark, landing, wave)
        ev_stream.parse_task_events_stream(spark, landing, store, table, cp, 1).awaitTermination()
    got = ev_stream.read_task_table(spark, table)
    lines = spark.createDataFrame(starts + first + rest, "log_path string, line_no bigint, line string")
    want = ev.tasks(lines)
    assert got.count() == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_skew_alert_fires_once_when_the_stage_is_complete(spark, scratch):
    starts, first, rest = _event_rows()
    landing, store, alerts, cp = (os.path.join(scratch, n) for n in ("landing", "store", "alerts", "cp"))
    for wave in (starts + first, rest, [rest[0]]):  # the last wave only re-ships a line
        _land_lines(spark, landing, wave)
        ev_stream.live_skew_alerts(spark, landing, store, alerts, cp, 1).awaitTermination()
    got = ev_stream.read_alerts(spark, alerts).collect()
    assert len(got) == 1 and got[0].stage_id == 0 and got[0].hot_partition == 0 and got[0].tasks == 6


def test_stored_rows_of_a_log_are_one_file_a_batch(spark, scratch):
    import glob
    _, _, rest = _event_rows()
    ends = [(LOG, 20 + i, rest[-1][2]) for i in range(40)]  # made up: one log whose lines come in four files
    lines = spark.createDataFrame(ends, "log_path string, line_no bigint, line string").repartition(4)
    ev_stream.EventStore(spark, scratch).persist(lines, 0)
    assert len(glob.glob(os.path.join(scratch, "stage_ends", "log_bucket=*", "batch_id=0", "*.parquet"))) == 1


def test_lines_of_one_large_file_are_parsed_by_many_tasks(spark):
    starts, first, rest = _event_rows()
    # Made up: one partition of 200 lines, one of them cut.
    rows = [(LOG, 100 + i, first[0][2]) for i in range(198)] + starts + [(LOG, 999, '{"Event":"Spark')]
    lines = spark.createDataFrame(rows, "log_path string, line_no bigint, line string").coalesce(1)
    parsed = ev_stream.parsed_lines(lines)
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
    kinds = ev_stream.parsed_kinds(parsed)
    assert kinds["task_lines"].count() == 198 and kinds["app_starts"].count() == 1
    assert [tuple(r) for r in kinds["quarantine"].collect()] == [(LOG, 999, 15)]


def test_failed_stage_attempts_are_judged_once_their_tasks_ended(spark, scratch):
    """Made-up lines: an attempt planned for six tasks fails after five; one of them ends after the stage."""
    import json
    starts, first, rest = _event_rows()
    ends = (first + rest)[:5]
    began = [(LOG, 2 + i, json.dumps({"Event": "SparkListenerTaskStart", "Stage ID": 0, "Stage Attempt ID": 0, "Task Info": {"Task ID": i}})) for i in range(5)]
    done = json.loads(rest[-1][2])
    done["Stage Info"]["Failure Reason"] = "fetch failure"
    landing, store, alerts, cp = (os.path.join(scratch, n) for n in ("landing", "store", "alerts", "cp"))
    seen = []
    for wave in (starts + began + ends[:4] + [(LOG, 20, json.dumps(done))], ends[4:], ends[:1]):
        _land_lines(spark, landing, wave)
        ev_stream.live_skew_alerts(spark, landing, store, alerts, cp, 1).awaitTermination()
        seen.append([(r.stage_id, r.tasks, r.hot_partition) for r in ev_stream.read_alerts(spark, alerts).collect()])
    assert seen == [[], [(0, 5, 0)], [(0, 5, 0)]]
