"""Streaming jobs: cut the input into appended files, stop and restart, and compare with batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, scale_dir, spark_rows

from plantlens.plans import loads as L
from plantlens.plans import production as P
from plantlens.plans import sensor_stats as S
from plantlens.sources.tables import read_table
from plantlens.streaming import jobs

PIECES = 4


def _split(table: str, folder) -> list[str]:
    """Cut a table into PIECES files in stored (arrival) order."""
    data = pq.read_table(os.path.join(scale_dir("odd"), f"{table}.parquet"))
    step = -(-data.num_rows // PIECES)
    names = []
    for i in range(PIECES):
        name = f"{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), os.path.join(folder, name))
        names.append(name)
    return names


def _stream_in_two_runs(tmp_path, table: str, run):
    """Stage half the files, run, add the rest, run again from the same checkpoint."""
    staging, incoming = tmp_path / "all", tmp_path / "incoming"
    staging.mkdir()
    incoming.mkdir()
    names = _split(table, staging)
    state = str(tmp_path / "state")
    for part in (names[: PIECES // 2], names[PIECES // 2 :]):
        for name in part:
            os.link(staging / name, incoming / name)
        run(str(incoming), f"{table}-*.parquet", state)
    return state


def test_reading_ingest_equals_batch_load_after_restart(spark, tmp_path):
    root = scale_dir("odd")
    sensors = read_table(spark, root, "sensor_definitions")

    def run(folder, glob, state):
        jobs.ingest_measurements(spark, folder, glob, sensors, state, max_files_per_batch=1)

    state = _stream_in_two_runs(tmp_path, "measurements", run)
    batch = L.load_measurements(read_table(spark, root, "measurements"), sensors)
    assert_same_rows(spark_rows(jobs.read_ingested_readings(spark, state)), spark_rows(batch.accepted))
    quarantine = L.measurements_quarantine(read_table(spark, root, "measurements"), sensors)
    assert_same_rows(spark_rows(jobs.read_reading_quarantine(spark, state)), spark_rows(quarantine))
    expected_stats = S.interpolated_stats(
        S.distinct_readings(read_table(spark, root, "measurements").where("timestamp IS NOT NULL")).selectExpr(
            "*", "to_date(timestamp) AS day"
        ),
        ["day", "data_source", "address"],
    ).select("day", "data_source", "address", "count", "avg_value", "median", "first_quartile")
    assert_same_rows(spark_rows(jobs.read_daily_stats(spark, state)), spark_rows(expected_stats))


def test_run_ingest_equals_batch_load_after_restart(spark, tmp_path):
    state = _stream_in_two_runs(
        tmp_path, "produktion", lambda f, g, s: jobs.ingest_runs(spark, f, g, s, max_files_per_batch=1)
    )
    batch = L.load_runs(read_table(spark, scale_dir("odd"), "produktion"))
    assert_same_rows(spark_rows(jobs.read_ingested_runs(spark, state)), spark_rows(batch.accepted))
    held = jobs.read_run_quarantine(spark, state)
    assert_same_rows(spark_rows(held), spark_rows(batch.rejected))
    assert held.where("reason = 'missing_id'").count() == held.where("produktionid IS NULL").count() > 0


def test_machine_load_stream_equals_batch_after_restart(spark, tmp_path):
    state = _stream_in_two_runs(
        tmp_path, "produktion", lambda f, g, s: jobs.maintain_machine_load(spark, f, g, s, max_files_per_batch=1)
    )
    root = scale_dir("odd")
    maschine = read_table(spark, root, "maschine")
    batch = P.machine_load(maschine, read_table(spark, root, "produktion"))
    assert_same_rows(spark_rows(jobs.read_machine_load(spark, state, maschine)), spark_rows(batch))


@pytest.mark.parametrize("lateness", [1, 48])
def test_watermarked_hours_never_exceed_the_batch_counts(spark, tmp_path, lateness):
    state = _stream_in_two_runs(
        tmp_path,
        "measurements",
        lambda f, g, s: jobs.hourly_stats_watermarked(spark, f, g, s, lateness_hours=lateness, max_files_per_batch=1),
    )
    streamed = {(r[0], r[1], r[2]): r[3] for r in jobs.read_hourly_stats(spark, state).collect()}
    exact = {
        (r.window_start, r.data_source, r.address): r["count"]
        for r in S.sensor_hourly_stats(read_table(spark, scale_dir("odd"), "measurements")).collect()
    }
    assert streamed
    assert all(n <= exact[k] for k, n in streamed.items())


def test_replayed_batch_changes_nothing(spark, tmp_path):
    """A batch re-run after a failure (same batch id, same rows) leaves the tables as they were."""
    root = scale_dir("odd")
    raw = read_table(spark, root, "measurements")
    sensors = read_table(spark, root, "sensor_definitions")
    state = str(tmp_path / "state")
    paths = jobs._paths(state)
    sink = jobs.RecomputeSink(
        jobs.current_stage(spark, state),
        jobs.MEASUREMENTS,
        "day",
        jobs.calendar_day("timestamp"),
        jobs.T.DateType(),
        [jobs.PartitionedOutput(paths["readings"], jobs._classified_readings(sensors))],
    )
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    sink(first, 0)
    sink(second, 1)
    once = spark_rows(jobs.read_ingested_readings(spark, state))
    sink(second, 1)
    assert_same_rows(spark_rows(jobs.read_ingested_readings(spark, state)), once)
    assert_same_rows(once, spark_rows(L.load_measurements(raw, sensors).accepted))


def test_watermark_counts_late_rows_within_the_allowance_and_drops_later_ones(spark, tmp_path):
    """Readings made up for the test, one file per micro-batch."""
    import datetime as dt

    import pyarrow as pa

    def write(name, rows):
        table = pa.table(
            {
                "address": pa.array([r[0] for r in rows], pa.string()),
                "data_source": pa.array([r[1] for r in rows], pa.string()),
                "timestamp": pa.array([r[2] for r in rows], pa.timestamp("us")),
                "value": pa.array([r[3] for r in rows], pa.int32()),
            }
        )
        pq.write_table(table, str(tmp_path / "in" / name))

    (tmp_path / "in").mkdir()
    def t(h, m=0):
        return dt.datetime(2025, 3, 1, h, m)

    write("r-000.parquet", [("1", "opcua", t(10, 15), 1), ("1", "opcua", t(11, 10), 2), ("1", "opcua", t(12), 3)])
    write("r-001.parquet", [("1", "opcua", t(11, 50), 7)])
    write("r-002.parquet", [("1", "opcua", t(9, 30), 4), ("1", "opcua", t(11, 30), 5)])
    write("r-003.parquet", [("1", "opcua", t(15), 6)])
    state = str(tmp_path / "state")
    jobs.hourly_stats_watermarked(spark, str(tmp_path / "in"), "r-*.parquet", state, lateness_hours=1, max_files_per_batch=1)
    got = {r.window_start.hour: r["count"] for r in jobs.read_hourly_stats(spark, state).collect()}
    assert got.get(9) is None  # 2.5 hours late: dropped
    assert got[11] == 3  # the reading half an hour late still counts
    assert got[10] == 1 and got[12] == 1
    assert 15 not in got  # still open: the watermark has not passed it


def test_only_readings_of_open_hours_are_kept_between_batches(spark, tmp_path):
    """Readings made up for the test: two days in the first file, then a repeat, a late reading and a new day."""
    import datetime as dt

    from plantlens.sources.schemas import SCHEMAS

    start = dt.datetime(2025, 3, 1)
    first = [("1", None, start + dt.timedelta(minutes=10 * k), k) for k in range(288)]
    files = [first, [first[-1], ("1", None, start, 500)], [("1", None, start + dt.timedelta(days=3), 1)]]
    state = str(tmp_path / "state")
    for k, rows in enumerate(files):
        spark.createDataFrame([dict(zip(jobs.READING_COLUMNS, row)) for row in rows], SCHEMAS["measurements"]).coalesce(1).write.parquet(str(tmp_path / f"file-{k}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        os.link(next((tmp_path / f"file-{k}").glob("part-*.parquet")), tmp_path / "in" / f"r-{k}.parquet")
        jobs.hourly_stats_watermarked(spark, str(tmp_path / "in"), "r-*.parquet", state, lateness_hours=2)
    got = {r.window_start: (r["count"], r.avg_value) for r in jobs.read_hourly_stats(spark, state).collect()}
    assert got == {start + dt.timedelta(hours=h): (6, 6 * h + 2.5) for h in range(48)}
    kept = [spark.read.parquet(f"{state}/open_hours/{k}").count() for k in range(3)]
    assert kept == [18, 18, 1]  # three open hours, the newest reading at 23:50


def test_compacting_the_stage_between_runs_changes_no_result(spark, tmp_path):
    root = scale_dir("odd")
    sensors = read_table(spark, root, "sensor_definitions")
    staging, incoming = tmp_path / "all", tmp_path / "incoming"
    staging.mkdir()
    incoming.mkdir()
    names = _split("measurements", staging)
    state = str(tmp_path / "state")
    for part in (names[: PIECES // 2], names[PIECES // 2 :]):
        for name in part:
            os.link(staging / name, incoming / name)
        jobs.ingest_measurements(spark, str(incoming), "measurements-*.parquet", sensors, state, max_files_per_batch=1)
        compacted = jobs.compact_reading_stage(spark, state)
    batches = {p.name for day in (tmp_path / "state" / os.path.basename(compacted)).iterdir() if day.is_dir() for p in day.iterdir()}
    assert batches == {"_batch=-1"}
    batch = L.load_measurements(read_table(spark, root, "measurements"), sensors)
    assert_same_rows(spark_rows(jobs.read_ingested_readings(spark, state)), spark_rows(batch.accepted))


def test_registered_streams_read_tables_stored_as_folders(spark, tmp_path):
    from plantlens.plans import streaming_jobs as SJ

    root = scale_dir("odd")
    folders = tmp_path / "tables"
    for name in ("measurements", "sensor_definitions", "produktion", "maschine", "auftrag"):
        read_table(spark, root, name).repartition(3).write.parquet(str(folders / f"{name}.parquet"))
    assert SJ.stream_source(spark, str(folders), "measurements") == (str(folders / "measurements.parquet"), "*.parquet")
    assert SJ.stream_source(spark, root, "measurements") == (root, "measurements.parquet")
    from_folders = SJ.measurements_stream_ingest_job(spark, str(folders))
    from_files = SJ.measurements_stream_ingest_job(spark, root)
    assert_same_rows(spark_rows(from_folders), spark_rows(from_files))
    assert_same_rows(
        spark_rows(SJ.order_intake_stream_job(spark, str(folders))), spark_rows(SJ.order_intake_stream_job(spark, root))
    )
