"""Jobs that write tables: read back what they wrote, and rerun without appending."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from conftest import assert_same_rows, scale_dir, spark_rows

from plantlens.plans import loads as L
from plantlens.plans import production as P
from plantlens.plans import sensor_stats as S
from plantlens.session import checkpoint_root
from plantlens.sources.schemas import PRODUKTION
from plantlens.sources.tables import read_table
from plantlens.sources.writers import append_rows


def test_fact_table_is_partitioned_by_start_day_and_replaced(spark, tmp_path):
    facts = P.production_fact_table_job(spark, scale_dir("odd"))
    path = str(tmp_path / "facts")
    P.write_production_fact_table(facts, path)
    P.write_production_fact_table(facts, path)
    back = spark.read.parquet(path).select(*facts.columns)
    assert_same_rows(spark_rows(back), spark_rows(facts))
    assert any(p.name.startswith("start_day=") for p in (tmp_path / "facts").iterdir())


def test_dimension_loads_write_tables_and_quarantine(spark, tmp_path):
    root = scale_dir("odd")
    tables = {name: read_table(spark, root, name) for name, _ in L.DIMENSIONS}
    results = L.load_dimensions(tables)
    L.write_dimensions(results, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    L.write_dimensions(results, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    summary = {r.table_name: r for r in L.dimension_load_summary(results).collect()}
    for name, _ in L.DIMENSIONS:
        written = spark.read.parquet(str(tmp_path / "typed" / name)).count()
        rejected = spark.read.parquet(str(tmp_path / "quarantine" / name))
        assert written == summary[name].rows_written
        assert rejected.count() == summary[name].rows_rejected
        assert rejected.where("reason IS NULL").count() == 0


def test_backfilled_runs_append_once_with_new_ids(spark, tmp_path):
    raw = read_table(spark, scale_dir("odd"), "produktion")
    path = str(tmp_path / "runs")
    L.append_backfilled_runs(raw, path)
    L.append_backfilled_runs(raw, path)
    added = spark.read.schema(PRODUKTION).parquet(path)
    missing = raw.distinct().where("produktionid IS NULL").count()
    largest = raw.agg({"produktionid": "max"}).first()[0]
    assert added.count() == missing
    assert added.where(f"produktionid <= {largest}").count() == 0


def test_late_runs_are_appended_and_earlier_ones_keep_their_ids(spark, tmp_path):
    def run(number, hour, line=1):
        return (number, line, 1, datetime(2025, 3, 1, hour), None, False)

    columns = ["produktionid", "auftragpositionid", "maschineid", "startzeit", "endzeit", "ausschuss"]
    types = "produktionid long, auftragpositionid long, maschineid long, startzeit timestamp_ntz, endzeit timestamp_ntz, ausschuss boolean"
    path = str(tmp_path / "runs")
    # The table also holds run 100 as reported; a run without id that is equal otherwise is another run.
    append_rows(spark.createDataFrame([run(100, 11, 2)], types), path, PRODUKTION)
    first = [run(100, 11, 2), run(None, 10), run(None, 12)]
    later = [*first, run(None, 11), run(None, 11, 2), run(103, 13)]
    for reported in (first, later, later):
        L.append_backfilled_runs(spark.createDataFrame(reported, types), path)
    rows = spark.read.schema(PRODUKTION).parquet(path).select(*columns).collect()
    assert sorted((r.produktionid, r.startzeit.hour, r.auftragpositionid) for r in rows) == [
        (100, 11, 2), (101, 10, 1), (102, 12, 1), (104, 11, 1), (105, 11, 2)
    ]


def test_positional_reports_count_their_rows(spark):
    m = read_table(spark, scale_dir("sf0.01"), "measurements")
    for report in (S.period_positional_report, S.daily_positional_report):
        df, n = report(m)
        assert n == df.count() > 0


def test_load_jobs_leave_their_tables(spark):
    """The accepted and the quarantined rows of the registered loads are on disk, readings by day."""
    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/plantlens/*"))
    accepted = {job.__name__: job(spark, scale_dir("odd")).count() for job in (L.measurements_load_job, L.auftrag_load_job, L.produktion_load_job)}
    folders = sorted(set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/plantlens/*")) - before)
    assert [os.path.basename(f).rsplit("-", 1)[0] for f in folders] == ["measurements", "orders", "runs"]
    for folder, rows in zip(folders, accepted.values()):
        assert spark.read.parquet(f"{folder}/accepted").count() == rows
        assert spark.read.parquet(f"{folder}/quarantine").where("reason IS NULL").count() == 0
    assert spark.read.parquet(f"{folders[0]}/quarantine").count() > 0
    assert glob.glob(f"{folders[0]}/accepted/day=2025-01-*")
