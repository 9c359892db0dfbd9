"""Typed loads: accepted rows against reference SQL, laws, and rerunnable writes."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import loads as L
from plantlens.sources.tables import read_table

CASES = [
    (L.auftrag_load_job, L.AUFTRAG_LOAD_SQL),
    (L.auftrag_position_load_job, L.AUFTRAG_POSITION_LOAD_SQL),
    (L.produktion_load_job, L.PRODUKTION_LOAD_SQL),
    (L.sensor_definitions_load_job, L.SENSOR_DEFINITIONS_LOAD_SQL),
    (L.measurements_load_job, L.MEASUREMENTS_LOAD_SQL),
    (L.measurements_quarantine_job, L.MEASUREMENTS_QUARANTINE_SQL),
    (L.produktion_id_backfill_job, L.PRODUKTION_ID_BACKFILL_SQL),
    (L.manufacturing_dimension_load_job, L.MANUFACTURING_DIMENSION_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def test_accepted_plus_quarantined_is_the_distinct_input(spark):
    root = scale_dir("odd")
    raw = read_table(spark, root, "measurements")
    result = L.load_measurements(raw, read_table(spark, root, "sensor_definitions"))
    accepted = result.accepted.count()
    rejected = result.rejected.count()
    assert accepted + rejected == raw.distinct().count()
    keys = result.accepted.groupBy("data_source", "address", "timestamp").count()
    assert keys.where("count > 1").count() == 0


def test_backfilled_ids_are_dense_and_partition_independent(spark):
    root = scale_dir("odd")
    raw = read_table(spark, root, "produktion")
    largest = raw.agg({"produktionid": "max"}).first()[0]
    missing = raw.distinct().where("produktionid IS NULL").count()
    a = L.backfill_run_ids(raw)
    b = L.backfill_run_ids(raw.repartition(7))
    new_ids = sorted(r[0] for r in a.where(f"produktionid > {largest}").select("produktionid").collect())
    assert new_ids == list(range(largest + 1, largest + missing + 1))
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_measurement_load_writes_partitioned_and_reruns_replace(spark, tmp_path):
    root = scale_dir("sf0.01")
    result = L.load_measurements(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"))
    table, quarantine = str(tmp_path / "measurements"), str(tmp_path / "quarantine")
    L.write_measurements(result, table, quarantine)
    L.write_measurements(result, table, quarantine)
    written = spark.read.parquet(table)
    assert "day" in written.columns
    assert written.count() == result.accepted.count()
    assert spark.read.parquet(quarantine).count() == result.rejected.count()
    assert any(p.name.startswith("day=") for p in (tmp_path / "measurements").iterdir())
