"""Production-run reports against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import production as P

CASES = [
    (P.production_trace_job, P.PRODUCTION_TRACE_SQL),
    (P.machine_load_job, P.MACHINE_LOAD_SQL),
    (P.mean_production_time_job, P.MEAN_PRODUCTION_TIME_SQL),
    (P.production_time_quantiles_job, P.PRODUCTION_TIME_QUANTILES_SQL),
    (P.scrap_rate_by_machine_job, P.SCRAP_RATE_BY_MACHINE_SQL),
    (P.scrap_rate_by_gear_type_job, P.SCRAP_RATE_BY_GEAR_TYPE_SQL),
    (P.machine_daily_runs_job, P.MACHINE_DAILY_RUNS_SQL),
    (P.production_vs_plan_job, P.PRODUCTION_VS_PLAN_SQL),
    (P.gear_type_target_deviation_job, P.GEAR_TYPE_TARGET_DEVIATION_SQL),
    (P.customer_production_summary_job, P.CUSTOMER_PRODUCTION_SUMMARY_SQL),
    (P.production_capability_violations_job, P.PRODUCTION_CAPABILITY_VIOLATIONS_SQL),
    (P.production_run_anomalies_job, P.PRODUCTION_RUN_ANOMALIES_SQL),
    (P.production_fact_table_job, P.PRODUCTION_FACT_TABLE_SQL),
    (P.machine_capability_coverage_job, P.MACHINE_CAPABILITY_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def test_machine_load_busiest_first(spark):
    counts = [r.produktionen for r in P.machine_load_job(spark, scale_dir("odd")).collect()]
    assert counts == sorted(counts, reverse=True)
    assert 0 in counts


def test_approximate_duration_quantiles_within_rank_bound(spark, duck_sf001):
    sql = f"""
        SELECT z.typbezeichnung, {P._D.replace('endzeit', 'r.endzeit').replace('startzeit', 'r.startzeit')}
        FROM {P._RUNS} r JOIN {P._LINES} p ON r.auftragpositionid = p.auftragpositionid
        JOIN {P._TYPES} z ON p.zahnradtypid = z.zahnradtypid WHERE r.ausschuss = false
    """
    groups = {}
    for name, d in duck_sf001.execute(sql).fetchall():
        groups.setdefault(name, []).append(d)
    rows = P.production_time_quantiles_approx_job(spark, scale_dir("sf0.01")).collect()
    assert {r.typbezeichnung for r in rows} == set(groups)
    for r in rows:
        assert r.runs == len(groups[r.typbezeichnung])
        ds = sorted(d for d in groups[r.typbezeichnung] if d is not None)
        m = len(ds)
        for got, p in ((r.median_min, 0.5), (r.first_quartile_min, 0.25)):
            positions = [i for i, x in enumerate(ds) if abs(x - got) < 1e-9]
            assert positions and min(abs(i - p * (m - 1)) for i in positions) <= 0.01 * m + 1
