"""Which Python workers corpus jobs start."""

from __future__ import annotations

from plantlens.llm import source_mix


def test_mixing_starts_no_workers_for_its_plan(spark, monkeypatch):
    plans, write = [], source_mix.written

    def noted(df, label):
        plans.append(df._jdf.queryExecution().toString())
        return write(df, label)

    docs = spark.range(20).selectExpr("id AS doc_id", "id AS size", "array(string(id % 3)) AS sources")
    monkeypatch.setattr(source_mix, "written", noted)
    assert source_mix.mix_sources(docs).count() == 20
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert len(plans) == 4 and not any("ExistingRDD" in plan for plan in plans)
