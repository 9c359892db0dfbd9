"""Connected components compared with a plain search."""

from __future__ import annotations

import random

from plantlens.llm import components


def test_hubs_chains_and_ties(spark, monkeypatch):
    monkeypatch.setattr(components, "HUBS", 10)
    rng = random.Random(4)
    names = rng.sample(range(-5000, 5000), 1200)
    links = [(names[0], near) for near in names[1:400]] + [(near, names[399]) for near in names[400:600]]
    links += list(zip(names[600:700], names[601:701])) + [(names[k], names[rng.randrange(710, k)]) for k in range(711, 900)]
    links += links[:50] + [(names[1000], names[1000]), (names[1001], None)]

    near: dict[int, set[int]] = {}
    for a, b in links:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected: dict[int, int] = {}
    for node in sorted(near):
        waiting = [node] if node not in expected else []
        while waiting:
            one = waiting.pop()
            if one not in expected:
                expected[one] = node
                waiting += near[one]

    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found if row.node != row.component} == {a: b for a, b in expected.items() if a != b}
    assert len(found) == len({row.node for row in found})


def test_no_step_repeats_the_one_before(spark, monkeypatch):
    scans, write = [], components.written

    def noted(df, label):
        scans.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return write(df, label)

    monkeypatch.setattr(components, "written", noted)
    found = components.connected_components(spark.range(9).selectExpr("id AS a", "id + 1 AS b")).collect()
    assert {row.node: row.component for row in found if row.node} == dict.fromkeys(range(1, 10), 0)
    assert len(scans) > 2 and max(scans) <= 3
