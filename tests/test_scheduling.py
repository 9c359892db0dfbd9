"""Schedules against the load bound taken over every set of machines, on made-up lines."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from conftest import scale_dir

from plantlens.operators.balance import balance
from plantlens.plans.scheduling import NO_DURATION, NO_MACHINE, open_order_lines, production_schedule, production_schedule_job
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.tables import read_table


def load_bound(work: list[tuple[int, frozenset]]) -> Fraction:
    """The most minutes that only some set of machines can do, per machine of the set."""
    machines = sorted({m for _, able in work for m in able})
    sets = [frozenset(s) for n in range(1, len(machines) + 1) for s in itertools.combinations(machines, n)]
    return max((Fraction(sum(minutes for minutes, able in work if able <= s), len(s)) for s in sets), default=Fraction(0))


def test_balance_reaches_the_load_bound_and_deals_out_whole_pieces():
    rng = random.Random(4)
    for _ in range(150):
        machines = range(rng.randint(1, 6))
        classes = {f"c{k}": sorted(rng.sample(machines, rng.randint(1, len(machines)))) for k in range(rng.randint(1, 7))}
        pieces = {c: [rng.randint(1, 60) for _ in range(rng.choice([0, 1, 3, 40]))] for c in classes}
        bound, shares = balance({c: sum(own) for c, own in pieces.items()}, classes)
        assert bound == load_bound([(sum(own), frozenset(classes[c])) for c, own in pieces.items() if own])
        load = dict.fromkeys(machines, 0)
        for c, own in pieces.items():
            at, mine = 0, [share for share in shares if share.work == c]
            for piece in own:
                machine = [share for share in mine if share.start <= at][-1].machine
                assert machine in classes[c]
                load[machine] += piece
                at += piece
        assert max(load.values()) <= bound + max((x for own in pieces.values() for x in own), default=0)


def tables(spark, lines, orders, runs, machines, able):
    day, start = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, 8)
    rows = {
        "auftrag_position": [(k, order, kind, 1, minutes) for k, order, kind, minutes in lines],
        "auftrag": [(k, 1, day, due, done) for k, due, done in orders],
        "produktion": [(k, line, 1, start, None, scrap) for k, (line, scrap) in enumerate(runs)],
        "maschine": [(m, "maker", 2000) for m in machines],
        "maschinenfaehigkeit": able,
    }
    return [spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()]


def test_which_lines_are_open_and_why_some_cannot_be_planned(spark):
    due, done = dt.date(2025, 2, 1), dt.date(2025, 1, 20)
    lines = [(1, 1, 5, 60), (1, 1, 5, 60), (2, 1, 5, 60), (3, 1, 5, 60), (4, 2, 5, 60), (5, 9, 5, 60), (6, 1, 6, 60), (7, 1, None, 60), (8, 1, 5, 0), (9, 1, 7, None)]
    runs = [(1, True), (1, None), (2, False), (3, True)]
    found = open_order_lines(*tables(spark, lines, [(1, due, None), (1, due, None), (2, due, done)], runs, [1, 2], [(2, 5), (1, 5), (1, 5), (3, 6)]))
    assert {(row["auftragpositionid"], tuple(row["machines"] or ()), row["reason"]) for row in found.collect()} == {
        (1, (1, 2), None), (3, (1, 2), None), (6, (), NO_MACHINE), (7, (), NO_MACHINE), (8, (1, 2), NO_DURATION), (9, (), NO_DURATION),
    }
    plan = {row["auftragpositionid"]: row for row in production_schedule(found).collect()}
    assert set(plan) == {1, 3} and {row["maschineid"] for row in plan.values()} == {1, 2}
    assert production_schedule(found.where("false")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schedule_keeps_its_bound_and_order(spark, scale):
    root = scale_dir(scale)
    names = ("auftrag_position", "auftrag", "produktion", "maschine", "maschinenfaehigkeit")
    lines = {row["auftragpositionid"]: row for row in open_order_lines(*(read_table(spark, root, name) for name in names)).where("reason IS NULL").collect()}
    plan = production_schedule_job(spark, root).collect()
    assert len(plan) == len(lines) and {row["auftragpositionid"] for row in plan} == set(lines)
    machines: dict[int, list] = {}
    for row in plan:
        line = lines[row["auftragpositionid"]]
        assert row["maschineid"] in line["machines"] and row["end_minute"] - row["start_minute"] == line["geplanteproduktionsdauer"]
        machines.setdefault(row["maschineid"], []).append(row)
    for own in machines.values():
        own.sort(key=lambda row: row["start_minute"])
        assert [row["start_minute"] for row in own] == [0, *(row["end_minute"] for row in own[:-1])]
        dates = [row["geplantesfertigstellungsdatum"] for row in own]
        assert dates == sorted(dates)
    bound = load_bound([(row["geplanteproduktionsdauer"], frozenset(row["machines"])) for row in lines.values()])
    assert max(row["end_minute"] for row in plan) <= bound + max(row["geplanteproduktionsdauer"] for row in lines.values())
