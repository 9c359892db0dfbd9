"""The flow between overlapping sources against trying every split, and sources of very different sizes."""

from __future__ import annotations

import itertools
import random
import time

from plantlens.llm.source_mix import MAX_REPEATS, min_cost_flow, source_targets


def cost(supply: int, used: int) -> int:
    """The k-th use of a pattern's words costs k."""
    return sum(k * max(0, min(supply, used - k * supply)) for k in range(MAX_REPEATS))


def best_by_trial(supplies: list[int], members: list[list[int]], targets: list[int]) -> tuple[int, int]:
    """Words met at most, and the least cost for that, over every way to split each pattern's words."""
    ways = []
    for supply, own in zip(supplies, members):
        ways.append([split for split in itertools.product(range(MAX_REPEATS * supply + 1), repeat=len(own)) if sum(split) <= MAX_REPEATS * supply])
    best = (0, 0)
    for choice in itertools.product(*ways):
        met = [0] * len(targets)
        for split, own in zip(choice, members):
            for amount, s in zip(split, own):
                met[s] += amount
        if all(a <= b for a, b in zip(met, targets)):
            best = min(best, (-sum(met), sum(cost(supply, sum(split)) for supply, split in zip(supplies, choice))))
    return best


def test_flow_is_as_good_as_any_split():
    rng = random.Random(2)
    for _ in range(40):
        targets = [rng.randint(0, 5) for _ in range(3)]
        members = [[0], [0, 1], [1, 2]] if rng.random() < 0.5 else [[0, 1], [2], [0, 2]]
        supplies = [rng.randint(0, 2) for _ in members]
        flows = min_cost_flow(supplies, members, targets)
        met = [sum(flow.get(s, 0) for flow in flows) for s in range(3)]
        assert all(a <= b for a, b in zip(met, targets)) and all(set(flow) <= set(own) for flow, own in zip(flows, members))
        found = -sum(met), sum(cost(supply, sum(flow.values())) for supply, flow in zip(supplies, flows))
        assert found == best_by_trial(supplies, members, targets)


def test_a_small_source_beside_a_huge_one_gets_its_target():
    sizes = [10**13, 5000]
    targets = [round(x) for x in source_targets(sizes, [5, 2])]
    assert targets[1] == 15000
    assert min_cost_flow(sizes, [[0], [1]], targets)[1] == {1: 15000}
    assert sum(min_cost_flow([*sizes, 100], [[0], [1], [0, 1]], targets)[k].get(1, 0) for k in (1, 2)) == 15000


def test_many_sources_are_quick():
    sizes, start = [1000 + k for k in range(10_000)], time.monotonic()
    flows = min_cost_flow(sizes, [[k] for k in range(10_000)], sizes)
    assert [flow[k] for k, flow in enumerate(flows)] == sizes and time.monotonic() - start < 5
