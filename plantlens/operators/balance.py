"""Sharing work among machines that can't all do everything, with a proven bound.

Work comes in classes: all of a class can be done by the same machines. No plan
can finish before the *load bound*: the most work that only some set of machines
can do, divided by the size of the set. ``balance`` reaches it exactly with
classes cut into shares, and arranges the shares so that dealing out whole
pieces of work costs one piece at most:

* Amounts are moved around cycles of shared classes until none is left, so
  classes and machines form trees.
* In a tree each machine has one class above it. Only from that class may it
  take the piece that reaches over its share; of the classes below it, it
  takes less than its share.

Everything here is as large as the table of classes and machines, never as the
work itself.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction


@dataclass
class Share:
    """An amount of a class's work that a machine takes, from ``start`` on in the class's order of work.

    A piece of work belongs to the last share that starts at or before it.
    """

    work: Hashable
    machine: Hashable
    start: Fraction


def _fill(amounts: Mapping[Hashable, int], able: Mapping[Hashable, Sequence[Hashable]], room: Fraction) -> tuple[dict, set]:
    """As much work as fits into ``room`` on each machine, and the classes and machines that the rest can reach."""
    flow = {(w, m): Fraction(0) for w in amounts for m in able[w]}
    left = {w: Fraction(amount) for w, amount in amounts.items()}
    free = {m: room for machines in able.values() for m in machines}
    while True:
        came: dict = {("work", w): None for w, amount in left.items() if amount > 0}
        queue, end = list(came), None
        for kind, at in queue:
            if kind == "machine" and free[at] > 0:
                end = (kind, at)
                break
            if kind == "work":
                steps = [("machine", m) for m in able[at]]
            else:
                steps = [("work", w) for w in amounts if flow.get((w, at), 0) > 0]
            for step in steps:
                if step not in came:
                    came[step] = (kind, at)
                    queue.append(step)
        if end is None:
            return flow, set(came)
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        back = [(path[k + 1][1], path[k][1]) for k in range(1, len(path) - 1, 2)]
        amount = min([left[path[0][1]], free[end[1]], *(flow[pair] for pair in back)])
        for k in range(0, len(path) - 1, 2):
            flow[path[k][1], path[k + 1][1]] += amount
        for pair in back:
            flow[pair] -= amount
        left[path[0][1]] -= amount
        free[end[1]] -= amount


def _path(flow: Mapping[tuple, Fraction], start: tuple, end: tuple) -> list[tuple] | None:
    """The nodes from ``start`` to ``end`` along pairs with a positive amount, without the direct one."""
    came, queue = {start: None}, [start]
    for node in queue:
        for w, m in flow:
            for one, other in ((("work", w), ("machine", m)), (("machine", m), ("work", w))):
                if one == node and other not in came and {one, other} != {start, end}:
                    came[other] = node
                    queue.append(other)
    if end not in came:
        return None
    path = [end]
    while path[-1] != start:
        path.append(came[path[-1]])
    return path


def _without_cycles(flow: dict[tuple, Fraction]) -> dict[tuple, Fraction]:
    """The same totals per class and machine, with amounts moved until no cycle of shared classes is left."""
    flow = {pair: amount for pair, amount in flow.items() if amount > 0}
    for pair in sorted(flow, key=str):
        while pair in flow:
            path = _path(flow, ("work", pair[0]), ("machine", pair[1]))
            if path is None:
                break
            around = [(a[1], b[1]) if a[0] == "work" else (b[1], a[1]) for a, b in zip(path, path[1:])]
            lower, raise_ = [pair, *around[1::2]], around[::2]
            amount = min(flow[p] for p in lower)
            for p in lower:
                flow[p] -= amount
            for p in raise_:
                flow[p] += amount
            flow = {p: own for p, own in flow.items() if own > 0}
    return flow


def balance(amounts: Mapping[Hashable, int], able: Mapping[Hashable, Sequence[Hashable]]) -> tuple[Fraction, list[Share]]:
    """The load bound, and shares of each class by which no machine gets more than the bound and one piece of work.

    ``amounts`` are the classes' total work, ``able`` the machines of each,
    at least one.
    """
    amounts = {w: amount for w, amount in amounts.items() if amount > 0}
    if not amounts:
        return Fraction(0), []
    machines = {m for w in amounts for m in able[w]}
    bound = Fraction(sum(amounts.values()), len(machines))
    while True:
        flow, reached = _fill(amounts, able, bound)
        stuck = [w for w in amounts if ("work", w) in reached]
        if not stuck:
            break
        # What can't be placed shares its machines with these classes only: a set that needs a larger bound.
        bound = Fraction(sum(amounts[w] for w in stuck), len({m for w in stuck for m in able[w]}))
    flow = _without_cycles(flow)

    shares, seen = [], set()
    for root in sorted(amounts, key=str):
        if root in seen:
            continue
        seen.add(root)
        queue: list[tuple] = [(root, None)]
        for work, above in queue:
            start = Fraction(0)
            for m in sorted((m for w, m in flow if w == work and m != above), key=str):
                shares.append(Share(work, m, start))
                start += flow[work, m]
                below = sorted((w for w, other in flow if other == m and w not in seen), key=str)
                seen.update(below)
                queue += [(w, m) for w in below]
            if above is not None:
                shares.append(Share(work, above, start))
    return bound, shares
