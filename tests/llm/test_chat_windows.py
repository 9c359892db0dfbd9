"""Budget, repeated turns and the system turn of chat windows, compared with a plain loop."""

from __future__ import annotations

import random

import pytest

from plantlens.llm.chat_windows import chat_windows


def plain_windows(turns: list[tuple[str, int]], budget: int, history: int, history_turns: int) -> list[tuple[list[int], int]]:
    """Places of the turns in each window, and how many of them are repeated."""
    tokens = [n + 2 for _, n in turns]
    system = int(turns[0][0] == "system" and tokens[0] <= budget)
    found, own, repeated = [], [0], 0
    for k in range(1, len(turns)):
        if sum(tokens[i] for i in own) + tokens[k] > budget:
            found.append((own, repeated))
            back = max(h for h in range(history_turns + 1) if k - h >= system and sum(tokens[k - h : k]) <= history)
            own = [0] * system + list(range(k - back, k)) + [k]
            repeated = system + back
        else:
            own = own + [k]
    return found + [(own, repeated)]


@pytest.mark.parametrize("history_turns", [0, 2, 3])
def test_windows_match_a_plain_loop(spark, history_turns):
    # Made-up conversations: a short system turn, one beyond the budget, none.
    rng, convs = random.Random(5), {}
    for conv, first in enumerate([("system", 5), ("system", 150), ("user", 150), ("user", 1), ("system", 97)]):
        convs[conv] = [first] + [("assistant" if k % 2 else "user", rng.choice([1, 3, 10, 30, 120])) for k in range(60)]
    rows = [(conv, k, role, " ".join([f"t{k}"] * n)) for conv, turns in convs.items() for k, (role, n) in enumerate(turns)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 100, 40, history_turns)
    found: dict[int, list] = {conv: [] for conv in convs}
    for row in windows.orderBy("conv_id", "window").collect():
        texts = [piece.split("<|text|>")[1] for piece in row.text.split("<|end|>")[:-1]]
        found[row.conv_id].append(([int(text.split()[0][1:]) for text in texts], row.n_repeated))
        roles = [convs[row.conv_id][place][0] for place in found[row.conv_id][-1][0]]
        targets = [text for k, text in enumerate(texts) if k >= row.n_repeated and roles[k] == "assistant"]
        assert [row.text[span.start : span.start + span.length] for span in row.loss_spans] == targets
    for conv, turns in convs.items():
        assert found[conv] == plain_windows(turns, 100, 40, history_turns)
