"""Channel credit by removal, against a chain followed step by step. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from builders import clickstream

from touchline.operators.channel_chain import markov_channel_attribution


def chance(steps, without=None):
    """Chance to end bought, by following the chain for many steps."""
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n
    at, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = Counter()
        for (a, b), n in steps.items():
            share = at.get(a, 0.0) * n / out[a]
            if b == "bought":
                won += share
            elif b != "lost" and b != without:
                after[b] += share
        at = after
    return won


def test_equals_a_chain_followed_step_by_step(spark):
    pick = random.Random(2)
    rows, paths, event = [], [], 0
    for user in range(120):
        for _ in range(pick.randint(1, 3)):
            path = [pick.choice(["mail", "push", "Push", "start", None]) for _ in range(pick.randint(0, 5))]
            for channel in [*path, "purchase"]:
                event += 1
                time = f"2025-01-{1 + event // 1440 % 28:02d} {event // 60 % 24:02d}:{event % 60:02d}:00"
                if channel == "purchase":
                    rows.append((str(user), str(event), "purchase", time, "{}"))
                else:
                    keys = "{}" if channel is None else f"{{'channel_id': '{channel}'}}"
                    rows.append((str(user), str(event), "app_open", time, keys))
            paths.append([("open", c) for c in path] + ["bought"])
        if pick.random() < 0.7:  # the user's last opens lead to nothing
            rows.pop()
            paths[-1][-1] = "lost"
    paths = [["start", *p] for p in paths if len(p) > 1]
    steps = Counter(step for p in paths for step in zip(p, p[1:]))
    bought = sum(p[-1] == "bought" for p in paths)
    opens = Counter(state[1] for p in paths for state in p if isinstance(state, tuple))
    effects = {c: 1 - chance(steps, ("open", c)) / chance(steps) for c in opens}

    found = markov_channel_attribution(clickstream(spark, rows)).collect()
    assert {r.channelId: r.opens for r in found} == opens
    for row in found:
        assert row.removalEffect == pytest.approx(effects[row.channelId], abs=1e-9)
        credit = bought * effects[row.channelId] / sum(effects.values())
        assert row.creditedPurchases == pytest.approx(credit, abs=1e-6)
    assert sum(r.creditedPurchases for r in found) == pytest.approx(bought)


def test_nothing_bought_gives_no_rows(spark):
    lost = [("u", "e1", "app_open", "2025-01-01 10:00:00", "{}")]
    alone = [("v", "e2", "purchase", "2025-01-01 10:00:00", "{}")]
    assert markov_channel_attribution(clickstream(spark, lost + alone)).count() == 0
    assert markov_channel_attribution(clickstream(spark, [])).count() == 0
