"""Crediting purchases to channels by what would be lost without each of them.

The opens of a session are a walk over channels that begins at the start and
ends bought or lost. Spark counts the steps from each channel to the next;
from these counts follows the chance that a walk ends bought, and how far it
falls when every step into one channel leads to a loss instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sessions import counted_events, sequence_events

START, OPEN, BOUGHT, LOST = "start", "open", "bought", "lost"
NO_EFFECT = 1e-9


def channel_steps(events: DataFrame) -> DataFrame:
    """How often each step is taken: ``source`` and ``target`` (kind and channel) and ``steps``.

    An event and the one before it are all a step needs, so no session is
    brought together.
    """
    ordered = sequence_events(counted_events(events))

    def state(kind: str, channel=None):
        channel = F.lit(None).cast("string") if channel is None else channel
        return F.struct(F.lit(kind).alias("kind"), channel.alias("channelId"))

    after_open = F.coalesce(F.col("prevTouch.isOpen"), F.lit(False))
    here = state(OPEN, F.col("channelId"))
    before = F.when(after_open, state(OPEN, F.col("prevTouch.channelId"))).otherwise(state(START))
    into = F.struct(before.alias("source"), F.when(F.col("isPurchase"), state(BOUGHT)).otherwise(here).alias("target"))
    end = F.when(F.col("isUserLast") & ~F.col("isPurchase"), F.struct(here.alias("source"), state(LOST).alias("target")))
    return (
        ordered.where(after_open | ~F.col("isPurchase"))  # a purchase without an open is no walk
        .select(F.explode(F.array_compact(F.array(into, end))).alias("step"))
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("steps"))
        .select("step.*", "steps")
    )


def chance_to_buy(steps: np.ndarray, without: int | None = None) -> float:
    """Chance that a walk from state 0 ends in the last state but one.

    ``steps[a, b]`` counts steps from a to b; the last two states are bought and
    lost. Steps into the state ``without`` count as losses.
    """
    shares = steps[:-2] / steps[:-2].sum(axis=1, keepdims=True)
    if without is not None:
        shares[:, without] = 0
    moves, buys = shares[:, :-2], shares[:, -2]
    return float(np.linalg.solve(np.eye(len(moves)) - moves, buys)[0])


def markov_channel_attribution(events: DataFrame) -> DataFrame:
    """Per channel its opens, its removal effect and the purchases credited to it.

    The steps come to the driver: at most the square of the number of channels.
    """
    rows = channel_steps(events).collect()
    channels = sorted({r.target.channelId for r in rows if r.target.kind == OPEN}, key=lambda c: (c is not None, c))
    states = [(START, None), *((OPEN, c) for c in channels), (BOUGHT, None), (LOST, None)]
    number = {state: n for n, state in enumerate(states)}
    steps = np.zeros((len(states), len(states)))
    for row in rows:
        steps[number[tuple(row.source)], number[tuple(row.target)]] = row.steps
    bought = steps[:, -2].sum()
    credited = []
    if bought:
        whole = chance_to_buy(steps)
        effects = np.array([1 - chance_to_buy(steps, n) / whole for n in range(1, len(channels) + 1)])
        effects[effects < NO_EFFECT] = 0.0
        opens = steps[:, 1:-2].sum(axis=0)
        credit = bought * effects / effects.sum()
        credited = [(c, int(n), float(e), float(p)) for c, n, e, p in zip(channels, opens, effects, credit)]
    return events.sparkSession.createDataFrame(
        credited, "channelId string, opens long, removalEffect double, creditedPurchases double"
    )
