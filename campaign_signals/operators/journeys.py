"""Attribute conversions to the channels that contacts touched before them.

Each contact's touches and conversions in order of time make up its journeys: a
journey ends with a conversion, or is lost. The steps of all journeys give one
Markov chain per client. A channel earns credit by its removal effect, the share
of conversions that would be lost if every journey ended at that channel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, CONVERTED = "(start)", "(converted)"


def previous_states(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every touch and conversion with the state its contact was in before.

    The state is the last channel touched since the contact's previous
    conversion, or the start. Direct visits tell of no channel and are left out;
    touches at the moment of a conversion come before it.

    Events are put in order within an hour first, and the hours of a contact then
    pass on their last state. So a shared device with very many touches is spread
    over as many tasks as it has hours.
    """
    contact = ["client_id", "contact_id"]
    seen = touches.where("channel IS NOT NULL").dropDuplicates(["touch_id"]).select(
        *contact, F.col("touched_at").alias("at"), F.lit(0).alias("converts"), F.col("touch_id").alias("id"),
        F.col("channel").alias("state"), F.lit(None).cast("double").alias("pipeline_value"),
    )
    won = conversions.dropDuplicates(["conversion_id"]).select(
        *contact, F.col("converted_at").alias("at"), F.lit(1).alias("converts"), F.col("conversion_id").alias("id"),
        F.lit(CONVERTED).alias("state"), "pipeline_value",
    )
    hour = F.floor(F.unix_micros("at") / 3_600_000_000)
    events = seen.unionByName(won).withColumn("hour", hour)
    order = ["at", "converts", "id"]
    last = events.groupBy(*contact, "hour").agg(F.max_by("state", F.struct(*order)).alias("last"))
    carried = last.select(*contact, "hour", F.lag("last").over(Window.partitionBy(*contact).orderBy("hour")).alias("carried"))
    within = Window.partitionBy(*contact, "hour").orderBy(*order)
    before = F.coalesce(F.lag("state").over(within), "carried", F.lit(START))
    return events.join(carried, [*contact, "hour"]).select(
        "client_id", F.when(before == CONVERTED, START).otherwise(before).alias("before"), "state", "pipeline_value"
    )


def removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float]:
    """Per channel, the share of conversions lost without it, from counts of steps between states."""
    channels = sorted({state for _, state in steps} - {CONVERTED})
    states = [START, *channels]
    arrivals = {state: sum(n for (_, to), n in steps.items() if to == state) for state in channels}
    arrivals[START] = sum(n for (before, _), n in steps.items() if before == START)
    moves = np.array([[steps.get((a, b), 0) / arrivals[a] for b in states] for a in states])
    wins = np.array([steps.get((a, CONVERTED), 0) / arrivals[a] for a in states])

    def converting(without: int | None) -> float:
        kept = np.ones(len(states))
        if without is not None:
            kept[without] = 0
        return np.linalg.solve(np.eye(len(states)) - moves * kept, wins * kept)[0]

    total = converting(None)
    return {c: 1 - converting(i) / total if total else 0.0 for i, c in enumerate(channels, start=1)}


def channel_attribution(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per client and channel: touches, removal effect, and its part of conversions and pipeline value.

    The row with a null channel holds what was converted without any channel
    before, so a client's rows add up to all its conversions and pipeline value.
    """
    steps = previous_states(touches, conversions)
    unseen = (F.col("state") == CONVERTED) & (F.col("before") == START)
    value = F.sum(F.col("pipeline_value").cast("decimal(28, 6)"))
    counted = steps.groupBy("client_id", "before", "state").agg(F.count("*").alias("n"), value.cast("double").alias("value"))
    chains = counted.groupBy("client_id").agg(
        F.collect_list(F.when(~unseen, F.struct("before", "state", "n"))).alias("steps"),
        *[
            F.coalesce(F.sum(F.when((F.col("state") == CONVERTED) & which, F.col(c))), F.lit(0)).cast("double").alias(name)
            for which, names in ((~unseen, ("seen_n", "seen_value")), (unseen, ("unseen_n", "unseen_value")))
            for c, name in zip(("n", "value"), names, strict=True)
        ],
    )

    def share_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for client in batch.itertuples():
                counts = {(step["before"], step["state"]): step["n"] for step in client.steps}
                effects = removal_effects(counts) if counts else {}
                total = sum(effects.values())
                for channel, effect in effects.items():
                    share = effect / total if total else 0.0
                    n_touches = sum(n for (_, state), n in counts.items() if state == channel)
                    rows.append((client.client_id, channel, n_touches, effect, client.seen_n * share, client.seen_value * share))
                if client.unseen_n:
                    rows.append((client.client_id, None, 0, None, client.unseen_n, client.unseen_value))
            yield pd.DataFrame(rows, columns=[
                "client_id", "channel", "touches", "removal_effect", "attributed_conversions", "attributed_pipeline_value",
            ])

    return chains.mapInPandas(
        share_out,
        "client_id string, channel string, touches bigint, removal_effect double, "
        "attributed_conversions double, attributed_pipeline_value double",
    )
