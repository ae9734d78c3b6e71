"""Credit for ad clicks shared among the channels whose ads a user saw before.

A path runs from the start through the channels of the impressions to a click,
or to none. All steps of all paths make up a Markov chain, in which a channel
counts by its removal effect: the share of clicks that would be lost if every
step into the channel led to no click. Spark counts the steps; the chain has one
state for each channel, so it is solved in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpointed

# The chain is a square matrix over the channels, and so many bound it and the steps counted.
MAX_CHANNELS = 2_000


def path_steps(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """``source, target, steps`` of all paths; ends are ``(kind, channel)`` structs.

    ``events`` has ``uuid``, ``recv_ts``, ``clicked`` (false for an impression), ``channel`` and
    the ``group`` columns. Kinds are ``start``, ``channel``, ``click`` and ``none``. Paths
    without impressions are left out.

    A step needs only the event before. That is looked up within the hour, and
    for an hour's first event among the last ones of earlier hours, so that a
    group with very many events is dealt over its hours.
    """
    order = F.struct("recv_ts", "clicked", "uuid", "channel")
    events = checkpointed(events.select(*group, F.date_trunc("hour", "recv_ts").alias("_hour"), order.alias("event")))
    in_hour = Window.partitionBy(*group, "_hour").orderBy("event")
    hours = events.groupBy(*group, "_hour").agg(F.max("event").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*group).orderBy("_hour"))
    hours = checkpointed(hours.withColumn("_earlier", earlier).drop("_last"))
    before = F.coalesce("_within", "_earlier")
    dated = events.withColumn("_within", F.lag("event").over(in_hour)).join(hours, [*group, "_hour"]).select(
        "event", before.alias("before")
    )

    def end(kind: str, channel=None):
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if channel is None else channel).alias("channel"))

    shown_before = F.coalesce(~F.col("before.clicked"), F.lit(False))
    source = F.when(shown_before, end("channel", F.col("before.channel"))).otherwise(end("start"))
    target = F.when(F.col("event.clicked"), end("click")).otherwise(end("channel", F.col("event.channel")))
    steps = dated.where(shown_before | ~F.col("event.clicked")).select(source.alias("source"), target.alias("target"))
    last = events.groupBy(*group).agg(F.max("event").alias("event")).where(~F.col("event.clicked"))
    unclicked = last.select(end("channel", F.col("event.channel")).alias("source"), end("none").alias("target"))
    return steps.unionByName(unclicked).groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps"))


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a diagonally dominant matrix, by elimination.

    The threads of ``np.linalg`` can hang in a process that has started a JVM.
    """
    left, right = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix)):
        right[k] /= left[k, k]
        left[k] /= left[k, k]
        factors = left[:, k, None].copy()
        factors[k] = 0
        right -= factors * right[k]
        left -= factors * left[k]
    return right


def removal_effects(steps: np.ndarray, clicks: np.ndarray, unclicked: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each channel ``1 - P'/P``, with P the chance of a click and P' that without the channel.

    ``steps[i, j]`` counts steps from channel i to j, the other arrays those from
    channels to a click and to none, and from the start to channels.
    """
    leaving = steps.sum(1) + clicks + unclicked
    visits = _inverse(np.eye(len(leaving)) - steps / leaving[:, None])
    clicked = (visits * (clicks / leaving)).sum(1)
    first = starts / starts.sum()
    from_start, chance = (first[:, None] * visits).sum(0), (first * clicked).sum()
    # Without the channel, all is lost that would reach it and go on to a click.
    return from_start / visits.diagonal() * clicked / chance if chance > 0 else np.zeros(len(leaving))


def channel_credit(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """``channel, impressions, effect, credit`` of each channel (see ``path_steps`` for ``events``).

    ``credit`` shares the clicks out in proportion to the effects. Null is a
    channel like any other.
    """
    counted = checkpointed(path_steps(events, group))
    channels = counted.where("target.kind = 'channel'").groupBy("target.channel").agg(F.sum("steps").alias("impressions"))
    found = channels.orderBy("channel").limit(MAX_CHANNELS + 1).collect()
    if len(found) > MAX_CHANNELS:
        raise ValueError(f"more than {MAX_CHANNELS} channels")
    schema = "channel string, impressions long, effect double, credit double"
    if not found:
        return events.sparkSession.createDataFrame([], schema)
    number = {row["channel"]: i for i, row in enumerate(found)}
    steps = np.zeros((len(number), len(number)))
    ends = {kind: np.zeros(len(number)) for kind in ("start", "click", "none")}
    for source, target, count in counted.collect():
        if source["kind"] == "start":
            ends["start"][number[target["channel"]]] += count
        elif target["kind"] == "channel":
            steps[number[source["channel"]], number[target["channel"]]] += count
        else:
            ends[target["kind"]][number[source["channel"]]] += count
    effects = removal_effects(steps, ends["click"], ends["none"], ends["start"])
    credits = ends["click"].sum() * effects / effects.sum() if effects.sum() > 0 else effects
    rows = [
        (row["channel"], row["impressions"], float(effect), float(credit))
        for row, effect, credit in zip(found, effects, credits, strict=True)
    ]
    return events.sparkSession.createDataFrame(rows, schema).withColumns(
        {name: F.round(name, 6) for name in ("effect", "credit")}
    )
