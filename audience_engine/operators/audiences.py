"""Choosing users by the tags of their profiles.

Everything works on long rows: ``(component, tag, weight)`` with one row per
user and tag, and ``(component, name, value)`` with one per identifier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import checkpointed


@dataclass(frozen=True)
class Audience:
    """Users with every tag of ``required``, at least as heavy as given there, and none of ``excluded``."""

    name: str
    required: Mapping[str, float]
    excluded: Sequence[str] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if not self.required:
            raise ValueError(f"audience {self.name} requires no tag")


def audience_tags(audiences: Sequence[Audience]) -> list[str]:
    """All tags that the definitions name."""
    return sorted({tag for audience in audiences for tag in (*audience.required, *audience.excluded)})


def members(user_tags: DataFrame, audiences: Sequence[Audience]) -> DataFrame:
    """``(audience, component)`` for each user that fits; weights are compared rounded to 6 places."""
    rules = [(a.name, tag, least, len(a.required)) for a in audiences for tag, least in a.required.items()]
    rules += [(a.name, tag, None, len(a.required)) for a in audiences for tag in a.excluded]
    # As small as the definitions that the caller wrote.
    table = F.broadcast(
        user_tags.sparkSession.createDataFrame(rules, "audience string, tag string, least double, needed int")
    )
    return (
        user_tags.join(table, "tag")
        .groupBy("audience", "component")
        .agg(
            F.count_if(F.round("weight", 6) >= F.col("least")).alias("met"),
            F.count_if(F.col("least").isNull()).alias("barred"),
            F.first("needed").alias("needed"),
        )
        .where("met = needed and barred = 0")
        .select("audience", "component")
    )


def resemblance(users: DataFrame, user_tags: DataFrame, seed_tag: str) -> DataFrame:
    """``(component, score)``: how much each user without ``seed_tag`` resembles those with it.

    The score is the cosine between a user's tag weights and the sum of the
    seed users' weights, each scaled to length 1. Users without tags, and all
    of them if nobody has the seed tag, score 0.
    """
    seed = checkpointed(user_tags.where(F.col("tag") == seed_tag).select("component").distinct())
    rest = user_tags.where(F.col("tag") != seed_tag)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    lengths = rest.join(seed, "component", "left_semi").groupBy("component").agg(length.alias("length"))
    centre = checkpointed(
        rest.join(lengths.where("length > 0"), "component")
        .groupBy("tag")
        .agg(F.sum(F.col("weight") / F.col("length")).alias("centre"))
    )
    centre_length = centre.agg(F.sqrt(F.sum(F.col("centre") * F.col("centre")))).scalar()
    products = (
        rest.join(seed, "component", "left_anti")
        .join(centre, "tag", "left")
        .groupBy("component")
        .agg(F.sum(F.col("weight") * F.col("centre")).alias("product"), length.alias("length"))
        .select("component", F.try_divide("product", F.col("length") * centre_length).alias("score"))
    )
    return (
        users.join(seed, "component", "left_anti")
        .join(products, "component", "left")
        .select("component", F.coalesce("score", F.lit(0.0)).alias("score"))
    )
