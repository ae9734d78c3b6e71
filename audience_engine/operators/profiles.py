"""User profiles: one per identity component, with all ids and merged tags.

Each record's tags travel as one list. Weights are summed per ``(component, tag)``,
those of very large components by many tasks first, and arrays are only built
from the already-merged rows of each component.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.text import weight_text
from audience_engine.session import checkpointed

ID_STRUCT = "array<struct<name:string,value:string>>"
TAG_STRUCT = "array<struct<tag:string,weight:double>>"


# Records from which on a component's tags are summed by many tasks first.
LARGE_COMPONENT = 100_000


def merge_tags(tags: DataFrame, record_labels: DataFrame) -> DataFrame:
    """``(component, tag, weight)``: weights summed over the component's records.

    ``tags`` are ``(component, tags, weight)`` rows, one for each record or a few. They are brought
    together by component as they are, and spread over their tags only there. A list in a column
    ``weights`` gives each tag of a row a weight of its own.
    """
    if "weights" not in tags.columns:
        tags = tags.withColumn("weights", F.lit(None).cast("array<double>"))

    def summed(lists: DataFrame) -> DataFrame:
        own = lists.withColumn("weights", F.coalesce("weights", F.array().cast("array<double>")))
        long = own.select("component", F.explode(F.arrays_zip("tags", "weights")).alias("e"), "weight").select(
            "component", F.col("e.tags").alias("tag"), F.coalesce("e.weights", "weight").alias("weight")
        )
        return long.groupBy("component", "tag").agg(F.sum("weight").alias("weight"))

    sizes = record_labels.groupBy("component").count()
    large = checkpointed(sizes.where(F.col("count") >= LARGE_COMPONENT).select("component"))
    if not large.isEmpty():
        large = F.broadcast(large)
        shrunk = summed(tags.join(large, "component", "left_semi")).select("component", F.array("tag").alias("tags"), "weight")
        tags = tags.join(large, "component", "left_anti").unionByName(shrunk, allowMissingColumns=True)
    return summed(tags.repartition("component"))


def merge_ids(id_labels: DataFrame, record_labels: DataFrame) -> DataFrame:
    """``(component, ids)``: the sorted distinct identifiers; empty when none."""
    collected = id_labels.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("name", "value"))).alias("ids")
    )
    comps = record_labels.select("component").distinct()
    return comps.join(collected, "component", "left").select(
        "component", F.coalesce(F.col("ids"), F.array().cast(ID_STRUCT)).alias("ids")
    )


def build_profiles(record_labels: DataFrame, id_labels: DataFrame, merged_tags: DataFrame) -> DataFrame:
    """``(main_id, ids, tags)`` with tags sorted by tag; empty arrays when none."""
    ids = merge_ids(id_labels, record_labels)
    tags = merged_tags.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    return ids.join(tags, "component", "left").select(
        F.col("component").alias("main_id"),
        "ids",
        F.coalesce(F.col("tags"), F.array().cast(TAG_STRUCT)).alias("tags"),
    )


def tag_family(tag: Column) -> Column:
    """The text before the first '@' of a tag."""
    return F.substring_index(tag, "@", 1)


def tag_value(tag: Column) -> Column:
    """The text after the first '@' of a tag ('' when there is none)."""
    pos = F.instr(tag, "@")
    return F.when(pos > 0, F.substr(tag, pos + 1, F.length(tag))).otherwise(F.lit(""))


def _by_first_field(items: Column, text: Callable[[Column], Column]) -> Column:
    """``(field, text)`` for each run of structs with the same ``field`` in an array, which is sorted first."""

    def fields(ordered: Column) -> Column:
        positions = F.when(F.size(ordered) > 0, F.sequence(F.lit(1), F.size(ordered))).otherwise(F.array().cast("array<int>"))
        starts = F.filter(
            positions, lambda i: (i == 1) | (F.get(ordered, i - 1)["field"] != F.get(ordered, F.greatest(i - 2, F.lit(0)))["field"])
        )
        ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), F.array(F.size(ordered) + 1))
        return F.zip_with(
            starts,
            F.slice(ends, 1, F.size(starts)),
            lambda start, end: F.struct(
                F.get(ordered, start - 1)["field"].alias("field"), text(F.slice(ordered, start, end - start)).alias("text")
            ),
        )

    # As the argument of a function, the array is sorted once and not again for each of its items.
    return F.get(F.transform(F.array(F.sort_array(items)), fields), F.lit(0))


def profile_documents(profiles: DataFrame) -> DataFrame:
    """``(main_id, doc)``: a sparse map with one field per id name and tag family.

    An id field holds the smallest value under that name; a family field holds
    ``value:weight`` items sorted by value, joined by ','. Each document is
    made from its own row, without a shuffle.
    """
    ids = F.transform("ids", lambda e: F.struct(e["name"].alias("field"), e["value"].alias("value")))
    tags = F.transform(
        "tags",
        lambda e: F.struct(
            tag_family(e["tag"]).alias("field"), tag_value(e["tag"]).alias("value"), weight_text(e["weight"]).alias("w")
        ),
    )
    fields = F.concat(
        _by_first_field(ids, lambda run: F.get(run, F.lit(0))["value"]),
        _by_first_field(
            tags, lambda run: F.array_join(F.transform(run, lambda e: F.concat(e["value"], F.lit(":"), e["w"])), ",")
        ),
    )
    return profiles.select("main_id", F.map_from_entries(F.sort_array(fields)).alias("doc"))


def documents_json(documents: DataFrame) -> DataFrame:
    """``(main_id, json)``: compact JSON with ``main_id`` and every field, keys sorted."""
    entries = F.array_union(
        F.array(F.struct(F.lit("main_id").alias("key"), F.col("main_id").alias("value"))),
        F.map_entries(F.col("doc")),
    )
    ordered = F.map_from_entries(F.sort_array(entries))
    return documents.select("main_id", F.to_json(ordered).alias("json"))


def cells(id_labels: DataFrame, merged_tags: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value)`` cells of each user.

    A cell of family ``ids`` holds the smallest value of an identifier name, one
    of family ``tags`` the weight of a tag.
    """
    ids = id_labels.groupBy(F.col("component").alias("row_key"), F.col("name").alias("qualifier")).agg(
        F.min("value").alias("value")
    )
    tags = merged_tags.select(
        F.col("component").alias("row_key"),
        F.lit("tags").alias("family"),
        F.col("tag").alias("qualifier"),
        weight_text(F.col("weight")).alias("value"),
    )
    return ids.select("row_key", F.lit("ids").alias("family"), "qualifier", "value").unionByName(tags)
