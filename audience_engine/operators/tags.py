"""Tag generators: each store row yields tags ``FAMILY@value`` of weight 1.0.

Every family is a native array expression over one row, so all twelve
families are produced in a single pass over the store without a shuffle.
Dictionary values come from broadcast lookups joined onto the rows first.
"Blank" means null, empty or white space only; values that are not blank are
used exactly as stored, untrimmed and case kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.text import is_blank, not_blank
from audience_engine.operators.sizing import broadcast_if_small
from audience_engine.sources.dictionary import APP, DEVICE, dictionary_for

# Ad space type codes and their tag labels: banner, interstitial, full screen.
AD_TYPE_LABELS = {1: "banner", 2: "插屏", 3: "全屏"}
# Gender codes and their tag labels: "1" male, "0" female.
GENDER_LABELS = {"1": "男", "0": "女"}
# Device dictionary keys used when a row's own key is absent.
DEFAULT_CLIENT_KEY = "4"
DEFAULT_NETWORK_KEY = "NETWORKOTHER"
DEFAULT_CARRIER_KEY = "OPERATOROTHER"

# Store columns the standard generators read.
TAG_INPUT_COLUMNS = [
    "adspacetype",
    "channelid",
    "keywords",
    "province",
    "city",
    "sex",
    "age",
    "geoHash",
    "appid",
    "client",
    "networkmannername",
    "ispname",
]

# Tag families, each a prefix before '@'.
FAMILIES = ["AD", "CH", "KW", "PN", "CT", "GD", "AGE", "BA", "APP", "DC", "DN", "DI"]


def _single(prefix: str, value: Column) -> Column:
    """A one-tag array unless ``value`` is blank, else an empty array."""
    return F.when(not_blank(value), F.array(F.concat(F.lit(prefix + "@"), value))).otherwise(
        F.array().cast("array<string>")
    )


def _items(prefix: str, text: Column, separator: str) -> Column:
    """One tag per distinct non-blank item of ``text`` split at ``separator``."""
    items = F.filter(F.split(text, separator, -1), lambda x: x.rlike(r"\S"))
    tags = F.transform(F.array_distinct(items), lambda x: F.concat(F.lit(prefix + "@"), x))
    return F.coalesce(tags, F.array().cast("array<string>"))


def ad_type_tags(df: DataFrame) -> Column:
    label = None
    for code, text in AD_TYPE_LABELS.items():
        label = (F.when if label is None else label.when)(F.col("adspacetype") == code, F.lit(text))
    return _single("AD", label)


def channel_tags(df: DataFrame) -> Column:
    return _single("CH", F.col("channelid"))


def keyword_tags(df: DataFrame) -> Column:
    return _items("KW", F.col("keywords"), ",")


def region_tags(df: DataFrame) -> Column:
    return F.concat(_single("PN", F.col("province")), _single("CT", F.col("city")))


def gender_tags(df: DataFrame) -> Column:
    label = None
    for code, text in GENDER_LABELS.items():
        label = (F.when if label is None else label.when)(F.col("sex") == code, F.lit(text))
    return _single("GD", label)


def age_tags(df: DataFrame) -> Column:
    return _single("AGE", F.col("age"))


def area_tags(df: DataFrame) -> Column:
    """Needs column ``area`` (attached business districts)."""
    return _items("BA", F.col("area"), ":")


def app_tags(df: DataFrame) -> Column:
    """Needs column ``app_name`` (dictionary name or the id itself)."""
    return F.when(is_blank(F.col("appid")), F.array().cast("array<string>")).otherwise(
        F.array(F.concat(F.lit("APP@"), F.col("app_name")))
    )


def device_tags(df: DataFrame) -> Column:
    """Needs columns ``dc_code, dn_code, di_code`` from the device dictionary."""
    return F.array_compact(
        F.array(
            F.concat(F.lit("DC@"), F.col("dc_code")),
            F.concat(F.lit("DN@"), F.col("dn_code")),
            F.concat(F.lit("DI@"), F.col("di_code")),
        )
    )


TagRule = Callable[[DataFrame], Column]

# The standard generators, in the order their tags are produced.
STANDARD_RULES: dict[str, TagRule] = {
    "tag_ad_type": ad_type_tags,
    "tag_channel": channel_tags,
    "tag_keywords": keyword_tags,
    "tag_region": region_tags,
    "tag_gender": gender_tags,
    "tag_age": age_tags,
    "tag_area": area_tags,
    "tag_app": app_tags,
    "tag_device": device_tags,
}


def _app_table(dictionary: DataFrame) -> DataFrame:
    return broadcast_if_small(
        dictionary_for(dictionary, APP).select(F.col("key").alias("_app_key"), F.col("value").alias("_app_value"))
    )


def with_app_names(df: DataFrame, dictionary: DataFrame, apps: DataFrame | None = None) -> DataFrame:
    """Add ``app_name``: the app dictionary's value for the exact appid, else appid.

    ``apps`` is a prepared app table (see ``TagLookups``); without it one is
    made from ``dictionary``.
    """
    apps = _app_table(dictionary) if apps is None else apps
    joined = df.join(apps, df["appid"] == apps["_app_key"], "left")
    return joined.withColumn("app_name", F.coalesce(F.col("_app_value"), F.col("appid"))).withColumn(
        "from_dictionary", F.col("_app_value").isNotNull()
    ).drop("_app_key", "_app_value")


def _device_defaults(device: DataFrame) -> dict[str, str | None]:
    """The codes of the three default keys (at most three rows reach the driver)."""
    keys = [DEFAULT_CLIENT_KEY, DEFAULT_NETWORK_KEY, DEFAULT_CARRIER_KEY]
    found = {r["key"]: r["value"] for r in device.where(F.col("key").isin(keys)).collect()}
    return {k: found.get(k) for k in keys}


def with_device_codes(
    df: DataFrame, dictionary: DataFrame, prepared: tuple[DataFrame, dict] | None = None
) -> DataFrame:
    """Add ``dc_code, dn_code, di_code`` from the device dictionary, with defaults.

    ``prepared`` is a ``(device table, default codes)`` pair from
    ``TagLookups``; without it both are made from ``dictionary``.
    """
    if prepared is None:
        device = dictionary_for(dictionary, DEVICE)
        prepared = (broadcast_if_small(device), _device_defaults(device))
    small, defaults = prepared
    out = df
    sources = [
        ("dc_code", F.col("client").cast("string"), DEFAULT_CLIENT_KEY),
        ("dn_code", F.col("networkmannername"), DEFAULT_NETWORK_KEY),
        ("di_code", F.col("ispname"), DEFAULT_CARRIER_KEY),
    ]
    for name, key, default_key in sources:
        lookup = small.select(F.col("key").alias(f"_{name}_k"), F.col("value").alias(f"_{name}_v"))
        out = out.withColumn(f"_{name}_src", F.when(not_blank(key), key))
        out = out.join(lookup, out[f"_{name}_src"] == lookup[f"_{name}_k"], "left")
        out = out.withColumn(
            name, F.coalesce(F.col(f"_{name}_v"), F.lit(defaults[default_key]))
        ).drop(f"_{name}_src", f"_{name}_k", f"_{name}_v")
    return out


@dataclass(frozen=True)
class TagLookups:
    """The lookup tables the generators join, size-checked once for many runs.

    A job that tags several batches (one per day, say) builds this once, so
    the dictionaries are parsed, measured and their default codes fetched a
    single time.
    """

    dictionary: DataFrame
    apps: DataFrame
    device: tuple[DataFrame, dict]
    areas: DataFrame | None

    @staticmethod
    def build(dictionary: DataFrame, areas: DataFrame | None) -> "TagLookups":
        from audience_engine.operators.areas import area_table

        device = dictionary_for(dictionary, DEVICE)
        return TagLookups(
            dictionary,
            _app_table(dictionary),
            (broadcast_if_small(device), _device_defaults(device)),
            None if areas is None else area_table(areas),
        )


def prepare_for_tags(
    store: DataFrame, dictionary: DataFrame, areas: DataFrame | None, lookups: TagLookups | None = None
) -> DataFrame:
    """Store rows with the lookup columns the generators need."""
    from audience_engine.operators.areas import attach_area_table

    lookups = TagLookups.build(dictionary, areas) if lookups is None else lookups
    rows = attach_area_table(store, lookups.areas)
    rows = with_app_names(rows, lookups.dictionary, lookups.apps)
    return with_device_codes(rows, lookups.dictionary, lookups.device)


def family_tags(prepared: DataFrame, rule: TagRule) -> DataFrame:
    """``(uuid, tag)`` rows of one generator, distinct within each record."""
    return prepared.select(
        "uuid", F.explode(F.array_distinct(rule(prepared))).alias("tag")
    )


def record_tags(
    prepared: DataFrame, rules: dict[str, TagRule] | None = None, extra: list[TagRule] = ()
) -> DataFrame:
    """``(uuid, tag, weight 1.0)``: the distinct union of every generator's tags.

    ``extra`` takes user generators: functions from the prepared rows to an
    ``array<string>`` column of tags.
    """
    return prepared.select("uuid", F.explode(tag_list(prepared, rules, extra)).alias("tag"), F.lit(1.0).alias("weight"))


def tag_list(prepared: DataFrame, rules: dict[str, TagRule] | None = None, extra: list[TagRule] = ()) -> Column:
    """All tags of a row as one array, each once."""
    chosen = list((rules or STANDARD_RULES).values()) + list(extra)
    return F.array_distinct(F.concat(*[F.coalesce(r(prepared), F.array().cast("array<string>")) for r in chosen]))
