"""Tag jobs: lookups and the per-family generators over the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.text import not_blank
from audience_engine.operators import tags as tag_ops
from audience_engine.operators.areas import attach_areas
from audience_engine.plans.ingest import load_store
from audience_engine.plans.store_sql import blank_sql, with_store
from audience_engine.sources.dictionary import parse_dictionary
from audience_engine.sources.tables import AD_LOG, BUSINESS_AREAS, DICTIONARY_LINES, read_table


def load_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return parse_dictionary(read_table(spark, tables, DICTIONARY_LINES))


def prepared_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store rows with areas, app names and device codes attached."""
    return tag_ops.prepare_for_tags(
        load_store(spark, tables, tag_ops.TAG_INPUT_COLUMNS),
        load_dictionary(spark, tables),
        read_table(spark, tables, BUSINESS_AREAS),
    )


def scan_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return load_dictionary(spark, tables)


def app_names(spark: SparkSession, tables: str) -> DataFrame:
    apps = read_table(spark, tables, AD_LOG).select("appid").where(not_blank(F.col("appid"))).distinct()
    return tag_ops.with_app_names(apps, load_dictionary(spark, tables)).select(
        "appid", "app_name", "from_dictionary"
    )


def _with_areas(spark: SparkSession, tables: str, rows: DataFrame) -> DataFrame:
    return attach_areas(rows, read_table(spark, tables, BUSINESS_AREAS))


def _with_app_names(spark: SparkSession, tables: str, rows: DataFrame) -> DataFrame:
    return tag_ops.with_app_names(rows, load_dictionary(spark, tables))


def _with_device_codes(spark: SparkSession, tables: str, rows: DataFrame) -> DataFrame:
    return tag_ops.with_device_codes(rows, load_dictionary(spark, tables))


def _family(rule_name: str, columns: list[str], attach=None):
    """The job of one generator, which reads only ``columns`` and joins only the lookup it needs."""

    def job(spark: SparkSession, tables: str) -> DataFrame:
        rows = load_store(spark, tables, columns)
        if attach is not None:
            rows = attach(spark, tables, rows)
        return tag_ops.family_tags(rows, tag_ops.STANDARD_RULES[rule_name])

    job.__name__ = rule_name
    job.__doc__ = f"``(uuid, tag)`` rows of the {rule_name[4:].replace('_', ' ')} generator."
    return job


tag_ad_type = _family("tag_ad_type", ["adspacetype"])
tag_channel = _family("tag_channel", ["channelid"])
tag_keywords = _family("tag_keywords", ["keywords"])
tag_region = _family("tag_region", ["province", "city"])
tag_gender = _family("tag_gender", ["sex"])
tag_age = _family("tag_age", ["age"])
tag_area = _family("tag_area", ["geoHash"], _with_areas)
tag_app = _family("tag_app", ["appid"], _with_app_names)
tag_device = _family("tag_device", ["client", "networkmannername", "ispname"], _with_device_codes)


def record_tags(spark: SparkSession, tables: str) -> DataFrame:
    return tag_ops.record_tags(prepared_store(spark, tables))


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names; the tests compare each job with its statement.

SCAN_DICTIONARY_SQL = """
WITH parts AS (
  SELECT source, line_no, string_split(line, '##') AS p FROM dictionary_lines
), used AS (
  SELECT source, line_no, p[1] AS key, p[2] AS value FROM parts
  WHERE len(p) = 2 AND length(p[1]) > 0 AND length(p[2]) > 0
)
SELECT source, key, arg_max(value, line_no) AS value FROM used GROUP BY source, key
"""

APP_NAMES_SQL = f"""
WITH dict AS ({SCAN_DICTIONARY_SQL}),
apps AS (
  SELECT DISTINCT appid FROM ad_log WHERE appid IS NOT NULL AND NOT regexp_full_match(appid, '\\s*')
)
SELECT a.appid, coalesce(d.value, a.appid) AS app_name, d.value IS NOT NULL AS from_dictionary
FROM apps a LEFT JOIN (SELECT key, value FROM dict WHERE source = 'app') d ON a.appid = d.key
"""

TAG_AD_TYPE_SQL = with_store(
    """
SELECT uuid, CASE adspacetype WHEN 1 THEN 'AD@banner' WHEN 2 THEN 'AD@插屏' WHEN 3 THEN 'AD@全屏' END AS tag
FROM store WHERE adspacetype IN (1, 2, 3)
"""
)

TAG_CHANNEL_SQL = with_store(f"SELECT uuid, 'CH@' || channelid AS tag FROM store WHERE NOT {blank_sql('channelid')}")

TAG_AGE_SQL = with_store(f"SELECT uuid, 'AGE@' || age AS tag FROM store WHERE NOT {blank_sql('age')}")

TAG_GENDER_SQL = with_store(
    "SELECT uuid, CASE sex WHEN '1' THEN 'GD@男' ELSE 'GD@女' END AS tag FROM store WHERE sex IN ('1', '0')"
)

TAG_REGION_SQL = with_store(
    f"""
SELECT uuid, 'PN@' || province AS tag FROM store WHERE NOT {blank_sql('province')}
UNION ALL
SELECT uuid, 'CT@' || city AS tag FROM store WHERE NOT {blank_sql('city')}
"""
)

TAG_KEYWORDS_SQL = with_store(
    f"""
SELECT DISTINCT uuid, 'KW@' || item AS tag
FROM (SELECT uuid, unnest(string_split(keywords, ',')) AS item FROM store WHERE keywords IS NOT NULL)
WHERE NOT {blank_sql('item')}
"""
)

_DICT_CTES = f"""
, dict AS ({SCAN_DICTIONARY_SQL}),
dev AS (SELECT key, value FROM dict WHERE source = 'device')"""

TAG_AREA_SQL = with_store(
    f"""
, attached AS (SELECT s.uuid, b.area FROM store s LEFT JOIN business_areas b ON s.geoHash = b.geo_hash)
SELECT DISTINCT uuid, 'BA@' || item AS tag
FROM (SELECT uuid, unnest(string_split(area, ':')) AS item FROM attached WHERE area IS NOT NULL)
WHERE NOT {blank_sql('item')}
"""
)

TAG_APP_SQL = with_store(
    f"""
{_DICT_CTES}
SELECT s.uuid, 'APP@' || coalesce(d.value, s.appid) AS tag
FROM store s LEFT JOIN (SELECT key, value FROM dict WHERE source = 'app') d ON s.appid = d.key
WHERE NOT {blank_sql('s.appid')}
"""
)


def _device_tag_sql(prefix: str, source: str, default_key: str) -> str:
    return f"""
SELECT s.uuid, '{prefix}@' || coalesce(c.value, (SELECT value FROM dev WHERE key = '{default_key}')) AS tag
FROM store s LEFT JOIN dev c ON {source} = c.key AND NOT {blank_sql(source)}"""


TAG_DEVICE_SQL = with_store(
    f"""
{_DICT_CTES}
SELECT DISTINCT uuid, tag FROM ({_device_tag_sql('DC', 'CAST(s.client AS VARCHAR)', '4')}
UNION ALL {_device_tag_sql('DN', 's.networkmannername', 'NETWORKOTHER')}
UNION ALL {_device_tag_sql('DI', 's.ispname', 'OPERATOROTHER')}
) WHERE tag IS NOT NULL
"""
)

RECORD_TAGS_SQL = (
    "SELECT DISTINCT uuid, tag, 1.0 AS weight FROM ("
    + " UNION ALL ".join(
        f"SELECT uuid, tag FROM ({q})"
        for q in [
            TAG_AD_TYPE_SQL,
            TAG_CHANNEL_SQL,
            TAG_KEYWORDS_SQL,
            TAG_REGION_SQL,
            TAG_GENDER_SQL,
            TAG_AGE_SQL,
            TAG_AREA_SQL,
            TAG_APP_SQL,
            TAG_DEVICE_SQL,
        ]
    )
    + ")"
)
