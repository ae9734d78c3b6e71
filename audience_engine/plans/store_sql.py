"""DuckDB SQL building blocks shared by the statements that state what the jobs return.

The store rows (the ad log deduplicated by ``uuid`` and enriched with the
looked-up location and geohash) are spelled out once as common table
expressions; each job module states its own result as a SQL constant on top
of them, run over the input tables registered as views under their names.
The geohash is written as a sum of interleaved bits generated from its bit
layout.
"""

from __future__ import annotations

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

def ip_number_sql(col: str) -> str:
    parts = " + ".join(
        f"CAST(split_part({col}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}" for i in range(4)
    )
    return f"CASE WHEN regexp_full_match({col}, '{_IPV4}') THEN {parts} END"

def _axis(col: str, low: float, span: float, bits: int) -> str:
    cells = 1 << bits
    return f"least(greatest(CAST(floor(({col} - ({low})) / {span} * {cells}) AS BIGINT), 0), {cells - 1})"

def geohash_sql(lat: str, lon: str) -> str:
    x = _axis(lon, -180.0, 360.0, 20)
    y = _axis(lat, -90.0, 180.0, 20)
    terms = []
    for i in range(20):
        terms.append(f"((({x} >> {i}) & 1) << {2 * i + 1})")
        terms.append(f"((({y} >> {i}) & 1) << {2 * i})")
    code = "(" + " | ".join(terms) + ")"
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    chars = " || ".join(
        f"substr('{alphabet}', CAST(((({code}) >> {35 - 5 * k}) & 31) + 1 AS INTEGER), 1)" for k in range(8)
    )
    return f"CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL THEN {chars} END"

STORE_CTES = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY recv_ts DESC) AS _rn FROM ad_log
),
dedup AS (
  SELECT * EXCLUDE (_rn), {ip_number_sql('ip')} AS _ip_num FROM ranked WHERE _rn = 1
),
located AS (
  SELECT d.*,
         string_split(r.region, '|')[3] AS province,
         string_split(r.region, '|')[4] AS city,
         CAST(l.latitude AS DOUBLE) AS latitude,
         CAST(l.longitude AS DOUBLE) AS longitude
  FROM dedup d
  LEFT JOIN ip_regions r ON d._ip_num BETWEEN r.start_ip AND r.end_ip
  LEFT JOIN ip_locations l ON d._ip_num BETWEEN l.start_ip AND l.end_ip
),
store AS (
  SELECT * EXCLUDE (provincename, cityname, lang, lat, _ip_num),
         {geohash_sql('latitude', 'longitude')} AS geoHash
  FROM located
)"""

def with_store(body: str) -> str:
    return f"WITH {STORE_CTES}\n{body}"

PAID_ROWS_SQL = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1"

MONEY_ROWS_SQL = f"{PAID_ROWS_SQL} AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000"

COUNTERS = f"""
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS orginal_req_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_req_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_req_cnt,
  CAST(count(*) FILTER (WHERE {PAID_ROWS_SQL} AND isbid = 1 AND adorderid != 0) AS BIGINT) AS join_rtx_cnt,
  CAST(count(*) FILTER (WHERE {PAID_ROWS_SQL} AND iswin = 1) AS BIGINT) AS success_rtx_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS ad_show_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS ad_click_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_show_cnt,
  CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS media_click_cnt,
  CAST(coalesce(sum(floor(winprice / 1000)) FILTER (WHERE {MONEY_ROWS_SQL}), 0) AS BIGINT) AS dsp_pay_money,
  CAST(coalesce(sum(floor(adpayment / 1000)) FILTER (WHERE {MONEY_ROWS_SQL}), 0) AS BIGINT) AS dsp_cost_money"""

def _rate(a: str, b: str) -> str:
    return f"CAST((200 * {a} + {b}) // (2 * {b}) AS DOUBLE) / 100"

def kpi_report_sql(dims: list[str]) -> str:
    """The funnel report by ``dims`` (after the group filter, with rates)."""
    d = ", ".join(dims)
    return with_store(
        f"""
, counted AS (
  SELECT run_date AS report_date, {d}, {COUNTERS}
  FROM store GROUP BY run_date, {d}
)
SELECT *, {_rate('success_rtx_cnt', 'join_rtx_cnt')} AS success_rtx_rate,
          {_rate('ad_click_cnt', 'ad_show_cnt')} AS ad_click_rate,
          {_rate('media_click_cnt', 'media_show_cnt')} AS media_click_rate
FROM counted
WHERE join_rtx_cnt != 0 AND success_rtx_cnt != 0 AND ad_show_cnt != 0
  AND ad_click_cnt != 0 AND media_show_cnt != 0 AND media_click_cnt != 0
"""
    )

ID_COLUMN_NAMES = [
    b + s for s in ("", "md5", "sha1") for b in ("imei", "mac", "idfa", "openudid", "androidid")
]

def blank_sql(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"

PROFILE_ITEMS_SQL = """
  SELECT main_id, generate_subscripts(items, 1) AS pos, unnest(items) AS item
  FROM (
    SELECT main_id,
           CASE WHEN {col} = '' THEN []
                ELSE string_split(regexp_replace(regexp_replace({col}, '^\\(', ''), '\\)$', ''), '),(')
           END AS items
    FROM profile_history
  )
"""
