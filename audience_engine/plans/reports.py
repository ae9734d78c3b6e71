"""Report jobs: regional counts and the ad-funnel KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience_engine.operators import kpi
from audience_engine.plans.ingest import load_store
from audience_engine.plans.store_sql import COUNTERS, MONEY_ROWS_SQL, kpi_report_sql, with_store
from audience_engine.session import checkpointed, work_folder
from audience_engine.sources import keyed


def _store(spark: SparkSession, tables: str, dims: list[str]) -> DataFrame:
    """Store rows holding only ``dims`` and the inputs of the funnel counters."""
    return load_store(spark, tables, [*dims, *kpi.COUNTER_INPUTS])


def _published(spark: SparkSession, name: str, report: DataFrame, store: DataFrame, root: str | None) -> DataFrame:
    """Replace the partitions of the store's dates in the report table ``root/name``; the report as written.

    A date without rows in the report loses those of an earlier run. Without
    ``root`` the table starts in a new folder.
    """
    if root is None:
        return keyed.publish(spark, report, f"{work_folder(spark, 'reports')}/{name}", ["report_date"])
    dates = checkpointed(store.select(F.col("run_date").alias("report_date")).distinct())
    written = keyed.publish(spark, checkpointed(report), f"{root}/{name}", ["report_date"], covered=dates)
    return written.join(F.broadcast(dates), "report_date", "left_semi")


def _report(spark: SparkSession, tables: str, dims: list[str], name: str, root: str | None) -> DataFrame:
    store = _store(spark, tables, dims)
    return _published(spark, name, kpi.kpi_report(store, dims), store, root)


def region_counts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Log records per day, province and city, written to the report table under ``root``."""
    store = load_store(spark, tables, ["province", "city"])
    return _published(spark, "region_counts", kpi.region_counts(store), store, root)


def kpi_counters(spark: SparkSession, tables: str) -> DataFrame:
    return kpi.kpi_counters(_store(spark, tables, ["province", "city"]), ["province", "city"])


def kpi_by_region(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_region"], "kpi_by_region", root)


def kpi_by_app(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_app"], "kpi_by_app", root)


def kpi_by_device(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_device"], "kpi_by_device", root)


def kpi_by_network(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_network"], "kpi_by_network", root)


def kpi_by_isp(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_isp"], "kpi_by_isp", root)


def kpi_by_channel(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _report(spark, tables, kpi.REPORT_DIMENSIONS["kpi_by_channel"], "kpi_by_channel", root)


def kpi_by_app_channel(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """A custom report: the same funnel over a caller's dimension list."""
    return _report(spark, tables, ["appid", "channelid"], "kpi_by_app_channel", root)


def top_apps_by_spend(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest winning spend over the whole log."""
    spend = (
        _store(spark, tables, ["appid"])
        .groupBy("appid")
        .agg(kpi.money_sum("winprice").alias("spend"))
    )
    top = spend.orderBy(F.col("spend").desc(), F.col("appid").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("appid").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "appid", "spend")


def approx_reach_by_app(spark: SparkSession, tables: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct non-blank IMEIs per app, estimated with an HLL sketch.

    The sketch keeps small groups as a list of hashed coupons, so their
    counts are exact in practice, and switches to HLL registers as a group
    grows; with ``2^16`` registers the relative standard error is about
    0.4%, far inside 5%. Sketches are merged map-side, so no group's values
    are gathered in one place.
    """
    from audience_engine.functions.text import not_blank

    store = load_store(spark, tables, ["appid", "imei"])
    imei = F.when(not_blank(F.col("imei")), F.col("imei"))
    return store.groupBy("appid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(imei, lg_config_k)).cast("double").alias("reach")
    )


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their own names; the tests compare each job with its statement.

KPI_COUNTERS_SQL = with_store(
    f"SELECT run_date AS report_date, province, city, {COUNTERS} FROM store GROUP BY run_date, province, city"
)

REGION_COUNTS_SQL = with_store(
    "SELECT run_date AS report_date, province, city, count(*) AS count FROM store GROUP BY ALL"
)

KPI_BY_REGION_SQL = kpi_report_sql(["province", "city"])

KPI_BY_APP_SQL = kpi_report_sql(["appid", "appname"])

KPI_BY_DEVICE_SQL = kpi_report_sql(["client", "device"])

KPI_BY_NETWORK_SQL = kpi_report_sql(["networkmannerid", "networkmannername"])

KPI_BY_ISP_SQL = kpi_report_sql(["ispid", "ispname"])

KPI_BY_CHANNEL_SQL = kpi_report_sql(["channelid"])

KPI_BY_APP_CHANNEL_SQL = kpi_report_sql(["appid", "channelid"])

TOP_APPS_BY_SPEND_SQL = with_store(
    f"""
, spend AS (
  SELECT appid, CAST(coalesce(sum(floor(winprice / 1000)) FILTER (WHERE {MONEY_ROWS_SQL}), 0) AS BIGINT) AS spend
  FROM store GROUP BY appid
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, appid ASC NULLS LAST) AS INTEGER) AS rank, appid, spend
FROM spend ORDER BY spend DESC, appid ASC NULLS LAST LIMIT 10
"""
)
