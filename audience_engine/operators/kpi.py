"""Ad-funnel counters and reports over store rows.

A report groups store rows by ``report_date`` (the row's ``run_date``) and a
list of dimensions, counts eleven funnel measures in one aggregation, drops
groups where any bid, win, impression or click counter is zero, and adds
three rates. Conditions on null values are false and null money adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.text import round_half_up_ratio

COUNTER_COLUMNS = [
    "orginal_req_cnt",
    "valid_req_cnt",
    "ad_req_cnt",
    "join_rtx_cnt",
    "success_rtx_cnt",
    "ad_show_cnt",
    "ad_click_cnt",
    "media_show_cnt",
    "media_click_cnt",
    "dsp_pay_money",
    "dsp_cost_money",
]
# A group is dropped when any of these is zero.
ACTIVE_COUNTERS = [
    "join_rtx_cnt",
    "success_rtx_cnt",
    "ad_show_cnt",
    "ad_click_cnt",
    "media_show_cnt",
    "media_click_cnt",
]
RATE_COLUMNS = ["success_rtx_rate", "ad_click_rate", "media_click_rate"]
# Store columns the counters read.
COUNTER_INPUTS = [
    "adplatformproviderid",
    "iseffective",
    "isbilling",
    "requestmode",
    "processnode",
    "isbid",
    "iswin",
    "adorderid",
    "adcreativeid",
    "winprice",
    "adpayment",
]

# The dimension lists of the six standard reports.
REPORT_DIMENSIONS = {
    "kpi_by_region": ["province", "city"],
    "kpi_by_app": ["appid", "appname"],
    "kpi_by_device": ["client", "device"],
    "kpi_by_network": ["networkmannerid", "networkmannername"],
    "kpi_by_isp": ["ispid", "ispname"],
    "kpi_by_channel": ["channelid"],
}


def _c(name: str) -> Column:
    return F.col(name)


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _paid() -> Column:
    return (_c("adplatformproviderid") >= 100000) & (_c("iseffective") == 1) & (_c("isbilling") == 1)


def won_bids() -> Column:
    """Rows that ``success_rtx_cnt`` counts."""
    return _paid() & (_c("iswin") == 1)


def money_sum(col: str) -> Column:
    """Sum of ``floor(col / 1000)`` over paid winning rows of real orders."""
    money = _paid() & (_c("iswin") == 1) & (_c("adorderid") > 200000) & (_c("adcreativeid") > 200000)
    amount = F.coalesce(F.floor(_c(col) / 1000), F.lit(0))
    return F.sum(F.when(money, amount).otherwise(F.lit(0))).cast("bigint")


def counter_exprs() -> list[Column]:
    """The eleven aggregate expressions, named as the report columns."""
    paid = _paid()
    req = _c("requestmode") == 1
    show = (_c("requestmode") == 2) & (_c("iseffective") == 1)
    click = (_c("requestmode") == 3) & (_c("iseffective") == 1)
    spend = money_sum

    return [
        _count(req & (_c("processnode") >= 1)).alias("orginal_req_cnt"),
        _count(req & (_c("processnode") >= 2)).alias("valid_req_cnt"),
        _count(req & (_c("processnode") == 3)).alias("ad_req_cnt"),
        _count(paid & (_c("isbid") == 1) & (_c("adorderid") != 0)).alias("join_rtx_cnt"),
        _count(won_bids()).alias("success_rtx_cnt"),
        _count(show).alias("ad_show_cnt"),
        _count(click).alias("ad_click_cnt"),
        _count(show & (_c("isbilling") == 1)).alias("media_show_cnt"),
        _count(click & (_c("isbilling") == 1)).alias("media_click_cnt"),
        spend("winprice").alias("dsp_pay_money"),
        spend("adpayment").alias("dsp_cost_money"),
    ]


def kpi_counters(ods: DataFrame, dims: list[str]) -> DataFrame:
    """The counters per (report_date, *dims); every group is kept."""
    return ods.groupBy(F.col("run_date").alias("report_date"), *[F.col(d) for d in dims]).agg(
        *counter_exprs()
    )


def active_groups(counters: DataFrame) -> DataFrame:
    """Drop groups where any bid, win, impression or click counter is zero."""
    cond = None
    for c in ACTIVE_COUNTERS:
        term = F.col(c) != 0
        cond = term if cond is None else cond & term
    return counters.where(cond)


def with_rates(counters: DataFrame) -> DataFrame:
    return counters.select(
        "*",
        round_half_up_ratio(F.col("success_rtx_cnt"), F.col("join_rtx_cnt")).alias("success_rtx_rate"),
        round_half_up_ratio(F.col("ad_click_cnt"), F.col("ad_show_cnt")).alias("ad_click_rate"),
        round_half_up_ratio(F.col("media_click_cnt"), F.col("media_show_cnt")).alias("media_click_rate"),
    )


def kpi_report(ods: DataFrame, dims: list[str]) -> DataFrame:
    """A full funnel report over any dimension list."""
    return with_rates(active_groups(kpi_counters(ods, dims)))


def region_counts(ods: DataFrame) -> DataFrame:
    """Store rows per (report_date, province, city); no group is dropped."""
    return ods.groupBy(F.col("run_date").alias("report_date"), "province", "city").agg(
        F.count(F.lit(1)).alias("count")
    )


def all_reports(ods: DataFrame, materialize=None) -> dict[str, DataFrame]:
    """The regional counts and the six funnel reports from one scan.

    One ``groupingSets`` aggregation computes every report's groups in a
    single pass over the store; each report is then the slice of its
    grouping set. ``materialize`` (for example ``DataFrame.checkpoint``) is
    applied to the small grouped result so the seven slices share it.
    """
    dim_lists = list(REPORT_DIMENSIONS.values())
    all_dims: list[str] = []
    for dims in dim_lists:
        for d in dims:
            if d not in all_dims:
                all_dims.append(d)
    src = ods.select(F.col("run_date").alias("report_date"), *all_dims, *COUNTER_INPUTS)
    sets = [[F.col("report_date"), *[F.col(d) for d in dims]] for dims in dim_lists]
    grouped = src.groupingSets(sets, F.col("report_date"), *[F.col(d) for d in all_dims]).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_rows"), *counter_exprs()
    )
    if materialize is not None:
        grouped = materialize(grouped)
    reports: dict[str, DataFrame] = {}
    for name, dims in REPORT_DIMENSIONS.items():
        gid = _grouping_id(all_dims, dims)
        part = grouped.where(F.col("_gid") == gid)
        if name == "kpi_by_region":
            reports["region_counts"] = part.select(
                "report_date", *dims, F.col("_rows").alias("count")
            )
        reports[name] = with_rates(active_groups(part.select("report_date", *dims, *COUNTER_COLUMNS)))
    return reports




def _grouping_id(all_grouping_cols: list[str], kept: list[str]) -> int:
    """Spark's grouping id: one bit per grouping column, set when it is absent.

    ``report_date`` is the first grouping column and is always present.
    """
    cols = ["report_date", *all_grouping_cols]
    gid = 0
    for c in cols:
        gid = (gid << 1) | (0 if (c == "report_date" or c in kept) else 1)
    return gid
