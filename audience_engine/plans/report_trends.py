"""Jobs that compare days: what winning bids cost, and report values unlike those before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import kpi, trends
from audience_engine.plans.ingest import load_store
from audience_engine.plans.pipelines import publish_reports, read_reports
from audience_engine.session import checkpointed, work_folder
from audience_engine.sources import keyed


def win_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles of the winning price of each channel, by day and (``run_date`` null) over all days."""
    store = load_store(spark, tables, [*kpi.COUNTER_INPUTS, "channelid"])
    won = store.where(kpi.won_bids() & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    daily = keyed.publish(
        spark, trends.price_summaries(won, ["run_date", "channelid"], "winprice"),
        f"{work_folder(spark, 'win-prices')}/daily", ["run_date"],
    )
    whole = trends.merged_summaries(daily, ["channelid"]).withColumn("run_date", F.lit(None).cast("date"))
    return trends.with_quantiles(daily.unionByName(whole)).select("run_date", "channelid", "wins", *trends.QUANTILES)


def unusual_report_values(spark: SparkSession, tables: str, factor: float = trends.UNUSUAL_FACTOR) -> DataFrame:
    """Counts and sums of the seven daily reports that are unlike the same group's earlier ones."""
    columns = [*kpi.COUNTER_INPUTS, *dict.fromkeys(c for dims in kpi.REPORT_DIMENSIONS.values() for c in dims)]
    root = f"{work_folder(spark, 'report-trends')}/reports"
    publish_reports(spark, checkpointed(load_store(spark, tables, columns)), root)
    measures = ["count", *kpi.COUNTER_COLUMNS]
    group = ["report", "dim1", "dim2", "measure"]
    values = read_reports(spark, root).unpivot(["report", "report_date", "dim1", "dim2"], measures, "measure", "value")
    return trends.unusual_values(values, group, "report_date", "value", factor).select(
        "report", "report_date", "dim1", "dim2", "measure", "value", "baseline", "spread"
    )
