"""Export round trips, the SQL function surface and user tag rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.text import not_blank
from audience_engine.operators import profiles as prof
from audience_engine.operators import tags as tag_ops
from audience_engine.operators.areas import DISTRICTS_SQL
from audience_engine.operators.ods import dedup_latest, records_with_ids
from audience_engine.plans.ingest import read_log
from audience_engine.plans.profiles import all_profiles
from audience_engine.plans.tags import load_dictionary
from audience_engine.session import work_folder
from audience_engine.sources.documents import read_documents, write_documents
from audience_engine.sources.tables import AD_LOG, GEO_RESPONSES, read_table

# SQL functions: the age recode and the district names of a geocoder answer.
AGE_ADD_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION age_add(age STRING) RETURNS INT "
    "RETURN try_cast(trim(age) AS INT) + 1"
)
GENDER_CODE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION gender_code(gender STRING) RETURNS STRING "
    "RETURN CASE WHEN trim(gender) = '男' THEN 'M' ELSE 'F' END"
)
AREA_OF_SQL = f"CREATE OR REPLACE TEMPORARY FUNCTION area_of(response STRING) RETURNS STRING RETURN {DISTRICTS_SQL}"


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``age_add``, ``gender_code`` and ``area_of`` callable from SQL.

    They are SQL functions, so Catalyst inlines them into the plan.
    """
    for statement in (AGE_ADD_SQL, GENDER_CODE_SQL, AREA_OF_SQL):
        spark.sql(statement)


def sql_functions(spark: SparkSession, tables: str) -> DataFrame:
    """The SQL functions applied over temporary views of the log and the answers."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT 'age_add' AS function, uuid AS key, age AS input, CAST(age_add(age) AS STRING) AS output
        FROM {log}
        UNION ALL
        SELECT 'area_of', geo_hash, NULL, area_of(max(response))
        FROM {answers} GROUP BY geo_hash
        """,
        log=read_table(spark, tables, AD_LOG),
        answers=read_table(spark, tables, GEO_RESPONSES),
    )


def operating_system_tags(df: DataFrame) -> Column:
    """An example user rule: ``OS@<client>`` unless the code is missing."""
    client = F.col("client").cast("string")
    return F.when(not_blank(client), F.array(F.concat(F.lit("OS@"), client))).otherwise(
        F.array().cast("array<string>")
    )


def custom_tag_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Tags from the app rule plus a user rule, after a user processing stage.

    The stage keeps records that carry an identifier; the user rule is a
    function from rows to an ``array<string>`` tag column, passed as ``extra``.
    """
    rows = dedup_latest(read_log(spark, tables)).transform(records_with_ids)
    prepared = tag_ops.with_app_names(rows, load_dictionary(spark, tables))
    return tag_ops.record_tags(
        prepared, rules={"tag_app": tag_ops.app_tags}, extra=[operating_system_tags]
    )


def document_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the profile documents as JSON lines and read them back."""
    path = f"{work_folder(spark, 'documents')}/documents"
    write_documents(prof.documents_json(prof.profile_documents(all_profiles(spark, tables))), path)
    return read_documents(spark, path)
