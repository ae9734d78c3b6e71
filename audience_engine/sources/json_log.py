"""Raw JSON log lines: parsing with a fixed schema, and the quarantine.

Lines are parsed once into Spark's variant type. A line is accepted when it
is one complete JSON object whose ``uuid`` is a non-blank string. Fields are
read by name with the log's types: text fields take JSON strings only; an
integer field takes a JSON integer or a quoted integer; a double field takes
any JSON number or a quoted decimal. Anything else, like ``"12.5元"`` for a
price, becomes null. Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The log fields a JSON line may carry, with their types, in output order.
LOG_FIELDS: list[tuple[str, str]] = [
    ("uuid", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("channelid", "string"),
    ("client", "bigint"),
    ("device", "string"),
    ("networkmannerid", "bigint"),
    ("networkmannername", "string"),
    ("ispid", "bigint"),
    ("ispname", "string"),
    ("adspacetype", "bigint"),
    ("keywords", "string"),
    ("sex", "string"),
    ("age", "string"),
    ("requestmode", "bigint"),
    ("processnode", "bigint"),
    ("iseffective", "bigint"),
    ("isbilling", "bigint"),
    ("isbid", "bigint"),
    ("iswin", "bigint"),
    ("adplatformproviderid", "bigint"),
    ("adorderid", "bigint"),
    ("adcreativeid", "bigint"),
    ("winprice", "double"),
    ("adpayment", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("imeimd5", "string"),
    ("idfamd5", "string"),
    ("requestdate", "string"),
    ("sessionid", "string"),
]

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

EMPTY = "empty"
MALFORMED = "malformed"
NO_UUID = "no_uuid"


def _kind(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_obj, '{path}'))")


def _get(path: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get(_obj, '{path}', '{type_name}')")


def _field(name: str, type_name: str) -> Column:
    path = f"$.{name}"
    kind = _kind(path)
    as_text = _get(path, "string")
    if type_name == "string":
        value = F.when(kind == "STRING", as_text)
    elif type_name == "bigint":
        value = F.when(kind.isin(_INTEGER_KINDS), _get(path, "bigint")).when(
            (kind == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")
        )
    elif type_name == "double":
        numeric = kind.isin(_INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        value = F.when(numeric, _get(path, "double")).when(
            (kind == "STRING") & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double")
        )
    else:
        raise ValueError(f"unsupported field type {type_name}")
    return value.cast(type_name).alias(name)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_obj`` (the parsed object or null) and ``reason`` (null when accepted)."""
    wrapped = F.expr("try_parse_json(concat('[', line, ']'))")
    parsed = lines.withColumn("_arr", wrapped)
    is_object = (
        F.col("line").rlike(r"^\s*\{")
        & F.col("line").rlike(r"\}\s*\z")
        & F.col("_arr").isNotNull()
        & F.expr("variant_get(_arr, '$[1]') IS NULL")
    )
    parsed = parsed.withColumn("_obj", F.when(is_object, F.expr("variant_get(_arr, '$[0]')")))
    uuid_ok = (_kind("$.uuid") == "STRING") & _get("$.uuid", "string").rlike(r"\S")
    reason = (
        F.when(F.col("line").rlike(r"^\s*\z"), F.lit(EMPTY))
        .when(F.col("_obj").isNull(), F.lit(MALFORMED))
        .when(~F.coalesce(uuid_ok, F.lit(False)), F.lit(NO_UUID))
    )
    return parsed.withColumn("reason", reason).drop("_arr")


def scan_lines(lines: DataFrame, keep: list[str] = ("file", "line_no")) -> DataFrame:
    """Every line that is one complete JSON object, read with the log schema."""
    classified = classify_lines(lines)
    objects = classified.where(F.col("_obj").isNotNull())
    return objects.select(*keep, *[_field(n, t) for n, t in LOG_FIELDS])


def rejected_lines(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``(file, line_no, line, reason)``, and the columns ``keep``, for every line that cannot be ingested."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason", *keep
    )


def accepted_records(lines: DataFrame) -> DataFrame:
    """One row per accepted uuid; the line with the greatest (file, line_no) wins."""
    classified = classify_lines(lines).where(F.col("reason").isNull())
    rows = classified.select("run_date", "file", "line_no", *[_field(n, t) for n, t in LOG_FIELDS])
    w = Window.partitionBy("uuid").orderBy(F.col("file").desc(), F.col("line_no").desc())
    latest = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    names = [n for n, _ in LOG_FIELDS]
    return latest.select(*names, "run_date", "file", "line_no")
