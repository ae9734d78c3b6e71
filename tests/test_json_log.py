"""The JSON batch reader and its quarantine against a line-by-line Python reading."""

import json
import math
import os
import re

import pytest

from audience_engine.plans import batch_ingest
from audience_engine.sources.json_log import LOG_FIELDS

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\x0b\f\r"


def _strict_object(line):
    """The parsed object when the line is exactly one JSON object, else None."""
    def no_constants(name):
        raise ValueError(name)

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(line, parse_constant=no_constants, object_pairs_hook=no_repeats)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _typed(value, type_name):
    if type_name == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, bool):
        return None
    if type_name == "bigint":
        if isinstance(value, int):
            return value if -(2**63) <= value < 2**63 else None
        if isinstance(value, str) and INTEGER.fullmatch(value):
            n = int(value)
            return n if -(2**63) <= n < 2**63 else None
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL.fullmatch(value):
        f = float(value)
        return f if math.isfinite(f) else None
    return None


def _expected(lines):
    scanned, rejected = {}, {}
    for file, line_no, line in lines:
        obj = _strict_object(line)
        if obj is not None:
            scanned[(file, line_no)] = tuple(_typed(obj.get(n), t) for n, t in LOG_FIELDS)
        if line.strip(SPACE) == "":
            rejected[(file, line_no)] = "empty"
        elif obj is None:
            rejected[(file, line_no)] = "malformed"
        elif not isinstance(obj.get("uuid"), str) or obj["uuid"].strip(SPACE) == "":
            rejected[(file, line_no)] = "no_uuid"
    return scanned, rejected


@pytest.fixture(scope="module")
def lines_and_expected(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{tables}/log_lines.parquet").collect()
    lines = [(r["file"], r["line_no"], r["line"]) for r in rows]
    return tables, lines, _expected(lines)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_scan_matches_python_reading(spark, lines_and_expected):
    tables, _, (scanned, _) = lines_and_expected
    got = {(r["file"], r["line_no"]): tuple(r[n] for n, _ in LOG_FIELDS)
           for r in batch_ingest.scan_json_log(spark, tables).collect()}
    assert set(got) == set(scanned)
    for key, want in scanned.items():
        assert all(_same(a, b) for a, b in zip(got[key], want)), key


def test_rejects_match_python_reading(spark, lines_and_expected):
    tables, _, (_, rejected) = lines_and_expected
    got = {(r["file"], r["line_no"]): r["reason"] for r in batch_ingest.log_line_rejects(spark, tables).collect()}
    assert got == rejected


def test_accepted_records_keep_latest_line(spark, lines_and_expected):
    tables, _, (scanned, rejected) = lines_and_expected
    uuid_at = [n for n, _ in LOG_FIELDS].index("uuid")
    latest = {}
    for key in sorted(k for k in scanned if k not in rejected):
        latest[scanned[key][uuid_at]] = key
    got = {r["uuid"]: (r["file"], r["line_no"]) for r in batch_ingest.json_log_ingest(spark, tables).collect()}
    assert got == latest
