"""The daily jobs against the single queries they are made of."""

import datetime as dt
import os

import pytest

from audience_engine.plans import areas, reports, streaming_jobs, tags


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_counts_equal_batch_counts(spark, tables):
    assert _rows(streaming_jobs.stream_region_counts(spark, tables)) == _rows(reports.region_counts(spark, tables))
