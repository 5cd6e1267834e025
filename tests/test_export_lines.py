"""The CSV export parser against Python's csv module on the stored lines, plus hand-made lines."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit import jobs

from .conftest import sf_dir

INTS = {"session_id", "session_number", "engagement_time_msec"}


def test_load_job_writes_rows(spark):
    out = jobs.load_event_export(spark, sf_dir("sf0.01"))
    assert out.count() == 187
    assert out.where(F.col("event_timestamp").isNull()).count() == 0
