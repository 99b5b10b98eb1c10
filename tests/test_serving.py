"""Publishing: the four written job tables are gathered before any database
table is touched, and a missing one stops the refresh early."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from marketlens.plans import serving


def test_missing_job_table_stops_before_the_database(spark, scratch):
    missing = {name: f"{scratch}/absent/{name}" for name in serving.SERVING_TABLES}
    with pytest.raises(AnalysisException):
        serving.serving_refresh(spark, "jdbc:unreachable://nowhere/db", sources=missing)
