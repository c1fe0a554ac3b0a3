"""Loading landed files from the command line, publishers' layouts, and tables that stay readable.

All files and lines are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import threading
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tablecraft.plans.source_files import AIRPORT_NAMES, LISTING_NAMES, MOVEMENT_NAMES, STATE_NAMES
from tablecraft.sources import publish_table


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tablecraft-loading-test-")


def _write(folder, name, header, *lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([header, *lines]) + "\n")
    return path


MOVEMENT = ["5/1/2022", "10:00", "Regular", "Doméstico", "Despegue", "AEP", "COR", "FLAG SA", "AC1", "", "DEFINITIVO"]


def test_a_published_table_is_always_readable(spark, work):
    rows = spark.range(40).select("id", F.expr("IF(id < 20, NULL, DATE'2022-01-01')").alias("day"))
    publish_table(rows, "always_there", work, partition_by=("day",))
    done, seen = threading.Event(), []

    def read():
        while not done.is_set():
            seen.append(spark.table("always_there").count())

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(4):
        publish_table(rows, "always_there", work, partition_by=("day",))
    done.set()
    reader.join()
    assert seen and set(seen) == {40}
    publish_table(rows.where("day IS NULL"), "always_there", work, partition_by=("day",))
    assert spark.table("always_there").dtypes == rows.dtypes
    assert spark.table("always_there").count() == 20
