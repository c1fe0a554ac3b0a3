"""Jobs that start from landed text files: reads, refreshes, exactly-once ingestion, streams.

Every input file here is made up for the test: a few movement lines with dirt (an accented
scope, an impossible date, junk passengers, a repeated line) written as ';' text.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import aviation
from tablecraft.sources import (
    append_table,
    publish_table,
)

HEADER = ";".join(aviation.RAW_MOVEMENT_COLUMNS)

# Made-up report lines: report file, landing time, date, time, class, scope, type, airport,
# other airport, airline, aircraft, passengers, quality.
LINES_A = [
    "r1.csv;2022-02-01 10:00:00;05/01/2022;10:00;Regular;Doméstico;Despegue;AEP;COR;FLAG SA;AC1;12;DEFINITIVO",
    "r1.csv;2022-02-01 10:00:00;05/01/2022;10:00;Regular;Doméstico;Despegue;AEP;COR;FLAG SA;AC1;12;DEFINITIVO",
    "r1.csv;2022-02-01 10:00:00;31/02/2022;11:00;Regular;Domestico;Aterrizaje;COR;AEP;FLAG SA;AC1;n/a;DEFINITIVO",
    "r1.csv;2022-02-01 10:00:00;6/1/2022;12:00;Regular;Internacional;Despegue;AEP;MIA;OTHER;AC2;100;DEFINITIVO",
]
LINES_B = [
    'r2.csv;2022-09-01 10:00:00;7/1/2022;09:00;Regular;Domestico;Despegue;AEP;MDZ;"A ""quoted"";name";AC3; 45;PROVISORIO',
    "r2.csv;2022-09-01 10:00:00;05/01/2022;13:00;Regular;Domestico;Despegue;AEP;COR;;AC1;;PROVISORIO",
]


def _write(folder, name, lines, header=HEADER, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tablecraft-landing-test-")


def test_publish_table_replaces_and_append_keeps(spark, work):
    spark.sql("CREATE DATABASE IF NOT EXISTS tablecraft_tests")
    name = "tablecraft_tests.numbers"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    publish_table(spark.range(3).withColumn("s", F.lit("a")), name, work)
    publish_table(spark.range(5).withColumn("s", F.lit("b")), name, work)
    assert spark.table(name).count() == 5
    append_table(spark.range(2).select(F.lit("c").alias("s"), F.col("id")), name)
    assert spark.table(name).count() == 7
    assert spark.table(name).where("s = 'c'").count() == 2
    with pytest.raises(ValueError):
        append_table(spark.range(1), name)


def test_partitioned_publish_prunes_and_replaces(spark, work, capsys):
    spark.sql("CREATE DATABASE IF NOT EXISTS tablecraft_tests")
    name = "tablecraft_tests.by_day"
    days = spark.range(40).select(F.col("id"), F.expr("date_add(DATE'2022-01-01', CAST(id % 4 AS INT))").alias("day"))
    publish_table(days, name, work, partition_by=("day",))
    publish_table(days.where("id < 20"), name, work, partition_by=("day",))
    table = spark.table(name)
    assert table.count() == 20
    picked = table.where("day = DATE'2022-01-02'")
    assert picked.count() == 5
    picked.explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out


def test_reports_over_the_published_table_prune_dates(spark, work, capsys):
    from helpers import tables_dir
    from tablecraft import jobs
    from tablecraft.plans import aviation_reports

    spark.sql("CREATE DATABASE IF NOT EXISTS tablecraft_tests")
    name = "tablecraft_tests.curated_movements"
    curated = jobs.curate_movements(spark, tables_dir("sf0.001"))
    publish_table(curated, name, work, partition_by=("flight_date",))
    table = spark.table(name)
    assert table.count() == curated.count()
    report = aviation_reports.departure_count(table)
    assert report.collect() == aviation_reports.departure_count(curated).collect()
    report.explain()
    assert "PartitionFilters: [isnotnull(flight_date" in capsys.readouterr().out
