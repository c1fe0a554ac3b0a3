"""Structured Streaming jobs over the messages of control towers.

Messages land as Parquet files in one folder, in the order in which they were received.

* ``start_silence_alerts`` keeps a table of the silences of each airport current.
* ``start_unrepeated_messages`` stores messages without those sent again within some days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablecraft.functions.dates import utc_date
from tablecraft.streaming.movements import _trigger

MESSAGE_SCHEMA = (
    "message_id long, received_at timestamp, airport string, movement_type string, occurred_at timestamp, "
    "scheduled_at timestamp, flight_number string, other_airport string, airline string"
)
SILENT_HOURS = 24
REPEAT_HOURS = 72
# By how much messages may be out of order.
_SLACK = "1 minute"


def read_messages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the tower messages in the files that land in ``landing``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "40000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# Silences: an airport's messages form active periods, and what lies between two of them is a silence.


def _merged(periods: DataFrame) -> DataFrame:
    """(airport, active_from, active_until) with periods joined that are no more than a silence apart."""
    order = Window.partitionBy("airport").orderBy("active_from", "active_until")
    before = F.max("active_until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("active_from") - F.unix_micros(before) > SILENT_HOURS * 3_600_000_000
    numbered = periods.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("period", F.sum("begins").over(order))
    joined = numbered.groupBy("airport", "period").agg(F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until"))
    return joined.drop("period")


def active_periods(messages: DataFrame) -> DataFrame:
    """The active periods of each airport in a batch of messages, which are reduced to days first."""
    told = messages.where("airport is not null and occurred_at is not null")
    days = told.groupBy("airport", utc_date("occurred_at").alias("day"))
    return _merged(days.agg(F.min("occurred_at").alias("active_from"), F.max("occurred_at").alias("active_until")).drop("day"))


def silences(periods: DataFrame) -> DataFrame:
    """(airport, silent_since, heard_again_at) between active periods, and since the last one up to the latest of all."""
    latest = periods.agg(F.max("active_until").alias("latest"))
    following = F.lead("active_from").over(Window.partitionBy("airport").orderBy("active_from"))
    between = periods.select("airport", F.col("active_until").alias("silent_since"), following.alias("heard_again_at"))
    lasts = F.unix_micros("latest") - F.unix_micros("silent_since") > SILENT_HOURS * 3_600_000_000
    return between.join(F.broadcast(latest)).where(F.col("heard_again_at").isNotNull() | lasts).drop("latest")


def _latest_periods(spark: SparkSession, result_path: str, before: int | None = None) -> DataFrame:
    """The active periods after the last batch, or after the last one before a given number."""
    stored = spark.read.schema("airport string, active_from timestamp, active_until timestamp, batch long").parquet(result_path)
    earlier = stored if before is None else stored.where(F.col("batch") < before)
    last = earlier.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(last)).drop("batch")


def read_silences(spark: SparkSession, result_path: str) -> DataFrame:
    """The silences known after the last finished batch, lasting ones included."""
    return silences(_latest_periods(spark, result_path))


def start_silence_alerts(
    spark: SparkSession,
    landing: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keeps the silences of all airports current for ``read_silences``.

    What is kept from batch to batch are active periods, a few rows for each airport. A message that
    arrives late, however late, extends or joins periods and so shortens, splits or withdraws a
    silence. Each batch writes its periods as one file in a folder of its own, so readers never meet
    half a result, and a batch that is repeated after a failure starts from the one before it.
    """

    def update(batch: DataFrame, number: int) -> None:
        periods = active_periods(batch)
        path = f"{result_path}/batch={number}"
        if number > 0:
            periods = _merged(periods.unionByName(_latest_periods(batch.sparkSession, result_path, number)))
        periods.coalesce(1).write.mode("overwrite").parquet(path)

    writer = read_messages(spark, landing, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(update), available_now, interval).start()


# Repeated messages.

_REPEAT_MICROS = REPEAT_HOURS * 3_600_000_000
# Into how many shares messages are dealt out. Stored progress depends on it.
_SHARES = 1024
_MARKS = ["mark_1", "mark_2"]
_REMEMBERED = np.dtype([(name, "i8") for name in (*_MARKS, "last")])


def _unrepeated(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of a share of all messages that no row kept before repeats.

    Remembers for each message, by its two marks, when the row kept last was received. Each pass over the rows
    keeps the earliest one left of every message and drops those that it is repeated by.
    """
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(frames).sort_values("micros")
    known = np.frombuffer(state.get[0], _REMEMBERED) if state.exists else np.empty(0, _REMEMBERED)
    marks = pd.concat([pd.DataFrame({m: known[m] for m in _MARKS}), rows[_MARKS]])
    message = marks.groupby(_MARKS).ngroup().to_numpy()
    _, place = np.unique(message, return_index=True)
    last = np.full(len(place), -(2**62))
    last[message[: len(known)]] = known["last"]
    message, micros = message[len(known) :], rows["micros"].to_numpy()
    kept, left = [], np.arange(len(rows))
    while len(left := left[micros[left] - last[message[left]] > _REPEAT_MICROS]):
        found, first = np.unique(message[left], return_index=True)
        last[found] = micros[left[first]]
        kept.append(left[first])

    # No row from before the watermark will follow.
    recent = last >= state.getCurrentWatermarkMs() * 1000 - _REPEAT_MICROS
    if recent.any():
        remembered = np.empty(recent.sum(), _REMEMBERED)
        for m in _MARKS:
            remembered[m] = marks[m].to_numpy()[place[recent]]
        remembered["last"] = last[recent]
        state.update((remembered.tobytes(),))
        state.setTimeoutTimestamp(int(last.max() + _REPEAT_MICROS) // 1000 + 1)
    elif state.exists:
        state.remove()
    if kept:
        yield rows.iloc[np.concatenate(kept)].drop(columns=[*_MARKS, "micros", "share"])


def start_unrepeated_messages(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Appends messages to the Parquet table ``table_path``, without those that repeat a kept one within 72 hours.

    A repeat equals the kept message in all but the time of receipt. The state holds 128 bits of hash and one
    time for each message and drops them after 72 hours of received messages, so it does not grow with the
    table. Messages are dealt out to a fixed number of shares, as Python takes far longer to be called for
    each message than to compare many at once.
    """
    messages = read_messages(spark, landing, max_files_per_trigger).withWatermark("received_at", _SLACK)
    # Hashes skip NULLs, so each value comes with whether it is one.
    same = [value for c in messages.columns if c != "received_at" for value in (F.col(c).isNull(), F.col(c))]
    marked = messages.withColumns(
        {m: F.xxhash64(F.lit(i), *same) for i, m in enumerate(_MARKS)} | {"micros": F.unix_micros("received_at")}
    )
    shares = marked.withColumn("share", F.pmod(_MARKS[0], F.lit(_SHARES)))
    kept = shares.groupBy("share").applyInPandasWithState(
        _unrepeated, MESSAGE_SCHEMA, "remembered binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = kept.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


SILENCES_SQL = """
WITH told AS (
    SELECT DISTINCT airport, occurred_at AS since FROM tower_log WHERE airport IS NOT NULL AND occurred_at IS NOT NULL
), gaps AS (
    SELECT airport, since, LEAD(since) OVER (PARTITION BY airport ORDER BY since) AS again, (SELECT MAX(since) FROM told) AS latest
    FROM told
)
SELECT airport, since AS silent_since, again AS heard_again_at
FROM gaps WHERE epoch_us(COALESCE(again, latest)) - epoch_us(since) > 86400000000
"""
