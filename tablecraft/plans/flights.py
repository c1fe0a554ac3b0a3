"""Whole flights from the messages of control towers: matching, punctuality and connections.

Each end of a flight sends its own message. Matching pairs them in one sorted pass; the reports
work on the flights that it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import month_start
from tablecraft.functions.dates import utc_date
from tablecraft.plans.aviation import LANDING, TAKE_OFF

LONGEST_FLIGHT_HOURS = 24
CHANGE_MINUTES = 45
LATE_MINUTES = 15

# In microseconds: exact times, then hours and eight times as much each time. The last one covers all time.
PART_LENGTHS = [1, *(3_600_000_000 * 8**k for k in range(6)), 2**62]


def _minutes(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60e6


def match_flights(log: DataFrame) -> DataFrame:
    """One row per take-off, with its landing at the other end if one is known.

    A landing belongs to the last take-off of its flight number and route before it, by 24 hours at
    most and with no other landing between. Messages sent again count once; messages without type,
    flight number, airport, other end or time don't count. Delays are minutes after the due time.
    """
    events = log.where(F.col("movement_type").isin(TAKE_OFF, LANDING)).dropna(
        subset=["flight_number", "airport", "other_airport", "occurred_at"]
    )
    off = F.col("movement_type") == TAKE_OFF
    moments = events.groupBy(
        "flight_number",
        F.when(off, F.col("airport")).otherwise(F.col("other_airport")).alias("origin"),
        F.when(off, F.col("other_airport")).otherwise(F.col("airport")).alias("destination"),
        "occurred_at",
    ).agg(
        F.bool_or(off).alias("took_off"),
        F.bool_or(~off).alias("landed"),
        F.min(F.when(off, F.col("scheduled_at"))).alias("off_due"),
        F.min(F.when(~off, F.col("scheduled_at"))).alias("landing_due"),
    )
    # The next moment may be on the next day, so each day also gets the moments of the day after it.
    # A flight number that flies all year is sorted in as many parts as it has days.
    day = utc_date("occurred_at")
    dealt = moments.withColumn("day", F.explode(F.array(day, F.date_sub(day, 1))))
    ordered = Window.partitionBy("flight_number", "origin", "destination", "day").orderBy("occurred_at")
    following = F.lead(F.struct("occurred_at", "landed", "landing_due")).over(ordered)
    pairs = dealt.withColumn("next", following).where(F.col("took_off") & (utc_date("occurred_at") == F.col("day")))
    in_time = F.unix_micros("next.occurred_at") - F.unix_micros("occurred_at") <= LONGEST_FLIGHT_HOURS * 3_600_000_000
    flights = pairs.withColumn("next", F.when(F.col("next.landed") & in_time, F.col("next")))
    return flights.select(
        "flight_number",
        "origin",
        "destination",
        F.col("occurred_at").alias("took_off_at"),
        F.col("next.occurred_at").alias("landed_at"),
        _minutes(F.col("off_due"), F.col("occurred_at")).alias("departure_delay"),
        _minutes(F.col("next.landing_due"), F.col("next.occurred_at")).alias("arrival_delay"),
    )


def route_punctuality(flights: DataFrame) -> DataFrame:
    """Per directed route and month: flights with both delays known, the share over 15 minutes late, mean delays."""
    known = flights.where("departure_delay is not null and arrival_delay is not null")
    return known.groupBy("origin", "destination", month_start(utc_date("took_off_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("arrival_delay") > LATE_MINUTES).cast("double")).alias("late_share"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
    )


def _in_parts(moves: DataFrame) -> DataFrame:
    """Each row once per length of PART_LENGTHS: the ``part`` of time that ``at`` lies in, and the ``block`` of parts around it."""
    places = [
        F.struct(F.lit(level).alias("level"), F.expr(f"at div {length}").alias("part"), F.expr(f"at div {around}").alias("block"))
        for level, (length, around) in enumerate(zip(PART_LENGTHS, PART_LENGTHS[1:]))
    ]
    return moves.select("*", F.inline(F.array(*places)))


def fastest_connections(flights: DataFrame) -> DataFrame:
    """The shortest journey with one change per pair of airports, next to the fastest direct flight.

    Time is cut into hours, blocks of eight hours, blocks of eight of those, and so on. A change lies within
    one hour, where its flights are compared by their exact times, or between two parts of exactly one
    block. For the latter only the last start from each airport counts among the arrivals of a part, and only the
    first landing at each airport among its departures. So arrivals aren't copied for each airport served from
    there, and the traffic of a hub is spread over its hours and blocks.
    """
    flown = flights.where("took_off_at is not null and landed_at is not null and origin <> destination").select(
        "origin", "destination", F.unix_micros("took_off_at").alias("off"), F.unix_micros("landed_at").alias("on")
    )
    # The last moment at which an onward flight leaves too early.
    missed = F.col("on") + CHANGE_MINUTES * 60_000_000 - 1
    arrivals = flown.select(F.col("origin").alias("from"), F.col("destination").alias("via"), missed.alias("at"), F.col("off").alias("start"))
    onward = flown.select(F.col("origin").alias("via"), F.col("destination").alias("to"), F.col("off").alias("at"), F.col("on").alias("end"))

    starts = _in_parts(arrivals).groupBy("from", "via", "level", "block", "part").agg(F.max("start").alias("start"))
    ends = _in_parts(onward).groupBy("via", "to", "level", "block", F.col("part").alias("later_part")).agg(F.min("end").alias("end"))
    journeys = starts.join(ends, ["via", "level", "block"]).where("part < later_part and from <> to")
    # Lengths are compared per change first, because a minimum of numbers needs no sorting.
    changes = journeys.groupBy(F.col("from").alias("origin"), "via", F.col("to").alias("destination")).agg(
        F.min(F.col("end") - F.col("start")).alias("length")
    )
    best = changes.groupBy("origin", "destination").agg(F.min(F.struct("length", "via")).alias("best"))
    direct = flown.groupBy("origin", "destination").agg((F.min(F.col("on") - F.col("off")) / 60e6).alias("direct_minutes"))
    return best.join(direct, ["origin", "destination"], "left").select(
        "origin", "destination", (F.col("best.length") / 60e6).alias("minutes"), "best.via", "direct_minutes"
    )


MATCH_FLIGHTS_SQL = """
WITH events AS (
    SELECT flight_number, movement_type = 'Despegue' AS off,
           CASE WHEN movement_type = 'Despegue' THEN airport ELSE other_airport END AS origin,
           CASE WHEN movement_type = 'Despegue' THEN other_airport ELSE airport END AS destination,
           occurred_at AS at, MIN(scheduled_at) AS due
    FROM tower_log
    WHERE movement_type IN ('Despegue', 'Aterrizaje') AND flight_number IS NOT NULL
      AND airport IS NOT NULL AND other_airport IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT t.*, (
        SELECT MIN(l.at) FROM events l
        WHERE l.flight_number = t.flight_number AND l.origin = t.origin AND l.destination = t.destination AND l.at > t.at
    ) AS next_at
    FROM events t WHERE t.off
)
SELECT m.flight_number, m.origin, m.destination, m.at AS took_off_at, l.at AS landed_at,
       (epoch_us(m.at) - epoch_us(m.due)) / 60e6 AS departure_delay, (epoch_us(l.at) - epoch_us(l.due)) / 60e6 AS arrival_delay
FROM matched m
LEFT JOIN events l ON NOT l.off AND l.flight_number = m.flight_number AND l.origin = m.origin AND l.destination = m.destination
  AND l.at = m.next_at AND epoch_us(l.at) - epoch_us(m.at) <= 86400000000
"""

ROUTE_PUNCTUALITY_SQL = f"""
SELECT origin, destination, CAST(date_trunc('month', took_off_at) AS DATE) AS month, COUNT(*) AS flights,
       AVG(CASE WHEN arrival_delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share,
       AVG(departure_delay) AS mean_departure_delay, AVG(arrival_delay) AS mean_arrival_delay
FROM ({MATCH_FLIGHTS_SQL}) WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL
"""

FASTEST_CONNECTIONS_SQL = f"""
WITH f AS (
    SELECT origin, destination, epoch_us(took_off_at) AS off, epoch_us(landed_at) AS on_
    FROM ({MATCH_FLIGHTS_SQL}) WHERE landed_at IS NOT NULL
), direct AS (SELECT origin, destination, MIN(on_ - off) / 60e6 AS direct_minutes FROM f GROUP BY ALL
), best AS (
    SELECT a.origin, b.destination, MIN({{'length': b.on_ - a.off, 'via': a.destination}}) AS best
    FROM f a JOIN f b ON b.origin = a.destination AND b.off >= a.on_ + 2700000000
    WHERE a.origin <> a.destination AND b.origin <> b.destination AND a.origin <> b.destination
    GROUP BY a.origin, b.destination
)
SELECT origin, destination, best.length / 60e6 AS minutes, best.via AS via, direct_minutes
FROM best LEFT JOIN direct USING (origin, destination)
"""
