"""Which state a listing stands in, by its position and the states' mapped outlines.

The map is cut into cells. Of each state, a cell knows whether its centre is inside and which edges of
the outline pass through it; most cells have none. A position is on the same side as the centre of its
cell if the line between the two crosses an even number of these edges. The cells are a small table
that is joined to the listings, which are neither shuffled nor multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.25

_RING = "ARRAY<ARRAY<DOUBLE>>"
# Wider than any rounding of where an edge enters a cell.
_MARGIN = 1e-6


def _cell(degrees: Column, most: float) -> Column:
    """The number of the row or column; what lies beyond the map belongs to the outermost ones."""
    return F.floor(F.least(F.greatest(degrees, F.lit(-most)), F.lit(most)) / CELL_DEGREES)


def _row(latitude: Column) -> Column:
    return _cell(latitude, 90.0)


def _column(longitude: Column) -> Column:
    return _cell(longitude, 180.0)


def _centre(cell: Column) -> Column:
    return (cell + 0.5) * CELL_DEGREES


def _edges(ring: Column) -> Column:
    """From each corner to the next; the last is followed by the first, which closes open rings."""

    def edge(corner: Column, i: Column) -> Column:
        following = F.element_at(ring, (i + 1) % F.size(ring) + 1)
        return F.struct(
            F.get(corner, F.lit(0)).alias("x1"),
            F.get(corner, F.lit(1)).alias("y1"),
            F.get(following, F.lit(0)).alias("x2"),
            F.get(following, F.lit(1)).alias("y2"),
        )

    return F.transform(ring, edge)


def _state_edges(states: DataFrame) -> DataFrame:
    """(state_code, x1, y1, x2, y2) for every edge; a state without a readable outline has none."""
    kind = F.get_json_object("geo_shape", "$.type")
    polygon = F.from_json("geo_shape", f"coordinates ARRAY<{_RING}>")["coordinates"]
    polygons = F.from_json("geo_shape", f"coordinates ARRAY<ARRAY<{_RING}>>")["coordinates"]
    rings = F.when(kind == "Polygon", polygon).when(kind == "MultiPolygon", F.flatten(polygons))
    edges = states.select("state_code", F.explode(F.flatten(F.transform(rings, _edges))).alias("edge")).select("state_code", "edge.*")
    return edges.dropna()


def outline_cells(states: DataFrame) -> DataFrame:
    """(row, column, outlines): for each cell the states in it, with ``centre`` (is it inside?) and ``edges``.

    ``geo_shape`` is GeoJSON text, a Polygon or a MultiPolygon.
    """
    edges = _state_edges(states)
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    by_row = edges.withColumn("row", F.explode(F.sequence(_row(low - _MARGIN), _row(high + _MARGIN))))

    def x_at(y: Column) -> Column:
        return F.col("x1") + F.coalesce(F.try_divide((y - F.col("y1")) * (F.col("x2") - F.col("x1")), F.col("y2") - F.col("y1")), F.lit(0.0))

    # Where the edge is while it is in the row; a level edge is there from end to end.
    level = F.col("y1") == F.col("y2")
    top_row, bottom_row = F.col("row") >= _row(F.lit(90.0)), F.col("row") <= _row(F.lit(-90.0))
    enters = F.when(bottom_row, low).otherwise(F.greatest(low, F.col("row") * CELL_DEGREES))
    leaves = F.when(top_row, high).otherwise(F.least(high, (F.col("row") + 1) * CELL_DEGREES))
    ends = [F.when(level, F.col("x1")).otherwise(x_at(enters)), F.when(level, F.col("x2")).otherwise(x_at(leaves))]
    columns = F.sequence(_column(F.least(*ends) - _MARGIN), _column(F.greatest(*ends) + _MARGIN))
    edge = F.struct("x1", "y1", "x2", "y2")
    crossed = by_row.select("state_code", "row", F.explode(columns).alias("column"), edge.alias("edge"))
    crossed = crossed.groupBy("state_code", "row", "column").agg(F.collect_list("edge").alias("edges"))

    # A centre is inside if the edges cross its latitude an odd number of times to the east of it.
    middle = _centre(F.col("row"))
    at_middle = by_row.where((F.col("y1") > middle) != (F.col("y2") > middle)).select("state_code", "row", x_at(middle).alias("x"))
    crossings = at_middle.groupBy("state_code", "row").agg(F.collect_list("x").alias("xs"))
    spanned = crossings.withColumn("column", F.explode(F.sequence(_column(F.array_min("xs")), _column(F.array_max("xs")))))
    odd = F.size(F.filter("xs", lambda x: x > _centre(F.col("column")))) % 2 == 1
    inside = spanned.where(odd).select("state_code", "row", "column", F.lit(True).alias("centre"))

    cells = inside.join(crossed, ["state_code", "row", "column"], "full")
    outline = F.struct("state_code", F.coalesce("centre", F.lit(False)).alias("centre"), F.coalesce("edges", F.array().cast(crossed.schema["edges"].dataType)).alias("edges"))
    return cells.groupBy("row", "column").agg(F.collect_list(outline).alias("outlines"))


def locate_listings(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Each listing with the state that its position lies in, whatever state it claims.

    Of several states, the one with the smallest code is taken; NULL if there is none or a coordinate is missing.
    """
    x, y = F.col("location_longitude"), F.col("location_latitude")
    centre_x, centre_y = _centre(F.col("column")), _centre(F.col("row"))

    def left_of(from_x: Column, from_y: Column, to_x: Column, to_y: Column, at_x: Column, at_y: Column) -> Column:
        return (to_x - from_x) * (at_y - from_y) - (to_y - from_y) * (at_x - from_x) > 0

    def between(e: Column) -> Column:
        ends_apart = left_of(x, y, centre_x, centre_y, e["x1"], e["y1"]) != left_of(x, y, centre_x, centre_y, e["x2"], e["y2"])
        edge = (e["x1"], e["y1"], e["x2"], e["y2"])
        return ends_apart & (left_of(*edge, x, y) != left_of(*edge, centre_x, centre_y))

    def around(state: Column) -> Column:
        return state["centre"] != (F.size(F.filter(state["edges"], between)) % 2 == 1)

    copied = ["owner_id", "location_state", "location_latitude", "location_longitude"]
    placed = listings.select(*copied, _row(y).alias("row"), _column(x).alias("column"))
    located = F.array_min(F.transform(F.filter("outlines", around), lambda state: state["state_code"]))
    return placed.join(outline_cells(states), ["row", "column"], "left").select(*copied, located.alias("located_state"))
