"""Column names and declared schemas of the traffic tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Approach direction, vehicle class and turn of the 36 vehicle movement
# columns, named {direction}_{class}_{turn}; the classes vary slowest.
DIRECTIONS = ("sb", "nb", "wb", "eb")
VEHICLE_CLASSES = ("cars", "truck", "bus")
TURNS = ("r", "t", "l")
VEHICLE_COLUMNS = tuple(
    f"{d}_{v}_{t}" for v in VEHICLE_CLASSES for d in DIRECTIONS for t in TURNS
)

# Crossing sides and modes of the 12 non-vehicle columns, named {side}_{mode}.
CROSSING_SIDES = ("nx", "sx", "ex", "wx")
CROSSING_MODES = ("peds", "bike", "other")
CROSSING_COLUMNS = tuple(f"{s}_{m}" for m in CROSSING_MODES for s in CROSSING_SIDES)

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# One survey of an intersection on a date.
COUNT_METADATA_SCHEMA = _struct(
    [
        ("_id", L),
        ("count_id", L),
        ("count_date", S),
        ("location_id", L),
        ("location", S),
        ("lng", D),
        ("lat", D),
        ("centreline_type", L),
        ("centreline_id", L),
        ("px", D),
    ]
)

# One intersection with the date it was last surveyed.
LOCATIONS_SCHEMA = _struct(
    [
        ("_id", L),
        ("location_id", L),
        ("location", S),
        ("lng", D),
        ("lat", D),
        ("centreline_type", L),
        ("centreline_id", L),
        ("px", D),
        ("latest_count_date", S),
    ]
)

# One survey interval at one intersection: the ten survey columns, the
# interval bounds as raw text, 36 vehicle and 12 crossing counts.
RAW_DATA_SCHEMA = T.StructType(
    list(COUNT_METADATA_SCHEMA.fields)
    + [T.StructField("time_start", S, True), T.StructField("time_end", S, True)]
    + [T.StructField(c, L, True) for c in VEHICLE_COLUMNS + CROSSING_COLUMNS]
)

# One camera-day of the long daily camera table.
CAM_COUNTS_SCHEMA = _struct(
    [
        ("cam_id", S),
        ("lat", D),
        ("lon", D),
        ("cam_road", S),
        ("count_date", T.DateType()),
        ("count_num", L),
    ]
)

# Descriptive columns of the wide camera file; every other column is a day.
CAMERA_WIDE_IDS = ("WKT", "traffic_source", "traffic_camera", "camera_road")

DECLARED_SCHEMAS = {
    "count_metadata": COUNT_METADATA_SCHEMA,
    "counts": COUNT_METADATA_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "raw_data": RAW_DATA_SCHEMA,
    "cam_counts": CAM_COUNTS_SCHEMA,
}

# Every table of the project, in the order reports list them.
TRAFFIC_TABLES = (
    "raw_data",
    "count_metadata",
    "metadata_updates",
    "locations",
    "camera_wide",
    "cam_counts",
    "sensor_edges",
    "model_weights",
    "training_logs",
)
