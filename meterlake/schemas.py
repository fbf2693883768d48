"""Column names and types of the reading, meter and message tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the meter file header, in file order (28 fields).
METER_FILE_FIELDS = [
    "MeterId", "MeterName", "Type", "Unit", "RecordNumber", "RecordName",
    "DwellingType", "ConstructionYear", "RenovationYear", "Country",
    "PostalCode", "FloorSurface", "HouseholdSize", "HeatingOn", "CookingOn",
    "HotWaterOn", "EnergyPerformance", "EnergyRating", "Category",
    "EnergyEfficiency", "AuxiliaryHeatingOn", "Installations",
    "StreetAddress", "Email", "BusinessName", "FullName", "Multiplier",
    "ReadingType",
]

# Our column names for the same 28 meter fields, in the same order.
METER_COLUMNS = [
    "meter_id", "meter_name", "sensor_type", "unit", "record_number",
    "record_name", "dwelling_type", "construction_year", "renovation_year",
    "country", "postal_code", "floor_surface", "household_size",
    "heating_on", "cooking_on", "hot_water_on", "energy_performance",
    "energy_rating", "category", "energy_efficiency",
    "auxiliary_heating_on", "installations", "street_address", "email",
    "business_name", "full_name", "multiplier", "reading_type",
]

# The meter attributes copied onto each reading (all but the id).
ATTRIBUTE_COLUMNS = METER_COLUMNS[1:]

# Integer meter columns; an unparseable value becomes -1 ...
SENTINEL_INT_COLUMNS = [
    "floor_surface", "household_size", "energy_performance",
    "energy_rating", "multiplier",
]
# ... except the postal code, which becomes null.
NULLABLE_INT_COLUMNS = ["postal_code"]
INT_COLUMNS = set(SENTINEL_INT_COLUMNS + NULLABLE_INT_COLUMNS)

# The stored wide reading table: a reading plus the 28 meter fields.
WIDE_COLUMNS = ["datetime", "consumption"] + METER_COLUMNS
NARROW_COLUMNS = ["datetime", "consumption", "meter_id"]

# Header of exported wide CSV files (30 names).
WIDE_FILE_FIELDS = ["Datetime", "Consumption"] + METER_FILE_FIELDS
NARROW_FILE_FIELDS = ["Datetime", "Consumption", "MeterId"]


def _field_type(name: str) -> T.DataType:
    if name == "datetime":
        return T.TimestampType()
    if name == "consumption":
        return T.DoubleType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


WIDE_SCHEMA = T.StructType([T.StructField(c, _field_type(c)) for c in WIDE_COLUMNS])
NARROW_SCHEMA = T.StructType([T.StructField(c, _field_type(c)) for c in NARROW_COLUMNS])
METER_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _field_type(c)) for c in METER_COLUMNS]
)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

METER_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

READING_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])
