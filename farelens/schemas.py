"""Declared schemas of the itinerary and engagement tables, and a conformance check.

Every field is nullable and no key is enforced. Declaring schemas up front avoids an
inference scan over the whole input, which at terabyte scale costs a full extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEP = "||"
"""Separator of the per-segment lists inside one itinerary field."""

SEP_PATTERN = r"\|\|"
"""``SEP`` as a Java regular expression, for ``split``."""


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "array<int>": T.ArrayType(T.IntegerType()), "array<bigint>": T.ArrayType(T.LongType()),
    "array<string>": T.ArrayType(T.StringType()),
}


def _struct(fields: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."``; every field nullable."""
    pairs = [f.split() for f in fields.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


# The fifteen scalar columns every itinerary table starts with.
ITINERARY_SCALARS_DDL = (
    "legId string, searchDate string, flightDate string, startingAirport string, "
    "destinationAirport string, fareBasisCode string, travelDuration string, elapsedDays int, "
    "isBasicEconomy boolean, isRefundable boolean, isNonStop boolean, baseFare double, "
    "totalFare double, seatsRemaining int, totalTravelDistance int"
)

# Raw itineraries: fifteen scalars and twelve '||'-separated per-segment lists, all text.
RAW = _struct(
    ITINERARY_SCALARS_DDL + ", "
    "segmentsDepartureTimeEpochSeconds string, segmentsDepartureTimeRaw string, "
    "segmentsArrivalTimeEpochSeconds string, segmentsArrivalTimeRaw string, "
    "segmentsArrivalAirportCode string, segmentsDepartureAirportCode string, "
    "segmentsAirlineName string, segmentsAirlineCode string, segmentsEquipmentDescription string, "
    "segmentsDurationInSeconds string, segmentsDistance string, segmentsCabinCode string"
)

SEGMENT_TEXT_COLUMNS = [f.name for f in RAW.fields[15:]]

# Segmented itineraries: the per-segment lists as parallel arrays.
SEG = _struct(
    ITINERARY_SCALARS_DDL + ", "
    "durationInSecondsIntArray array<int>, distanceIntArray array<int>, "
    "segmentsCabinCodeArray array<string>, segmentsEquipmentDescriptionArray array<string>, "
    "segmentsAirlineCodeArray array<string>, segmentsAirlineNameArray array<string>, "
    "segmentsDepartureAirportCodeArray array<string>, segmentsArrivalAirportCodeArray array<string>, "
    "segmentsArrivalTimeRawArray array<string>, segmentsArrivalTimeEpochSecondsArray array<bigint>, "
    "segmentsDepartureTimeRawArray array<string>, segmentsDepartureTimeEpochSecondsArray array<bigint>"
)

# Normalized itineraries: one flat row, first-segment fields pulled out.
NORM = _struct(
    "legId string, searchDate string, flightDate string, startingAirport string, "
    "destinationAirport string, travelDuration string, elapsedDays int, isBasicEconomy boolean, "
    "isRefundable boolean, isNonStop boolean, baseFare double, totalFare double, "
    "seatsRemaining int, totalTravelDistance int, segmentsAirlineCode string, "
    "segmentsEquipmentDescription string, segmentsCabinCode string, "
    "segmentsDepartureTime string, segmentsArrivalTime string, AirlineName string, "
    "travelDurationSeconds bigint, DepartureAirportCode string, ArrivalAirportCode string, "
    "FareClass string, FareBasis string"
)

POSTS = _struct(
    "sid bigint, sid_profile bigint, post_id string, profile_id bigint, location_id bigint, "
    "cts date, post_type int, description string, numbr_likes int, number_comments int"
)

PROFILES = _struct(
    "sid bigint, profile_id bigint, profile_name string, firstname_lastname string, "
    "description string, following bigint, followers bigint, n_posts int, url string, "
    "cts date, is_business_account boolean"
)

MERGED = _struct(
    "profile_id bigint, sid_profile bigint, post_id string, location_id bigint, post_type int, "
    "numbr_likes int, number_comments int, profile_name string, firstname_lastname string, "
    "following bigint, followers bigint, n_posts int, url string, is_business_account boolean"
)

MERGED_FULL = _struct(
    "profile_id bigint, df_cts date, df_description string, df_sid bigint, sid_profile bigint, "
    "post_id string, location_id bigint, post_type int, numbr_likes int, number_comments int, "
    "profile_name string, firstname_lastname string, following bigint, followers bigint, "
    "n_posts int, url string, pf_cts date, pf_description string, is_business_account boolean"
)


class SchemaMismatch(ValueError):
    """Raised when a DataFrame cannot be conformed to a declared schema."""


# Source types that may be converted to each declared type without losing meaning.
_COMPATIBLE = {
    T.StringType: (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType,
                   T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.DecimalType, T.BooleanType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.BooleanType: (T.BooleanType,),
    T.DateType: (T.DateType, T.StringType, T.TimestampType, T.TimestampNTZType),
}


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    if source == target or isinstance(source, T.NullType):
        return True
    if isinstance(target, T.ArrayType):
        return isinstance(source, T.ArrayType) and _compatible(source.elementType, target.elementType)
    allowed = _COMPATIBLE.get(type(target), ())
    return isinstance(source, allowed)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, in its order and types.

    Every named field must exist (``DataFrame.to`` alone would fill it with NULL) and hold a
    type that converts to the declared one; otherwise ``SchemaMismatch`` is raised on the
    driver before any job runs. Conversions use try-casts, so a value that does not fit
    becomes NULL instead of failing the job. Text is no number and no flag. Extra columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    wrong = [f"{f.name} ({present[f.name].simpleString()} is not {f.dataType.simpleString()})"
             for f in schema.fields if not _compatible(present[f.name], f.dataType)]
    if wrong:
        raise SchemaMismatch(f"incompatible columns: {', '.join(wrong)}")
    if [f.name for f in df.schema.fields] == schema.fieldNames() and all(
            present[f.name] == f.dataType for f in schema.fields):
        return df
    cols = []
    for f in schema.fields:
        c = df[f.name]
        if present[f.name] != f.dataType:
            if isinstance(f.dataType, T.StringType) and isinstance(present[f.name], T.DateType):
                c = c.cast("string")
            else:
                c = c.try_cast(f.dataType)
            c = c.alias(f.name)
        # Unchanged columns pass through without an alias: an alias of every column would make
        # the optimizer copy each multi-column constraint once per alias it substitutes.
        cols.append(c)
    return df.select(*cols)
