"""Explicit schemas of the raw entity exports, so no read pays for inference
and a drifting file fails loudly instead of changing types silently."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()
SMAP = MapType(StringType(), StringType(), True)

RAW_SCHEMAS = {
    "business": _s(
        ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
        ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
        ("review_count", L), ("is_open", L), ("attributes", SMAP), ("categories", S),
        ("hours", SMAP),
    ),
    "review": _s(
        ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
        ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S),
    ),
    "reviewer": _s(
        ("user_id", S), ("name", S), ("review_count", L), ("member_since", S),
        ("useful", L), ("funny", L), ("cool", L), ("elite", S), ("friends", S),
        ("fans", L), ("average_stars", D), ("compliment_hot", L),
        ("compliment_writer", L), ("compliment_photos", L),
    ),
    "checkin": _s(("business_id", S), ("date", S)),
    "tip": _s(("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L)),
    "chat_log": _s(("conv_id", L), ("turn", I), ("role", S), ("text", S), ("logged_at", TimestampNTZType())),
    "weather": _s(
        ("station", S), ("name", S), ("date", S), ("tmax", S), ("tmin", S), ("prcp", S), ("awnd", S),
    ),
    "zip_income": _s(("line", S)),
    "site_notes": _s(
        ("full_address", S), ("location_type", S), ("external_context", S),
        ("access_signal", S), ("business_interpretation", S),
    ),
}

ENTITY_TABLES = ("business", "review", "reviewer", "checkin", "tip")
