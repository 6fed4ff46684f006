"""IP geolocation from the logged responses of a geolocation service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from routehealth.functions import json_text
from routehealth.functions.text import trimmed
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import skew_join
from routehealth.schemas import LOCATION_FIELDS

# JSON keys of a service response, in the same order as LOCATION_FIELDS.
GEO_RESPONSE_KEYS = ("country", "region", "city", "lon", "lat", "isp", "org")
GEO_BODY_SCHEMA = StructType(
    [
        StructField(json_text.json_field_name(key), StringType())
        for key in GEO_RESPONSE_KEYS
    ]
)


def get_latest_locations(responses: DataFrame) -> DataFrame:
    """Return one row per IP address from its latest response, even if only an older one is valid.

    ``located`` requires a JSON object in which all seven values are strings or numbers.
    Otherwise all seven location fields are empty.
    """
    latest_responses = (
        responses.groupBy("ip")
        .agg(F.max(F.struct("fetched_at", "body")).alias("latest"))
        .select("ip", "latest.*")
    )
    parsed_body = json_text.parse_json_object(
        F.col("body"), GEO_BODY_SCHEMA, numbers_as_text=True
    )
    values = [
        json_text.extract_text_value(F.col("answer")[name])
        for name in GEO_BODY_SCHEMA.names
    ]
    is_located = F.col("located")
    return (
        with_pushdown_barrier(latest_responses, answer=parsed_body)
        .withColumn("values", F.array_compact(F.array(*values)))
        .withColumn("located", F.size("values") == len(GEO_RESPONSE_KEYS))
        .select(
            "ip",
            "fetched_at",
            "located",
            *[
                F.when(is_located, trimmed(F.get("values", index)))
                .otherwise("")
                .alias(name)
                for index, name in enumerate(LOCATION_FIELDS)
            ],
        )
    )


def enrich_geo(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join the location fields on ``ip``: empty for an unmatched IP, null for a null one."""
    joined = skew_join(df, locations.select("ip", *LOCATION_FIELDS), "ip", "left")
    default_value = F.when(F.isnotnull("ip"), "")
    return joined.withColumns(
        {name: F.coalesce(name, default_value) for name in LOCATION_FIELDS}
    )
