"""Listing, parsing, serialization and schema inference for raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import fetch_date
from forecastlake.operators.entries import HAS_FORECAST_TIME
from forecastlake.operators.json_paths import count_paths, outline
from forecastlake.operators.payloads import (
    decode_documents,
    deduplicate_payloads,
    deduplicate_requests,
    encode_documents,
    has_success_status,
    with_snapshot_name,
)
from forecastlake.operators.ranking import latest_snapshot
from forecastlake.operators.skew import lookup_join
from forecastlake.session import checkpoint
from forecastlake.sources.document_lake import newest_name


def list_snapshots(lake: DataFrame) -> DataFrame:
    """List every object with its size, flagging the latest overall and the latest per city.

    An empty lake is an error. The join key is the unique snapshot name rather than the city.
    """
    listing = lake.select("snapshot_name", "fetched_at", "size_bytes", "city_key")
    latest_per_city = latest_snapshot(
        listing.filter("city_key IS NOT NULL"), per=["city_key"]
    )
    latest_flags = latest_per_city.selectExpr("snapshot_name", "true AS mark")
    return listing.join(latest_flags, "snapshot_name", "left").select(
        *listing.columns,
        (F.col("snapshot_name") == newest_name(lake)).alias("is_newest"),
        F.isnotnull("mark").alias("is_newest_for_city"),
    )


def scan_snapshots(lake: DataFrame) -> DataFrame:
    """Decode every object and return its city and time range, or flag it as corrupt."""
    return decode_documents(lake).selectExpr(
        "snapshot_name",
        "fetched_at",
        "corrupt",
        "city.name AS city_name",
        "IF(corrupt, NULL, coalesce(array_size(list), 0)) AS entries",
        "array_min(list.dt) AS first_dt",
        "array_max(list.dt) AS last_dt",
    )


def superseded_lake_objects(lake: DataFrame) -> DataFrame:
    """Find snapshots eligible for expiry when retaining one valid snapshot per city and UTC day.

    The retained snapshot, named in ``superseded_by``, is the day's latest with a forecast time,
    so a corrupt or empty file never supersedes a valid one. Nothing is deleted here.
    """
    group_keys = ["city_key", "fetch_date"]
    objects = checkpoint(
        decode_documents(lake.filter("city_key IS NOT NULL")).select(
            "snapshot_name",
            "fetched_at",
            "size_bytes",
            "city_key",
            fetch_date().alias("fetch_date"),
            F.expr(HAS_FORECAST_TIME).alias("good"),
        )
    )
    retained_snapshots = latest_snapshot(
        objects.filter("good"), per=group_keys
    ).selectExpr(
        *group_keys, "snapshot_name AS superseded_by", "fetched_at AS superseded_at"
    )
    return (
        lookup_join(objects, retained_snapshots, group_keys)
        .filter("(fetched_at, snapshot_name) < (superseded_at, superseded_by)")
        .select(
            "snapshot_name", "fetched_at", "size_bytes", "city_key", "superseded_by"
        )
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Decode each successful response into a typed snapshot, or flag it as corrupt."""
    responses = with_snapshot_name(
        deduplicate_payloads(payloads.filter(has_success_status()))
    )
    columns = ["request_id", "snapshot_name", "corrupt", "city", "list"]
    return decode_documents(responses).select(*columns)


def serialize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Encode each archived snapshot as an indented JSON document, preserving nulls."""
    encoded = encode_documents(snapshots)
    return encoded.selectExpr("snapshot_name", "body", "array_size(list) AS entries")


def infer_document_schema(lake: DataFrame) -> DataFrame:
    """Infer a type for every JSON path in the lake's documents, including unused fields.

    A mix of 'long' and 'double' widens to 'double'. Any other mix is a conflict and falls back to
    'string'. Paths that are always null also default to 'string'.
    """
    path_counts = count_paths(lake.select(outline("body").alias("outline")))
    observed_types = path_counts.groupBy("path").agg(
        F.expr("array_except(flatten(collect_set(kinds)), array('null')) AS kinds"),
        F.expr("sum(IF(kinds = array('null'), 0, documents)) AS documents"),
    )
    is_mixed_numeric = "sort_array(kinds) = array('double', 'long')"
    return observed_types.selectExpr(
        "path",
        f"""CASE WHEN array_size(kinds) = 1 THEN kinds[0] WHEN {is_mixed_numeric} THEN 'double'
            ELSE 'string' END AS inferred_type""",
        f"array_size(kinds) > 1 AND NOT {is_mixed_numeric} AS conflict",
        "documents",
    )


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Report when each path and JSON type pair was first and last seen in usable API responses.

    A pair is flagged as ``appeared`` if first seen after the log's first date, and as ``vanished``
    if last seen before the log's last date.
    """
    payload_outlines = payloads.filter(has_success_status()).select(
        "request_id", fetch_date().alias("fetch_date"), outline("body").alias("outline")
    )
    json_type = """explode(array_distinct(transform(kinds, kind -> CASE
        WHEN kind IN ('long', 'double') THEN 'number' WHEN kind = 'struct' THEN 'object'
        ELSE kind END)))"""
    date_ranges = checkpoint(
        count_paths(deduplicate_requests(payload_outlines), per=["fetch_date"])
        .withColumn("json_type", F.expr(json_type))
        .groupBy("path", "json_type")
        .agg(
            F.sum("documents").alias("payload_count"),
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
        )
    )
    return date_ranges.select(
        "*",
        (F.col("first_date") > date_ranges.select(F.min("first_date")).scalar()).alias(
            "appeared"
        ),
        (F.col("last_date") < date_ranges.select(F.max("last_date")).scalar()).alias(
            "vanished"
        ),
    )
