"""Validate, decode and encode API response payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.functions import json_text
from forecastlake.functions.naming import snapshot_name
from forecastlake.operators.evaluation import with_column_once
from forecastlake.operators.ranking import deduplicate_by_key, first_per_group
from forecastlake.schemas import PRUNED_DOCUMENT_TYPE

_TEXT_FIELDS_SCHEMA = """city STRUCT<name: VARIANT>,
    list ARRAY<STRUCT<weather: ARRAY<STRUCT<description: VARIANT>>>>"""


def has_success_status() -> Column:
    """Check whether a request returned an HTTP status below 400. Never null."""
    return F.expr("status IS NOT NULL AND status < 400")


def is_usable() -> Column:
    """Check whether a request succeeded and returned a non-empty JSON object. Never null."""
    return (
        has_success_status()
        & json_text.starts_with_json_member("body")
        & json_text.is_json_object("body")
    )


def filter_usable_payloads(payloads: DataFrame) -> DataFrame:
    """Keep successful responses whose body is a non-empty JSON object."""
    return payloads.filter(is_usable())


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``, assuming its rows are identical.

    Drop unneeded bodies before calling this.
    """
    return first_per_group(df, ["request_id"], ["request_id"])


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Like `deduplicate_requests`, but for rows with bodies: only duplicates are shuffled."""
    return deduplicate_by_key(payloads, "request_id", ["request_id"])


def with_snapshot_name(payloads: DataFrame) -> DataFrame:
    """Add the ``snapshot_name`` under which each response would be stored."""
    return payloads.withColumn(
        "snapshot_name", snapshot_name("city_query", "fetched_at")
    )


def _extract_text_fields(document: Column) -> Column:
    """Return all weather descriptions and the city name as one array."""
    descriptions = F.flatten(F.array_compact(document["list"]["weather"]))[
        "description"
    ]
    return F.array_append(F.coalesce(descriptions, F.array()), document["city"]["name"])


def _has_valid_string_types(document: Column) -> Column:
    """Check that the text fields of ``document`` were JSON strings or null in the raw ``body``.

    Spark coerces any JSON value to STRING using its raw text. In the rare case that a field starts
    like another JSON type, the body is parsed again with VARIANT fields to preserve the types.
    """
    lines = F.concat_ws("\n", F.lit(""), _extract_text_fields(document))
    is_ambiguous = lines.rlike(r"\n([-\d\[{]|true|false)")
    variant_fields = _extract_text_fields(F.from_json("body", _TEXT_FIELDS_SCHEMA))
    all_strings = F.forall(
        variant_fields,
        lambda field: field.isNull()
        | F.schema_of_variant(field).isin("STRING", "VOID"),
    )
    return F.when(is_ambiguous, all_strings).otherwise(True)


def decode_documents(
    df: DataFrame, document_type: str = PRUNED_DOCUMENT_TYPE
) -> DataFrame:
    """Parse each ``body`` once, adding its ``city`` and ``list`` and a ``corrupt`` flag.

    A body is corrupt if it is not a single JSON object or if a field used downstream has the wrong
    type. All its parsed fields are then null, because a partially parsed document would load as if
    it were complete.

    ``document_type`` may have extra fields, which are null on a type mismatch. Only bodies that do
    not match it are parsed again, to check whether the mismatch is in a field used downstream.
    """
    schema_matches = json_text.matches_schema(F.col("_parsed"), "body")
    if document_type != PRUNED_DOCUMENT_TYPE:
        schema_matches |= json_text.matches_schema(
            json_text.parse_checked("body", PRUNED_DOCUMENT_TYPE), "body"
        )
    document = json_text.parsed_object(F.col("_parsed"))
    valid_document = F.when(
        schema_matches & _has_valid_string_types(document), document
    )
    return (
        df.transform(
            with_column_once, "_parsed", json_text.parse_checked("body", document_type)
        )
        .transform(with_column_once, "_document", valid_document)
        .select(*df.columns, F.isnull("_document").alias("corrupt"), "_document.*")
    )


def encode_documents(snapshots: DataFrame, pretty: bool = True) -> DataFrame:
    """Serialize each snapshot's ``city`` and ``list`` to a JSON document in ``body``."""
    return snapshots.withColumn(
        "body", json_text.to_json_document(F.struct("city", "list"), pretty)
    )


def classify_corrupt_body() -> Column:
    """Return 'wrong_type' for a JSON object, 'empty' for any other JSON value, else 'not_json'."""
    return (
        F.when(json_text.is_json_object("body"), "wrong_type")
        .when(json_text.is_json("body"), "empty")
        .otherwise("not_json")
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Decode each response and add ``verdict``: 'ok', or the first reason it yields no rows.

    Only corrupt bodies are parsed a second time, to classify the error.
    """
    verdict = (
        F.when(F.isnull("status"), "no_response")
        .when(~has_success_status(), "http_error")
        .when(F.col("corrupt"), classify_corrupt_body())
        .when(F.array_size("list") > 0, "ok")
        .when(json_text.starts_with_json_member("body"), "no_entries")
        .otherwise("empty")
    )
    return decode_documents(payloads).withColumn("verdict", verdict)
