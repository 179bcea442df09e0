"""Populate the envelope lake from the request log or a document lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.json_text import is_json_object
from forecastlake.jobs.counting import require_equal
from forecastlake.sources.envelope_lake import EnvelopeLake


def compact_lake(
    documents: DataFrame, lake: EnvelopeLake, rejects_path: str
) -> DataFrame:
    """Copy a document lake's snapshots into an envelope lake and return the rejected objects.

    The list of rejects is also written to ``rejects_path``. Raises unless the written and rejected
    counts add up to the source count. The source lake is not modified.
    """
    reason = F.when(F.isnull("city_key"), "other_name").when(
        ~is_json_object("body"), "not_json"
    )
    validated = documents.withColumn("reason", reason)
    lake.add(
        validated.filter("reason IS NULL").selectExpr(
            "*", "city_key AS city_query", "bigint(NULL) AS request_id"
        )
    )
    invalid = validated.filter("reason IS NOT NULL").drop("body", "city_key")
    invalid.hint("rebalance").write.parquet(rejects_path)
    rejects = lake.spark.read.schema(invalid.schema).parquet(rejects_path)

    names = documents.select("snapshot_name")
    written = names.join(lake.envelopes(), "snapshot_name", "left_semi")
    require_equal(
        "objects written or left out", written.count() + rejects.count(), names.count()
    )
    return rejects
