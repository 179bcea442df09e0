"""Fetch reliability reports built from the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import fetch_date, hours_between
from forecastlake.operators.payloads import is_usable, filter_usable_payloads
from forecastlake.operators.timeline import Timeline, TimelineSteps
from forecastlake.session import checkpoint

_REQUEST_COLUMNS = ("request_id", "city_query", "fetched_at")
_ORDER_KEY = "struct(fetched_at, request_id)"


def _apply_request_timeline(requests: DataFrame, steps: TimelineSteps) -> DataFrame:
    """Apply ``steps`` to each city's distinct requests, checkpointed to avoid rereading bodies."""
    timeline = Timeline(["city_query"], ["fetched_at", "request_id"])
    return timeline.run(checkpoint(requests.distinct()), steps)


def location_fetch_coverage(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Report each listed city's dates without a usable fetch and the hours since its last one.

    A fetch is expected on every day the log covers, starting on the day the city was added.
    """
    log_period = payloads.selectExpr(
        "struct(min(fetched_at) AS first, max(fetched_at) AS last)"
    )
    successes = (
        filter_usable_payloads(payloads)
        .groupBy("city_query")
        .agg(
            F.collect_set(fetch_date()).alias("served"),
            F.max("fetched_at").alias("last_success"),
        )
    )
    start_date = "date(greatest(listed_at, period.first))"
    end_date = "date(period.last)"
    expected_dates = (
        f"IF({start_date} <= {end_date}, sequence({start_date}, {end_date}), array())"
    )
    return (
        locations.filter("city_query IS NOT NULL")
        .groupBy("city_query")
        .agg(F.min("added_at").alias("listed_at"))
        .join(successes, "city_query", "left")
        .withColumn("period", log_period.scalar())
        .withColumn("due", F.expr(expected_dates))
        .select(
            "city_query",
            F.array_size("due").alias("due_days"),
            F.expr("array_except(due, coalesce(served, array())) AS missed_dates"),
            "last_success",
            hours_between("last_success", "period.last").alias("hours_stale"),
        )
    )


def request_rate_peaks(payloads: DataFrame) -> DataFrame:
    """Report each day's request count, busiest minute and throttled (HTTP 429) request count.

    Use these metrics to choose an API quota and the extract job's rate limit.
    """
    requests = payloads.select("request_id", "fetched_at", "status").distinct()
    counts_per_minute = requests.groupBy(F.window("fetched_at", "1 minute")).agg(
        F.count("*").alias("sent"), F.expr("count_if(status = 429) AS refused")
    )
    return counts_per_minute.groupBy(
        fetch_date("window.start").alias("fetch_date")
    ).agg(
        F.sum("sent").alias("requests"),
        F.sum("refused").alias("throttled"),
        F.expr("min_by(window.start, struct(-sent, window.start)) AS busiest_minute"),
        F.max("sent").alias("peak_requests"),
    )


def service_outages(payloads: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which most requested cities got no usable response.

    Outages indicate a problem with the service or API key, whereas failure streaks are specific
    to one city. Each city counts once per hour, so a heavily polled city can neither trigger nor
    mask an outage. In the worst hour, ``peak_cities`` out of ``asked`` cities got no usable
    response, which may be just one out of one. ``client_errors`` counts 4xx responses, which
    likely indicate a problem on our side.
    """
    requests = payloads.select(
        *_REQUEST_COLUMNS, "status", (~is_usable()).alias("failed")
    ).distinct()
    hourly_city_stats = requests.groupBy(
        F.window("fetched_at", "1 hour"), "city_query"
    ).agg(
        F.every("failed").alias("unserved"),
        F.count_if("failed").alias("failed_requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
    )
    error_totals = [
        F.sum(name).alias(name) for name in ("failed_requests", "client_errors")
    ]
    outage_hours = (
        hourly_city_stats.groupBy(F.col("window.start").alias("hour"))
        .agg(
            F.count("*").alias("asked"),
            F.count_if("unserved").alias("cities"),
            *error_totals,
        )
        .filter("2 * cities > asked")
    )
    # The session window processes only one row per outage hour, regardless of the city count.
    outages = outage_hours.groupBy(F.session_window("hour", "1 hour")).agg(
        F.max(F.struct("cities", "asked")).alias("worst"), *error_totals
    )
    return outages.select(
        F.col("session_window.start").alias("started_at"),
        F.col("session_window.end").alias("ended_at"),
        F.col("worst.cities").alias("peak_cities"),
        "worst.asked",
        "failed_requests",
        "client_errors",
    )


def fetch_failure_streaks(payloads: DataFrame) -> DataFrame:
    """Find each city's runs of failed requests, during which loads silently reuse a stale snapshot.

    Failures are grouped into streaks by the next successful request.
    """

    def with_recovery(requests: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.following(
            requests, "recovery", f"IF(usable, {_ORDER_KEY}, NULL)"
        )

    return (
        _apply_request_timeline(
            payloads.select(*_REQUEST_COLUMNS, is_usable().alias("usable")),
            with_recovery,
        )
        .filter("NOT usable")
        .groupBy("city_query", "recovery")
        .agg(
            F.expr(f"min({_ORDER_KEY}).request_id AS first_request_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        .selectExpr("* EXCEPT (recovery)", "recovery.fetched_at AS recovered_at")
    )


def unchanged_payloads(payloads: DataFrame) -> DataFrame:
    """Find fetches that repeat the city's previous response, and report when it last changed.

    Bodies are compared by the SHA-256 digest of their full text to avoid shuffling them.
    """

    def filter_unchanged(requests: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            requests.transform(timeline.previous, "before", "digest")
            .transform(
                timeline.previous,
                "change",
                f"IF(digest <=> before, NULL, {_ORDER_KEY})",
            )
            .filter("digest = before")
        )

    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    requests = filter_usable_payloads(payloads).select(*_REQUEST_COLUMNS, digest)
    return _apply_request_timeline(requests, filter_unchanged).selectExpr(
        *_REQUEST_COLUMNS,
        "change.request_id AS first_request_id",
        "change.fetched_at AS unchanged_since",
    )
