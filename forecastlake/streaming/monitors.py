"""Streaming monitors for service health, the warehouse table and forecast revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.functions.times import epoch_to_date
from forecastlake.functions.weather import is_finite
from forecastlake.operators.entries import keyed_entries
from forecastlake.operators.evaluation import distinct_dates
from forecastlake.operators.payloads import is_usable
from forecastlake.operators.ranking import first_per_group
from forecastlake.operators.skew import lookup_join
from forecastlake.operators.timeline import Timeline
from forecastlake.schemas import WEEK_COLUMN
from forecastlake.session import materialize
from forecastlake.sources.versioned_table import VersionedTable
from forecastlake.streaming.batches import (
    get_request_ledger,
    run_batches,
    process_new_requests,
)

OUTCOMES = ("no_response", "client_errors", "server_errors", "unusable", "usable")
RECOVERY_INTERVAL = "INTERVAL '1' HOUR"
ALERT_THRESHOLD_DEGREES = 5


def _classify_requests(payloads: DataFrame) -> DataFrame:
    """Label each request with one of `OUTCOMES` and drop its body."""
    outcome = (
        F.when(F.isnull("status"), "no_response")
        .when(F.expr("status >= 500"), "server_errors")
        .when(F.expr("status >= 400"), "client_errors")
        .when(is_usable(), "usable")
        .otherwise("unusable")
    )
    return payloads.select(
        "request_id", "city_query", "fetched_at", outcome.alias("outcome")
    )


def track_fetch_health(payloads: DataFrame, folder: str) -> DataFrame:
    """Count requests by outcome in six-hour windows that slide by one hour.

    Each batch appends its hourly counts to a table, and the windows are aggregated from that table,
    so late-arriving requests are still counted.
    """
    hourly_table = VersionedTable(payloads.sparkSession, f"{folder}/hourly")

    def append_hourly_counts(requests: DataFrame, batch_id: int | None) -> None:
        counts = requests.groupBy(F.window("fetched_at", "1 hour"), "outcome").count()
        hourly_table.append(
            counts.selectExpr("window.start AS hour", "outcome", "count"), batch_id
        )

    process_new_requests(_classify_requests(payloads), folder, append_hourly_counts)
    totals = [
        F.expr(f"sum(IF(outcome = '{name}', count, 0)) AS {name}") for name in OUTCOMES
    ]
    windows = hourly_table.read().groupBy(F.window("hour", "6 hours", "1 hour"))
    return windows.agg(F.sum("count").alias("requests"), *totals).selectExpr(
        "window.start AS window_start",
        "requests",
        *OUTCOMES,
        "(requests - usable) / requests AS failure_rate",
    )


def track_city_audit(history: DataFrame, folder: str) -> DataFrame:
    """Maintain running totals per city as rows are appended. The state is one row per city."""
    table = VersionedTable(history.sparkSession, f"{folder}/audit")
    is_incomplete = """forecast_time IS NULL OR temperature_celsius IS NULL OR pressure IS NULL
        OR wind_speed IS NULL OR description IS NULL"""
    totals = history.groupBy("city_name").agg(
        F.count("*").alias("total_rows"),
        F.min("forecast_time").alias("earliest_forecast"),
        F.max("forecast_time").alias("latest_forecast"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr(f"count_if({is_incomplete}) AS incomplete_rows"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int | None) -> None:
        # Materialize the batch even on replay, because evaluating it commits the streaming state.
        df = materialize(batch)
        if table.exists():
            total_rows_desc = [F.desc("total_rows")]
            df = first_per_group(
                df.unionByName(table.read()), ["city_name"], total_rows_desc
            )
        table.replace(df, batch_id)

    run_batches(totals, folder, upsert_batch, output_mode="update")
    return table.read()


def detect_revision_alerts(temperatures: DataFrame) -> DataFrame:
    """Return temperature changes of at least `ALERT_THRESHOLD_DEGREES` between consecutive fetches."""

    def with_previous_fetch(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df, "before", "struct(snapshot_name, kelvin)")

    fetch_timeline = Timeline(["city_id", "dt"], ["fetched_at", "snapshot_name"])
    revisions = fetch_timeline.run(temperatures, with_previous_fetch).selectExpr(
        "snapshot_name",
        "dt",
        "city_id",
        "fetched_at",
        "before.snapshot_name AS previous_snapshot",
        "round(kelvin - before.kelvin, 2) AS revision",
        WEEK_COLUMN,
    )
    return revisions.filter(f"abs(revision) >= {ALERT_THRESHOLD_DEGREES}")


def track_revision_alerts(snapshots: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of `detect_revision_alerts` results.

    Snapshots may arrive out of order, and a late one can retract an alert. All temperatures are
    therefore stored by forecast week, and each batch recomputes the alerts for its cities and weeks.
    """
    spark = snapshots.sparkSession
    history = VersionedTable(spark, f"{folder}/temperatures", partition_by=WEEK_COLUMN)
    alerts = VersionedTable(spark, f"{folder}/alerts", partition_by=WEEK_COLUMN)
    entries = keyed_entries(snapshots, ["kelvin"], first_per_time=True)
    week = F.trunc(epoch_to_date("dt"), "week")

    def update_alerts(batch: DataFrame, batch_id: int | None) -> None:
        history.append(batch.drop("pos"), batch_id)
        updates = history.read_last_write()
        if not alerts.exists():
            alerts.append(
                detect_revision_alerts(updates).hint("rebalance", WEEK_COLUMN), batch_id
            )
            return
        weeks = distinct_dates(updates, WEEK_COLUMN)
        cities = updates.select("city_id").distinct()
        recomputed = detect_revision_alerts(
            lookup_join(history.read(weeks), cities, ["city_id"], "left_semi")
        )
        unchanged = lookup_join(alerts.read(weeks), cities, ["city_id"], "left_anti")
        merged = recomputed.unionByName(unchanged).hint("rebalance", WEEK_COLUMN)
        alerts.replace_partitions(merged, weeks, batch_id)

    run_batches(
        entries.filter(is_finite("kelvin")).withColumn(WEEK_COLUMN, week),
        folder,
        update_alerts,
    )
    return alerts.read().drop(WEEK_COLUMN)


def find_failure_recoveries(requests: DataFrame) -> DataFrame:
    """Return each failed request with its city's next success within an hour, if any."""

    def with_next_success(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.following(
            df, "next", "IF(failed, NULL, struct(request_id, fetched_at))"
        )

    flagged = requests.selectExpr("*", "outcome != 'usable' AS failed")
    # Sort successes first on timestamp ties, so a simultaneous success never counts as a recovery.
    city_timeline = Timeline(["city_query"], ["fetched_at", "failed", "request_id"])
    matched = city_timeline.run(flagged, with_next_success)
    is_recovered = f"next.fetched_at <= fetched_at + {RECOVERY_INTERVAL}"
    return matched.filter("failed").selectExpr(
        "request_id",
        "city_query",
        "fetched_at",
        f"IF({is_recovered}, next.request_id, NULL) AS recovered_by",
        f"IF({is_recovered}, next.fetched_at, NULL) AS recovered_at",
        "fetch_date",
    )


def track_failure_recovery(payloads: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of `find_failure_recoveries` results.

    Requests may arrive out of order. A request can affect failures on its own date and, just after
    midnight, on the previous date. Each batch recomputes those partitions from the ledger, which
    stores no response bodies.
    """
    ledger = get_request_ledger(payloads.sparkSession, folder)
    failures = VersionedTable(payloads.sparkSession, f"{folder}/failures", "fetch_date")

    def update_recoveries(requests: DataFrame, batch_id: int | None) -> None:
        lookback_date = f"date(fetched_at - {RECOVERY_INTERVAL})"
        affected_dates = distinct_dates(
            requests, F.expr(f"explode(array({lookback_date}, fetch_date))")
        )
        if ledger.exists():
            dates_to_read = F.expr(
                f"explode(array({lookback_date}, fetch_date, fetch_date + 1))"
            )
            requests = requests.unionByName(
                ledger.read(distinct_dates(requests, dates_to_read))
            )
        recoveries = find_failure_recoveries(requests).filter(
            F.col("fetch_date").isin(affected_dates)
        )
        failures.replace_partitions(recoveries, affected_dates, batch_id)

    process_new_requests(_classify_requests(payloads), folder, update_recoveries)
    return failures.read().drop("fetch_date")
