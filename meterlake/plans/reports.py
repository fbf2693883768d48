"""Dashboard, alert, chart, registration and benchmark reports on the
stored reading table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import billing, load_profiles, reports
from meterlake.operators.meters import resolve_meters
from meterlake.session import checkpoint_root, fresh_dir, path_exists, use_utc
from meterlake.sinks.tables import replace_table
from meterlake.sources.tables import read_table

DEFAULT_AS_OF = "2024-04-01 00:00:00"
DEFAULT_ANCHOR = "2024-03-25 00:00:00"


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "meter_readings")


def home_meter_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Home page: each site's meters, last reading, age in days, stale flag."""
    return reports.meter_freshness(_readings(spark, root), as_of)


def daily_stale_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    """Daily alert list: meters last seen more than ``days`` days before ``as_of``."""
    return reports.stale_meters(_readings(spark, root), as_of, days)


def analysis_chart_series(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR,
                          days: int = 7) -> DataFrame:
    """Chart series of every meter from ``days`` days before ``anchor`` on."""
    return reports.meter_series(_readings(spark, root), anchor, days)


def series_range(spark: SparkSession, root: str, lo: str = "2024-03-20 00:00:00",
                 hi: str = "2024-03-21 00:00:00") -> DataFrame:
    """Chart series narrowed to ``lo <= datetime <= hi``."""
    return reports.series_range(_readings(spark, root), lo, hi)


def registration_sites(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site names with readings, ascending."""
    return reports.distinct_sites(_readings(spark, root))


def registration_sensor_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per site name, the packed ``id;type|`` list of its meters."""
    return reports.site_sensor_list(_readings(spark, root))


def meter_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (site name, meter, type) that have reported."""
    return reports.meter_catalog(_readings(spark, root))


def bench_q1_last_seen_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark query 1: last reading time per meter."""
    return reports.last_seen_by_meter(_readings(spark, root))


def bench_q2_last_seen_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark query 2: last reading time per site name, meter and type."""
    return reports.last_seen_by_site(_readings(spark, root))


def bench_q3_street_totals(spark: SparkSession, root: str, pattern: str = "havenkaai",
                           start: str = "2024-01-01 00:00:00",
                           end: str = "2024-01-08 00:00:00") -> DataFrame:
    """Benchmark query 3: one street's totals per site, type, unit and address."""
    return reports.total_consumption(_readings(spark, root), pattern, start, end)


def daily_totals_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Daily consumption, readings and meters per site number, type and unit."""
    return reports.daily_totals(_readings(spark, root))


def deliver_daily_alerts(spark: SparkSession, readings: DataFrame, target: str,
                         as_of: str = DEFAULT_AS_OF, days: int = 7) -> str:
    """Store the alert list of the run day under ``<target>/run_day=<date>/``.

    A day's list is written once: when it is already there, a second run
    on the same day delivers nothing new and leaves it as it is.  A run that
    died while writing left no success mark; the next one writes a new attempt.
    """
    use_utc(spark)
    run_day = dt.datetime.fromisoformat(as_of.replace(" UTC", "")).date()
    day = f"{target.rstrip('/')}/run_day={run_day.isoformat()}"
    attempt = 0
    while path_exists(spark, out := f"{day}/attempt={attempt}"):
        if path_exists(spark, f"{out}/_SUCCESS"):
            return out
        attempt += 1
    reports.stale_meters(readings, as_of, days).coalesce(1).write.mode("errorifexists").parquet(out)
    return out


def meter_reading_gaps(spark: SparkSession, root: str, min_gap_seconds: int = 3_600) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between consecutive readings of
    each meter, for follow-up before billing."""
    return reports.reading_gaps(_readings(spark, root), min_gap_seconds)


def site_consumption_with_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Daily consumption per site and unit as billed: with the meters' multipliers."""
    return reports.scaled_daily_totals(_readings(spark, root))


def forecast_site_consumption(spark: SparkSession, root: str, cutoff: str = "2024-03-25") -> DataFrame:
    """Expected daily consumption per site for the week from ``cutoff`` on."""
    return reports.weekly_forecast(_readings(spark, root), dt.date.fromisoformat(cutoff))


def unusual_consumption_days(spark: SparkSession, root: str, factor: float = 3, window: int = 28,
                             min_days: int = 7) -> DataFrame:
    """Days on which a meter used far more than usual, for the analysts' alerts."""
    return reports.unusual_days(_readings(spark, root), factor, window, min_days)


def site_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each site's highest quarter-hour electricity demand per month."""
    return billing.peak_demand(_readings(spark, root))


def compare_with_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's consumption per square metre and its rank among similar buildings."""
    return billing.compare_with_peers(_readings(spark, root), resolve_meters(read_table(spark, root, "meter_lines")))


def group_load_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Meters in ``k`` groups by the shape of their day, to choose tariffs."""
    readings = _readings(spark, root)
    checkpoint_root(spark)
    return load_profiles.group_profiles(load_profiles.daily_profiles(readings), k)


def monthly_billing_run(spark: SparkSession, root: str, before: str = "2024-04-01", target: str | None = None) -> DataFrame:
    """The monthly billing run: what each account used per month until the day ``before``.

    Replaces three tables in ``target``, a new work folder unless named: ``bills``;
    ``unreadable``, the accounts left out because their multiplier is no number, with
    their readings; and ``to_read``, the accounts and months that someone must read.
    """
    readings = _readings(spark, root)
    target = target or fresh_dir(spark, "billing")
    replace_table(billing.monthly_bills(readings, before), f"{target}/bills")
    bills = spark.read.parquet(f"{target}/bills")
    replace_table(bills.where("billed IS NULL").select(*billing.ACCOUNT, "month"), f"{target}/to_read")
    unreadable = readings.where(F.col("multiplier") == billing.UNREADABLE).groupBy(*billing.ACCOUNT)
    replace_table(unreadable.agg(F.count(F.lit(1)).alias("readings")), f"{target}/unreadable")
    return bills
