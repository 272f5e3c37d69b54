"""Live feed traffic metrics: hourly rates, periods of continuous delivery, and estimated message loss in outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.functions.sql import floor_div
from restitch.operators.skew import core_count

MS_PER_HOUR = 3_600_000

# Every fifth hour is held out from training to evaluate the traffic model.
_TEST_EVERY = 5

# An outlier arrival time can extend the feed's time range by centuries, so its hours are generated in chunks.
_HOURS_PER_CHUNK = 10_000

_RATE_COUNTS = ("inserts", "updates", "deletes", "body_bytes", "late_count")


def compute_rate_counts(events_df: DataFrame, late_after_ms: int) -> DataFrame:
    """Compute the counters of each parsed, valid message (``seq_no``), with its topic and event-time hour.

    The result is the input to `aggregate_hourly_rates`.
    """
    return events_df.selectExpr(
        "seq_no",
        "topic",
        f"try_subtract(ts_ms, pmod(ts_ms, {MS_PER_HOUR})) AS hour_ms",
        "IF(op = 'c', 1L, 0L) AS inserts",
        "IF(op = 'u', 1L, 0L) AS updates",
        "IF(op = 'd', 1L, 0L) AS deletes",
        "CAST(octet_length(body) AS BIGINT) AS body_bytes",
        f"IF(unix_millis(enqueued_at) - {late_after_ms:d} > ts_ms, 1L, 0L) AS late_count",
    )


def aggregate_hourly_rates(counts_df: DataFrame) -> DataFrame:
    """Sum the output of `compute_rate_counts`, or earlier results of this function, per topic and hour."""
    return counts_df.groupBy("topic", "hour_ms").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _RATE_COUNTS)
    )


def to_arrival_periods(messages_df: DataFrame) -> DataFrame:
    """Convert each message to a single-message period for `merge_periods`."""
    return messages_df.selectExpr(
        "topic",
        "enqueued_at AS first_at",
        "enqueued_at AS last_at",
        "1L AS message_count",
    )


def merge_periods(periods_df: DataFrame, max_gap_ms: int) -> DataFrame:
    """Merge the periods of a topic that overlap or are at most ``max_gap_ms`` apart.

    Periods that start in the same time bucket of that length always merge. They are pre-aggregated, so the
    window step processes only a few rows per topic and day regardless of traffic volume.
    """
    max_gap_us = max_gap_ms * 1000
    aggregates = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.expr("sum(message_count) AS message_count"),
    ]
    topic_window = "PARTITION BY topic ORDER BY first_at"
    previous_end = f"max(unix_micros(last_at)) OVER ({topic_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        periods_df.groupBy(
            "topic", F.expr(floor_div("unix_micros(first_at)", max_gap_us))
        )
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"unix_micros(first_at) - {previous_end} > {max_gap_us:d} AS follows_silence",
        )
        .selectExpr(
            "*", f"count_if(follows_silence) OVER ({topic_window}) AS period_no"
        )
        .groupBy("topic", "period_no")
        .agg(*aggregates)
        .drop("period_no")
    )


def compute_hourly_traffic(messages_df: DataFrame) -> DataFrame:
    """Count the ``observed`` messages per topic for every hour in the feed's time range, and assign each hour a role.

    ``hour_no`` is the number of hours since the Unix epoch. ``hour_role`` is ``silent`` if no topic has a message
    in that hour, and otherwise ``test`` or ``train``.
    """
    hour_no = floor_div("unix_millis(enqueued_at)", MS_PER_HOUR)
    counts_df = (
        messages_df.selectExpr("seq_no", "topic", f"{hour_no} AS hour_no")
        .distinct()
        .groupBy("topic", "hour_no")
        .agg(F.expr("count(*) AS observed"))
    )
    # The unpartitioned window processes only one row per topic.
    zero_counts_df = (
        messages_df.groupBy("topic")
        .agg(
            F.expr(f"min({hour_no}) AS first_hour"),
            F.expr(f"max({hour_no}) AS last_hour"),
        )
        .selectExpr(
            "topic",
            "min(first_hour) OVER () AS first_hour",
            "max(last_hour) OVER () AS last_hour",
        )
        .selectExpr(
            "topic",
            "last_hour",
            f"explode(sequence(first_hour, last_hour, {_HOURS_PER_CHUNK})) AS start",
        )
        .repartition(core_count(messages_df.sparkSession), "topic", "start")
        .selectExpr(
            "topic",
            f"explode(sequence(start, least(start + {_HOURS_PER_CHUNK - 1}, last_hour)))",
            "0L",
        )
    )
    role = f"""CASE WHEN sum(observed) OVER (PARTITION BY hour_no) = 0 THEN 'silent'
                    WHEN hour_no % {_TEST_EVERY} = 0 THEN 'test' ELSE 'train' END"""
    return (
        counts_df.union(zero_counts_df)
        .groupBy("topic", "hour_no")
        .agg(F.expr("sum(observed) AS observed"))
        .selectExpr("*", f"{role} AS hour_role")
    )


def with_expected_traffic(traffic_df: DataFrame) -> DataFrame:
    """Add ``expected`` to the output of `compute_hourly_traffic`, using a model fitted on its training hours.

    In silent hours, ``expected`` is the estimated message loss.

    A topic's traffic is modelled as an hour-of-day profile, scaled separately for weekdays and weekends. Each
    scale is shrunk toward 1 by its own standard error, so that it has an effect only where the data supports it.
    """

    def train_agg(agg_function: str, value: str, keys: str) -> str:
        # Summing in a fixed order keeps the floating-point result deterministic.
        window = f"PARTITION BY {keys} ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return f"{agg_function}(IF(hour_role = 'train', {value}, NULL)) OVER ({window})"

    hour_keys = "topic, hour_of_day"
    day_type_keys = "topic, is_weekend"
    # Epoch day 0 (1970-01-01) was a Thursday.
    features_df = traffic_df.selectExpr(
        "*",
        "pmod(hour_no, 24) AS hour_of_day",
        f"pmod({floor_div('hour_no', 24)}, 7) IN (2, 3) AS is_weekend",
    )
    mean = f"coalesce({train_agg('avg', 'observed', hour_keys)}, {train_agg('avg', 'observed', 'topic')}, 0D)"
    fitted_df = features_df.selectExpr("*", f"{mean} AS mean").selectExpr(
        "*",
        f"{train_agg('sum', 'mean', day_type_keys)} AS volume",
        f"{train_agg('sum', 'observed - mean', day_type_keys)} AS excess",
        f"{train_agg('sum', 'pow(observed - mean, 2)', day_type_keys)} AS noise",
    )
    shrinkage_weight = "try_divide(excess * excess, excess * excess + noise)"
    scaled_df = fitted_df.selectExpr(
        "*",
        f"1 + coalesce({shrinkage_weight} * try_divide(excess, volume), 0) AS scale",
    )
    # Divide by the average scale, since the hour-of-day mean already includes the scales of its training days.
    expected = (
        f"mean * scale / coalesce(nullif({train_agg('avg', 'scale', hour_keys)}, 0), 1)"
    )
    return scaled_df.selectExpr(*traffic_df.columns, f"{expected} AS expected")
