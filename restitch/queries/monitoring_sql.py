"""Independent DuckDB reference SQL for a query in `restitch.queries.monitoring`."""

DELIVERY_PERIODS = """
WITH marked AS (
    SELECT *, epoch_us(enqueued_at) - lag(epoch_us(enqueued_at)) OVER (PARTITION BY topic ORDER BY enqueued_at)
              > 7200000000 AS starts_period
    FROM (SELECT DISTINCT seq_no, topic, enqueued_at FROM feed_messages)),
numbered AS (
    SELECT *, count(*) FILTER (starts_period) OVER (PARTITION BY topic ORDER BY enqueued_at) AS period_no FROM marked)
SELECT topic, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at, count(*) AS message_count
FROM numbered GROUP BY topic, period_no
"""
