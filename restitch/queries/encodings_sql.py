"""Independent DuckDB reference SQL for queries in `restitch.queries.encodings`."""

DECIMAL_TEXTS = """
SELECT account_id, balance::VARCHAR AS balance_text, fee_rate::VARCHAR AS fee_rate_text FROM accounts_new
"""

UTC_EPOCHS = """
SELECT account_id,
       (epoch_us(created_at) - (epoch_us(created_at) % 1000 + 1000) % 1000) // 1000 AS created_ms,
       epoch_us(updated_at) AS updated_us
FROM accounts_new
"""


def _micros_since_midnight(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                     THEN epoch_us(TRY_CAST({column}[:15] AS TIME)) END"""


TIMES_SINCE_MIDNIGHT = f"""
SELECT account_id,
       ({_micros_since_midnight("cutoff_time")} // 1000)::INT AS cutoff_ms,
       IF(cutoff_ms IS NULL, cutoff_time, NULL) AS cutoff_kept,
       {_micros_since_midnight("sweep_time")} AS sweep_us,
       IF(sweep_us IS NULL, sweep_time, NULL) AS sweep_kept
FROM accounts_new
"""
