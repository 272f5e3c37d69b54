"""Run reports: one result per table, with the run's start, end and elapsed time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restitch.functions.sql import literal
from restitch.operators.events import EventOptions
from restitch.plans.spec import TABLE_ID

# Aggregate expressions that count a table's events by operation.
OP_COUNTS = (
    "count_if(op = 'c') AS inserts",
    "count_if(op = 'u') AS updates",
    "count_if(op = 'd') AS deletes",
)

_STATUS = "CASE WHEN error IS NOT NULL THEN 'error' WHEN rows_sent = 0 THEN 'no_differences' ELSE 'sent' END"
_SUMMARY_LINE = """concat(schema_name, '.', table_name, ': ', CASE
    WHEN error IS NOT NULL THEN concat('Error - ', error)
    WHEN rows_sent = 0 THEN 'No differences'
    ELSE concat(rows_sent, ' rows sent')
END)"""

_USER_RAISED_ERROR = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*) SQLSTATE: \w+")


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Convert per-table result records to a DataFrame. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_report(
    results_df: DataFrame, started_at: datetime, options: EventOptions, output: str
) -> DataFrame:
    """Write the run report as JSON Lines under ``output/reports`` and return the persisted report.

    ``results_df`` has one row per table with its `OP_COUNTS`, or null counts and an ``error``. Extra columns are
    passed through. Each run writes to its own directory.
    """
    ended_at = datetime.now(UTC)
    report_df = results_df.selectExpr(
        "*", "inserts + updates + deletes AS rows_sent"
    ).selectExpr(
        *TABLE_ID,
        f"{_STATUS} AS status",
        "inserts",
        "updates",
        "deletes",
        "rows_sent",
        "error",
        f"{_SUMMARY_LINE} AS report_line",
        f"TIMESTAMP'{started_at.isoformat()}' AS started_at",
        f"TIMESTAMP'{ended_at.isoformat()}' AS ended_at",
        f"{(ended_at - started_at).total_seconds()}D AS elapsed_seconds",
        f"{literal(options.wall_time_zone or 'UTC')} AS wall_time_zone",
        f"* EXCEPT ({', '.join(TABLE_ID)}, inserts, updates, deletes, rows_sent, error)",
    )
    report_dir = f"{output}/reports/{started_at:%Y%m%dT%H%M%S.%fZ}"
    report_df.write.json(report_dir, ignoreNullFields=False)
    return results_df.sparkSession.read.json(report_dir, report_df.schema)


def format_delivery_error(error: Exception) -> str:
    """Format the report message for a table whose events could not be delivered to the broker."""
    return f"stored but not delivered: {extract_error_message(error)}"


def extract_error_message(error: Exception) -> str:
    """Extract a one-line root cause message, without Spark's exception wrappers and stack traces."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.getMessage() or cause.toString()
    else:
        message = str(error)
    lines = message.strip().splitlines() or [type(error).__name__]
    from_python_task = isinstance(error, PythonException) or lines[0].startswith(
        "Traceback"
    )
    return lines[-1] if from_python_task else _USER_RAISED_ERROR.sub(r"\1", lines[0])
