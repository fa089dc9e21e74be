"""Time expressions. Timestamps are UTC ``timestamp_ntz``, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval

from nextbuy.columns import SCORED_AT_COL


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO-8601 string, used to identify a scoring run."""
    return datetime.now(UTC).isoformat()


def scoring_run_timestamp() -> Column:
    """Return the timestamp of the row's scoring run."""
    return col(SCORED_AT_COL).cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Build an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour, avoiding the session time zone conversion done by ``date_trunc``."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))
