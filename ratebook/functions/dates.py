"""Date and UTC timestamp expressions that do not depend on the session time zone.

The `_sql` functions return SQL strings for use in catalog views.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date_sql(text: str) -> str:
    """Build SQL that parses a yyyy-MM-dd date, or returns null if invalid. A cast alone would also accept '2026'."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS DATE) END"


def iso_date(column: str) -> Column:
    """Parse the named string column as a yyyy-MM-dd date. Return null if it is invalid."""
    return expr(iso_date_sql(column))


def minutes_between_sql(start: str, end: str) -> str:
    """Build SQL that counts the minute boundaries between two timestamps: 10:00:59 to 10:01:01 counts as one."""

    def whole_minutes_sql(timestamp: str) -> str:
        return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL '1' MINUTE)"

    return f"{whole_minutes_sql(end)} - {whole_minutes_sql(start)}"


def time_sql(timestamp: datetime) -> str:
    """Build a SQL timestamp literal in UTC. A naive datetime is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal as a column."""
    return expr(time_sql(timestamp))


def current_time_literal() -> Column:
    """Return the current UTC time as a literal, so it stays fixed when the plan is re-executed."""
    return time_literal(datetime.now(UTC))
