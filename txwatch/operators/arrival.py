"""Lateness checks that determine which rows are included in the streaming metrics."""

from datetime import timedelta

from pyspark.sql import Column

from txwatch.functions.stats import null_as_false
from txwatch.functions.time import to_micros, micros_between

ALLOWED_LATENESS = timedelta(minutes=10)


def delay_micros() -> Column:
    """Return the ingestion delay in microseconds: negative for future-dated rows, null without an event time."""
    return micros_between("event_time", "ingested_at")


def is_on_time(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether a row arrived at its event time or at most ``allowed_lateness`` after it; never null.

    The check is stateless, so its result does not depend on micro-batch boundaries, and a row
    dated far in the future cannot advance a watermark.
    """
    return null_as_false(delay_micros().between(0, to_micros(allowed_lateness)))
