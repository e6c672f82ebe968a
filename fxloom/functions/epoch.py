"""Epoch-second handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds whose count of microseconds still fits a signed 64-bit integer;
# outside this range an epoch has no timestamp.
MIN_EPOCH_SECONDS = -9223372036854
MAX_EPOCH_SECONDS = 9223372036854


def epoch_in_range(epoch: Column) -> Column:
    return epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_ts(epoch: Column) -> Column:
    """UTC instant `epoch` seconds after 1970-01-01, or null when out of range.

    `timestamp_seconds` raises on overflow, so out-of-range epochs are nulled
    first; the conversion itself is exact to the second.
    """
    return F.when(epoch_in_range(epoch), F.timestamp_seconds(epoch))


# Instants outside 1900-01-01 .. 2199-12-31 (bad epochs in milliseconds,
# microseconds or far negative) are laid out in one overflow partition on
# each side, so that stray values do not create a folder per distinct day.
CALENDAR_START = -2208988800   # 1900-01-01 00:00:00 UTC
CALENDAR_END = 7258118400      # 2200-01-01 00:00:00 UTC
DAY_BEFORE_CALENDAR = -2147483648
DAY_AFTER_CALENDAR = 2147483647


def epoch_day(epoch: Column) -> Column:
    """Partition day of an epoch: days since 1970-01-01 (floor) inside the
    calendar window, the overflow day outside it, null without a timestamp."""
    return (F.when(~epoch_in_range(epoch) | epoch.isNull(), F.lit(None).cast("int"))
            .when(epoch < F.lit(CALENDAR_START), F.lit(DAY_BEFORE_CALENDAR))
            .when(epoch >= F.lit(CALENDAR_END), F.lit(DAY_AFTER_CALENDAR))
            .otherwise(F.floor(epoch / F.lit(86400)).cast("int")))


def whole_epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to `ts`, rounded down."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1000000))) / F.lit(1000000)).cast("bigint")
