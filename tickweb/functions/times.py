"""Parsing the time formats found in the landed data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log bracket time: dd/MMM/yyyy:HH:mm:ss ZONE (ZONE such as +0800).
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"
# English month abbreviations in calendar order, matched without regard to case.
MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"
EPOCH_NTZ = "1970-01-01 00:00:00"
LOG_TIME = r"\A([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\z"


def log_time_to_ts(time_raw: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an access-log time; the zone suffix is ignored.

    Null when the text is not in the format or is not a real calendar date-time
    (31/Feb, hour 24, second 60); months match in any case. The wall-clock part is parsed
    with an explicit ``+0000`` zone and turned into an NTZ value by adding its seconds to
    the NTZ epoch, so neither the session time zone nor daylight-saving gaps can shift it.
    """
    wall = F.substring(time_raw, 1, 20)
    instant = F.try_to_timestamp(F.concat(wall, F.lit(" +0000")), F.lit(LOG_TIME_PATTERN + " Z"))
    seconds = F.unix_seconds(instant).cast("decimal(18,6)")
    ntz = F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.when(time_raw.rlike(LOG_TIME), ntz)


def time_key(ts: Column, time_raw: Column) -> Column:
    """``yyyyMMddHHmmss`` of a valid access-log time, cut from its text.

    Built from the validated text rather than by formatting ``ts``, because formatting an
    NTZ value goes through the session time zone.
    """
    at = F.instr(F.lit(MONTHS), F.upper(F.substring(time_raw, 4, 3)))
    month = F.lpad(((at + 2) / 3).cast("int").cast("string"), 2, "0")
    text = F.concat(F.substring(time_raw, 8, 4), month, F.substring(time_raw, 1, 2),
                    F.substring(time_raw, 13, 2), F.substring(time_raw, 16, 2), F.substring(time_raw, 19, 2))
    return F.when(ts.isNotNull(), text)
