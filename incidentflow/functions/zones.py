"""Wall-clock readings and instants.

Incident times are zone-less local readings. Under a UTC session a reading and
the instant it names coincide only for zone UTC; for any other zone
``event_time`` converts the reading to the instant, and ``local_reading`` turns
an instant (such as a window bound) back into the zone's wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def event_time(reading: Column, zone: str = UTC) -> Column:
    """The instant at which the wall-clock ``reading`` happened in ``zone``.

    A reading skipped by a clock change moves forward by the gap; a repeated
    one takes the earlier instant.
    """
    if zone == UTC:
        return reading
    return F.to_utc_timestamp(reading, zone)


def local_reading(instant: Column, zone: str = UTC) -> Column:
    """The wall-clock reading in ``zone`` at ``instant``, as a zone-less value under a UTC session."""
    if zone == UTC:
        return instant
    return F.from_utc_timestamp(instant, zone)
