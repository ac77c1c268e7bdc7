"""Time constants and configurable thresholds for the toll road."""

from dataclasses import dataclass

REPORT_INTERVAL_S = 30
MINUTE_S = 60
HOUR_S = 3600
WEEK_DAYS = 7

VELOCITY_WINDOW_S = 300
STOP_WINDOW_S = 120
TRIP_GAP_S = 120

# A record is on time if it arrives no earlier than its event time and at most this much later.
MAX_DELAY_S = 30


@dataclass(frozen=True)
class Rules:
    """Configuration for accident detection and toll pricing.

    Attributes:
        nov_limit: Vehicle count per minute above which a segment is busy.
        lav_limit: Average velocity, in mph, below which a segment is slow.
        toll_factor: Multiplier applied to the squared excess vehicle count to get the toll for
            a congested (busy and slow) segment.
        stop_reports: Zero-speed reports needed within two minutes to mark a vehicle as stopped.
        accident_vehicles: Stopped vehicles needed in one segment to detect an accident.
        zone_reach: Number of segments an accident affects besides its own.
        directional: If true, extend each accident zone upstream of the accident. Otherwise it
            extends to lower-numbered segments in both directions of travel.
        prior_minute: If true, base prices and alerts on the last completed minute. Otherwise a
            window's result applies to its own last 30 seconds, and because tolls are set once
            a minute, only reports in the second half of a minute are priced.
    """

    nov_limit: int = 50
    lav_limit: int = 40
    toll_factor: int = 2
    stop_reports: int = 4
    accident_vehicles: int = 2
    zone_reach: int = 4
    directional: bool = False
    prior_minute: bool = False


STANDARD = Rules()
