"""Configuration for visit detection."""

from dataclasses import dataclass

DWELL_MODES = ("elapsed", "time_of_day")


@dataclass(frozen=True)
class PresenceRules:
    """Rules for deriving visits from probes, shared by batch and streaming jobs.

    Attributes:
        window_seconds: Length of the clock-aligned tumbling windows that aggregate probes per zone and device.
        min_rssi: Minimum mean RSSI, in dBm, for a device to count as present.
        min_count: Minimum number of probes in a window for a device to count as present.
        timeout_seconds: An inactivity gap of at least this length ends a session.
        dwell_mode: ``elapsed`` is exit minus entry. ``time_of_day`` ignores the date, matching legacy stored
            visits, so it is negative across midnight.
    """

    window_seconds: int = 10
    min_rssi: float = -80.0
    min_count: int = 3
    timeout_seconds: int = 60
    dwell_mode: str = "elapsed"

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or 86_400 % self.window_seconds:
            raise ValueError(
                f"window_seconds must divide a day evenly, got {self.window_seconds}"
            )
        if self.timeout_seconds <= 0:
            raise ValueError(
                f"timeout_seconds must be positive, got {self.timeout_seconds}"
            )
        if self.dwell_mode not in DWELL_MODES:
            raise ValueError(
                f"dwell_mode must be one of {DWELL_MODES}, got {self.dwell_mode!r}"
            )


DEFAULT_RULES = PresenceRules()
