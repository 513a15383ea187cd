"""Activity detection configuration: labels, thresholds and sliding window settings."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Activity labels in order of increasing intensity, and the fixed confidence published with each.
ACTIVITIES = ("stationary", "walking", "running", "sprinting")
CONFIDENCES = (0.95, 0.85, 0.75, 0.70)

STATIONARY = ACTIVITIES[0]
MOVING = ACTIVITIES[1:]

ACCELEROMETER = "accelerometer"
GYROSCOPE = "gyroscope"

# Placeholder sent by phones that do not share their device id.
PLACEHOLDER_DEVICE = "00000000-0000-0000-0000-000000000000"

# Default topic names, used when a topic address does not specify one.
READING_TOPIC = "raw_sensor_data"
ACTIVITY_TOPIC = "processed_activity"

# Key columns for a recording session and for a labelled window within a session.
SESSION_KEY = ("session_id", "device_id")
WINDOW_KEY = ("event_timestamp", *SESSION_KEY)


@dataclass(frozen=True)
class Bands:
    """Exclusive upper thresholds for the first three activities; all other values are labelled sprinting.

    A null or NaN metric is not below any threshold, so it is also labelled sprinting unless ``unknown_label`` is set.
    """

    stationary_below: float = 2.0
    walking_below: float = 8.0
    running_below: float = 20.0
    unknown_label: str | None = None

    @property
    def limits(self) -> tuple[float, float, float]:
        return (self.stationary_below, self.walking_below, self.running_below)


@dataclass(frozen=True)
class WindowSpec:
    """Sliding windows ``[start, end)`` grouped by ``keys``, ending at epoch-aligned multiples of the slide.

    ``delay_seconds`` is the watermark delay: how long a stream waits for late readings before finalizing a window.
    """

    size_seconds: int = 10
    slide_seconds: int = 2
    delay_seconds: int = 10
    keys: tuple[str, ...] = SESSION_KEY

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay_seconds < 0:
            raise ValueError("the allowance for lateness cannot be negative")
        if not self.keys or not set(self.keys) <= set(SESSION_KEY):
            raise ValueError(f"windows are grouped by one or both of {SESSION_KEY}")

    @property
    def pane_seconds(self) -> int:
        """The longest pane duration such that no pane crosses a window boundary."""
        return math.gcd(self.size_seconds, self.slide_seconds)

    @property
    def windows_per_pane(self) -> int:
        """The maximum number of overlapping windows that contain any one timestamp."""
        return math.ceil(self.size_seconds / self.slide_seconds)

    @property
    def name(self) -> str:
        """A directory name that distinguishes specs with incompatible streaming state."""
        return (
            f"{self.size_seconds}s-every-{self.slide_seconds}s-by-{'-'.join(self.keys)}"
        )


DEFAULT_BANDS = Bands()
DEFAULT_WINDOW_SPEC = WindowSpec()
