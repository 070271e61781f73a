"""Dashboard display expressions: formatted delays, vehicle labels and heat map weights."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, clamp, to_column
from stoplag.functions.times import DAY, HOUR, MINUTE

# GTFS vehicle type codes and their display labels.
VEHICLE_LABELS = {
    "0": "Tram",
    "1": "Subway/metro",
    "2": "Rail",
    "3": "Bus",
    "4": "Ferry",
}
UNKNOWN_VEHICLE = "Unknown"

# The weight at which the heat map saturates: the default and the allowed slider values.
DEFAULT_MAX_INTENSITY = 1000
ALLOWED_MAX_INTENSITIES = range(10, 5001, 10)

# Duration units: (seconds per unit, maximum count shown in that unit, singular, plural).
_FEW_SECONDS = 44.5
_DURATION_UNITS = (
    (MINUTE, 44, "a minute", "minutes"),
    (HOUR, 21, "an hour", "hours"),
    (DAY, 25, "a day", "days"),
    (365 * DAY // 12, 10, "a month", "months"),
    (365 * DAY, math.inf, "a year", "years"),
)


def delay_or_zero(delay: ColumnOrName) -> Column:
    """Replace a null delay with 0, as the dashboard treats a stop without an average as on time."""
    return F.coalesce(delay, F.lit(0.0))


def delay_text(delay: ColumnOrName) -> Column:
    """Format the absolute value of a delay as a human-readable duration, such as "3 minutes"."""
    seconds = F.abs(delay_or_zero(delay))
    text = F.when(seconds < _FEW_SECONDS, "a few seconds")
    for unit_seconds, max_count, singular, plural in _DURATION_UNITS:
        count = F.floor(seconds / unit_seconds + 0.5)
        label = F.when(count == 1, singular).otherwise(
            F.concat(count, F.lit(f" {plural}"))
        )
        text = text.when(count <= max_count, label)
    return text


def vehicle_label(vehicle_type: ColumnOrName) -> Column:
    """Map a vehicle type code to its label. Extended, padded and null codes map to "Unknown"."""
    code = to_column(vehicle_type)
    labels = (
        F.when(code == known_code, label)
        for known_code, label in VEHICLE_LABELS.items()
    )
    return F.coalesce(*labels, F.lit(UNKNOWN_VEHICLE))


def heat_weight(delay: ColumnOrName) -> Column:
    """Return a stop's heat map weight. Adding 1 keeps on-time stops faintly visible."""
    return delay_or_zero(delay) + 1


def validate_max_intensity(max_intensity: int) -> int:
    """Return ``max_intensity`` if it is an allowed slider value, otherwise raise ValueError."""
    if max_intensity not in ALLOWED_MAX_INTENSITIES:
        raise ValueError(
            f"the maximum intensity must be a multiple of {ALLOWED_MAX_INTENSITIES.step} from "
            f"{ALLOWED_MAX_INTENSITIES[0]} to {ALLOWED_MAX_INTENSITIES[-1]}, not {max_intensity}"
        )
    return max_intensity


def heat_intensity(
    weight: ColumnOrName, max_intensity: int = DEFAULT_MAX_INTENSITY
) -> Column:
    """Normalise a weight by the maximum intensity and clamp it to ``[0, 1]``."""
    return clamp(to_column(weight) / validate_max_intensity(max_intensity), 0.0, 1.0)
