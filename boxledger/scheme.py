"""Business constants of the mileage scheme."""

from datetime import date

# A term lasts one year, including leap years.
TERM_DAYS = (365, 366)

# A revocation within this many days of a reactivation or the previous revocation is a box error.
REVOCATION_WINDOW_DAYS = 90

# A decrease of more than this many km is a counter reset; a smaller decrease is noise.
COUNTER_NOISE_KM = 100

# A term that starts within this many days of the previous term's end is a renewal.
RENEWAL_GRACE_DAYS = 90

# A box removal within this many days before or after a revocation confirms it.
REMOVAL_WINDOW_DAYS = 7

# Box event types indicating that distance may not have been recorded.
FAULT_TYPES = ("GPS_LOST", "REBOOT", "POWER_LOST")

# Sentinel for "no revocation" in tools that do not support nulls.
NO_REVOCATION_SENTINEL = date(1979, 1, 1)

# Default job dates. No job reads the system clock, so every run is reproducible.
RUN_DATE = date(2025, 7, 1)
REPORTING_START = date(2022, 7, 1)
