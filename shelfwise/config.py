"""Fixed values of the lending model.

The policy limits and calendar anchors below must stay as they are for the
results to agree with the lending application this library analyses.
"""

from __future__ import annotations

from dataclasses import dataclass

# Origin of the simulator's float hours, and the as-of instant at which the
# recorded history was cut (origin plus 328 days).  Timestamps have no zone.
ORIGIN = "2015-01-01 00:00:00"
AS_OF = "2015-11-25 00:00:00"

# Default reporting range of daily series: the first and last full day before
# the as-of instant.
FIRST_DAY = "2015-01-01"
LAST_DAY = "2015-11-24"

# Stored text columns hold at most this many characters.
MAX_TEXT_LENGTH = 256

# Circulation event kinds.
LOAN_STARTED = "loan_started"
LOAN_ENDED = "loan_ended"
HOLD_PLACED = "hold_placed"
HOLD_ENDED = "hold_ended"
EVENT_KINDS = (LOAN_STARTED, LOAN_ENDED, HOLD_PLACED, HOLD_ENDED)

# Request outcomes.
LOANED = "loaned"
QUEUED = "queued"
CANCELLED = "cancelled"

# Markers the catalogue export uses for a missing author.
MISSING_AUTHOR_MARKERS = ("", "NA")


@dataclass(frozen=True)
class Policy:
    """Borrowing rules: at most two loans and two holds, loans last 14 days."""

    max_loans: int = 2
    max_holds: int = 2
    loan_days: int = 14

    @property
    def loan_hours(self) -> int:
        return self.loan_days * 24

    @property
    def loan_micros(self) -> int:
        return self.loan_days * 24 * 3600 * 1_000_000


DEFAULT_POLICY = Policy()
