"""Default timestamps for the named queries.

Queries never read the system clock, so results are deterministic for the same input tables. The
CLI passes in the current time explicitly.
"""

from datetime import UTC, datetime

RUN_TIME = datetime(2026, 2, 1, tzinfo=UTC)
FORECAST_TIME = datetime(2026, 2, 1, 6, tzinfo=UTC)

# When there are no folds, rows with a forecast origin before this time form the training set.
TRAINING_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)

# Loads at or after this time are not yet in the stored daily mart.
LOAD_CUTOFF = datetime(2025, 12, 15, tzinfo=UTC)

REVISED_YEAR = 2025
