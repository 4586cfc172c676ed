"""Default reference timestamps for jobs that run on the March 2020 archive."""

from datetime import UTC, datetime

# The evening peak of the archive's last day, when all feeds were running.
REPORT_TIME = datetime(2020, 3, 22, 16, 30, tzinfo=UTC)
PEAK_HOUR = datetime(2020, 3, 22, 16, tzinfo=UTC)
EVENING_HOURS = tuple(
    datetime(2020, 3, 22, hour, tzinfo=UTC) for hour in (15, 16, 17, 18)
)

# Batch boundaries for replaying messages by arrival time.
ARRIVAL_CUTOFFS = (
    datetime(2020, 3, 22, 16, 20, tzinfo=UTC),
    datetime(2020, 3, 22, 16, 40, tzinfo=UTC),
)

# Train/test split: models are trained on earlier data and evaluated on later data.
TRAINING_END = datetime(2020, 3, 22, tzinfo=UTC)
