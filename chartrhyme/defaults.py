"""Default sizes and names. Jobs accept arguments to override them."""

RT_SIZE = 59
"""Number of bars in a snapshot, and therefore in each window it is compared with."""

HIST_SIZE = 629
"""Number of historical bars per symbol, for jobs that limit the history."""

HORIZON = 10
"""Forecast horizon, in bars."""

BATCH_SECONDS = 300
"""Batch interval of the streaming service, in seconds."""

LATE_SECONDS = 600
"""A trade is late if it arrives more than this many seconds after its event time."""

LIVE_TOPICS = ("live_bars",)
"""Kafka topics for live snapshots."""
