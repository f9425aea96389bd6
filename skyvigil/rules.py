"""Monitoring rules. Operators take them as default arguments, so each can be overridden."""

from datetime import timedelta

# A drone that does not report for longer than this is considered missing.
SILENCE_TIMEOUT = timedelta(minutes=2)

# Number of reports retained per drone in the recent history. Older reports are archived.
RETAINED_REPORTS = 10

# Maximum zone name length, in Unicode code points.
MAX_ZONE_NAME_LENGTH = 20

# Bounded sweep settings: run interval, lookback window from a shard's latest deadline,
# maximum drones alerted per shard in one pass, and number of registry shards.
SWEEP_INTERVAL = timedelta(milliseconds=250)
SWEEP_BAND = timedelta(milliseconds=500)
SWEEP_CAP = 300
SWEEP_SHARDS = 8

# Live jobs reject a report whose event time and arrival time differ by more than this, in either direction.
CLOCK_TOLERANCE = timedelta(minutes=5)
