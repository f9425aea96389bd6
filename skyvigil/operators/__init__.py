"""DataFrame transformations that do not reference storage paths or read the wall clock.

Every operator assumes its input may be heavily skewed towards one drone, zone, location or
duplicate row. `sequences`, `joins`, `spatial` and `components` provide generic skew handling,
and the other modules apply it to fleet data.
"""
