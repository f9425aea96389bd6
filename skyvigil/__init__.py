"""Drone fleet monitoring on Spark: zone alerts, silence alerts, bounded history and status."""

__version__ = "0.1.0"
