"""Incident analytics on Spark: cleaning, sensor-series repair, spatial
assignment, exposure-normalised rates and cross-filtered rollups of
time-stamped, geolocated crash records, as composable DataFrame jobs."""

__version__ = "0.1.0"
