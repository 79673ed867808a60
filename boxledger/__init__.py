"""Spark jobs for black-box telemetry of vehicles on yearly mileage contracts."""

__version__ = "0.1.0"
