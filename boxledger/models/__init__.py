"""Spark ML models for revocations, renewals, distance forecasts and driving profiles."""
