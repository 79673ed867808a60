"""Audits of the daily job's decisions and of the boxes that supply its data."""
