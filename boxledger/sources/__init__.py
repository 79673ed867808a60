"""Readers for input tables and writers for stages, reports and exports."""
