-- Cleaned snapshots with exact counters and totals.
WITH uncounted AS ${clean_history} SELECT * FROM ${counter_totals}
