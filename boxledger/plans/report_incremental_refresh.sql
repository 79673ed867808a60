-- A refreshed report holds the same rows as one computed from scratch.
SELECT * FROM ${lifecycle_report}
