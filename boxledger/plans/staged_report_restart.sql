-- A resumed run publishes the same rows as an uninterrupted one.
SELECT * FROM ${lifecycle_report}
