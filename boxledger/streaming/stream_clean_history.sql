-- The stream ends with the same rows as the batch job.
SELECT * FROM ${km_totals}
