-- The same rows as the stored stage of totals.
SELECT * FROM ${km_totals}
