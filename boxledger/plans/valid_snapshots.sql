-- Snapshots with a valid one-year term, their dates typed and revocations as reported.
SELECT *
FROM ${parse_dates}
WHERE di_date <= DATE '$loaded_by'
  AND tipo_adesione IS NOT NULL
  AND data_adesione <= data_attivazione
  AND data_fine_adesione - data_attivazione IN (365, 366)
