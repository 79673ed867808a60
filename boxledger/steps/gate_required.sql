-- Snapshots that state a kind of membership and the three dates of a term.
SELECT * FROM box_snapshots
WHERE tipo_adesione IS NOT NULL
  AND COLUMNS('^data_(adesione|attivazione|fine_adesione)$') IS NOT NULL
