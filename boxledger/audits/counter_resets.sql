-- Ledger rows on which the counter fell by more than 100 km.
WITH paired AS (
    SELECT *, lag(struct_pack(di_datafile, tsp, data_attivazione))
              OVER (PARTITION BY $vehicle ORDER BY place) AS previous
    FROM ${ledger_rows}
)
SELECT $vehicle, row_number() OVER (PARTITION BY $vehicle ORDER BY place) AS reset_no,
       di_datafile, previous.di_datafile AS prev_day, tsp,
       km_tot::DOUBLE AS km_tot, (km_tot - change)::DOUBLE AS prev_km_tot,
       CASE WHEN place = 1 THEN 'first_reading'
            WHEN tsp IS DISTINCT FROM previous.tsp THEN 'provider_change'
            WHEN data_attivazione <> previous.data_attivazione THEN 'new_term'
            WHEN km_tot = 0 THEN 'zero_reading'
            WHEN di_datafile - prev_day > 1 THEN 'missing_days'
            ELSE 'unexplained' END AS cause
FROM paired
WHERE change < -100
