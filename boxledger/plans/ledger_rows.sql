-- Readings with their place in the vehicle's ledger, their step and the running distance.
WITH placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY $vehicle
               ORDER BY di_datafile, di_run, di_filename, data_attivazione, km_tot,
                        targa NULLS FIRST, tsp NULLS FIRST, data_adesione, data_fine_adesione,
                        data_revoca NULLS FIRST, data_riattivazione NULLS FIRST,
                        data_raggiungimento_km_max NULLS FIRST, km_max_percorribili, soglia,
                        km_a1_u_eco, km_a1_a_noeco, km_a1_u_noeco, km_a1_a_eco, km_a1_e,
                        km_a2_e, km_a2_u_eco, km_a2_u_noeco, km_a2_a_noeco, km_a2_a_eco,
                        di_week, di_date) AS place
    FROM ${counter_readings}
), changed AS (
    SELECT *, km_tot - lag(km_tot, 1, 0) OVER (PARTITION BY $vehicle ORDER BY place) AS change
    FROM placed
), stepped AS (
    SELECT *, CASE WHEN change > 0 THEN change WHEN change < -100 THEN km_tot ELSE 0 END
               AS diff_km_prev_day
    FROM changed
)
SELECT *, sum(diff_km_prev_day) OVER (PARTITION BY $vehicle ORDER BY di_datafile) AS km_tot_cumulati
FROM stepped
