-- Distance and vehicles by category, fuel, emission class and year, with every subtotal.
SELECT categoria_veicolo, alimentazione_veicolo, classe_ambientale, file_year,
       grouping(categoria_veicolo, alimentazione_veicolo, classe_ambientale, file_year)::INTEGER
           AS rolled_up,
       count(DISTINCT vehicle) AS vehicles,
       sum(diff_km_prev_day)::DOUBLE AS km,
       km / vehicles AS km_per_vehicle
FROM (SELECT *, year(di_datafile)::INTEGER AS file_year, [$vehicle] AS vehicle FROM ${ledger_rows})
GROUP BY CUBE (categoria_veicolo, alimentazione_veicolo, classe_ambientale, file_year)
HAVING count(*) > 0
