-- Terms ranked by the share of economical km on their last row.
WITH last_rows AS (
    SELECT $term, (100 * km_tot_eco)::HUGEINT AS eco, (100 * km_tot_noeco)::HUGEINT AS noeco
    FROM ${ledger_rows}
    QUALIFY place = max(place) OVER (PARTITION BY $term)
)
SELECT $term, eco / 100 AS km_eco, noeco / 100 AS km_noeco,
       ((100000 * eco) // (eco + noeco) + 5) // 10 / 10000 AS eco_share,
       rank() OVER (peers ORDER BY eco_share DESC) AS eco_rank,
       count(*) OVER peers AS n_peers
FROM last_rows
WHERE eco >= 0 AND noeco >= 0 AND eco + noeco >= 10000
WINDOW peers AS (PARTITION BY categoria_veicolo, year(data_attivazione))
