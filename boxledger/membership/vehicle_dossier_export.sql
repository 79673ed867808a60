-- One document per plate with all its terms.
SELECT targa_hmac, count(*)::INTEGER AS n_terms, min(data_attivazione) AS first_activation,
       sum(km)::DOUBLE AS total_km,
       list(struct_pack(data_attivazione, data_fine_adesione, tsp, revoked_on, outcome,
                        km := km::DOUBLE)
            ORDER BY data_attivazione, data_fine_adesione, tsp NULLS FIRST,
                     revoked_on NULLS FIRST, outcome, km) AS terms
FROM ${term_rows}
WHERE targa_hmac IS NOT NULL
GROUP BY targa_hmac
