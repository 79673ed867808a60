-- Settled rows with their contract's totals; 0 where its key has a null.
SELECT s.* EXCLUDE (giorni_anno, giorni_diff),
       coalesce(totale_rinnovi, 0) AS totale_rinnovi, coalesce(totale_revoche, 0) AS totale_revoche
FROM ${service_days} s LEFT JOIN ${contract_totals} USING ($contract)
