-- Settled ledger rows with the days served that each of them shows.
SELECT *,
       lead(data_attivazione) OVER (
           PARTITION BY $contract ORDER BY data_revoca NULLS FIRST, data_attivazione, place)
           AS next_activation,
       (data_fine_adesione - data_attivazione)::INTEGER AS giorni_anno,
       CASE WHEN data_revoca >= data_fine_adesione THEN giorni_anno
            WHEN data_revoca IS NOT NULL THEN data_revoca - data_attivazione
            WHEN next_activation > data_fine_adesione THEN giorni_anno
            ELSE 0 END::BIGINT AS giorni_diff
FROM ${event_rows}
