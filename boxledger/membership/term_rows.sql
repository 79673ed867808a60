-- Each vehicle's terms in sequence, with exact distances.
WITH terms AS (
    SELECT $term, min(data_revoca) AS revoked_on, sum(diff_km_prev_day) AS km
    FROM ${event_rows}
    GROUP BY ALL
)
SELECT $term,
       (row_number() OVER in_sequence)::INTEGER AS term_no,
       revoked_on,
       greatest(data_attivazione, least(revoked_on, data_fine_adesione)) AS ended_on,
       km,
       lead(data_attivazione) OVER in_sequence AS next_activation,
       (next_activation - data_fine_adesione)::INTEGER AS gap_days,
       CASE WHEN revoked_on IS NOT NULL THEN 'revoked'
            WHEN gap_days <= 90 THEN 'renewed'
            WHEN DATE '$run_date' - data_fine_adesione > 90 THEN 'lapsed'
            ELSE 'open' END AS outcome
FROM terms
WINDOW in_sequence AS (
    PARTITION BY $vehicle ORDER BY data_attivazione, data_fine_adesione, tsp NULLS FIRST)
