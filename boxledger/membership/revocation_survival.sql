-- The Kaplan-Meier curve of terms against revocation, per emission class.
WITH terms AS (
    SELECT classe_ambientale,
           (least(ended_on, DATE '$run_date') - data_attivazione)::INTEGER AS duration_days,
           revoked_on < data_fine_adesione AND revoked_on <= DATE '$run_date' AS cut_short,
           count(*) OVER (PARTITION BY classe_ambientale ORDER BY duration_days DESC) AS at_risk
    FROM ${term_rows}
    WHERE data_attivazione <= DATE '$run_date'
), steps AS (
    SELECT classe_ambientale, duration_days, at_risk, count(*) AS revoked
    FROM terms
    WHERE cut_short
    GROUP BY ALL
)
SELECT *, product(1 - revoked / at_risk)
          OVER (PARTITION BY classe_ambientale ORDER BY duration_days) AS survival
FROM steps
