-- Vehicles of each monthly intake that report in each later month.
WITH reports AS (
    SELECT [$vehicle] AS vehicle, data_attivazione,
           min(data_attivazione) OVER (PARTITION BY $vehicle) AS first_activation,
           date_trunc('month', first_activation)::DATE AS cohort_month,
           date_diff('month', cohort_month, di_datafile)::INTEGER AS months_since
    FROM ${clean_history}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT vehicle) AS cohort_size FROM reports GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size,
       count(DISTINCT vehicle) AS reporting,
       count(DISTINCT vehicle) FILTER (data_attivazione > first_activation) AS on_later_term,
       reporting / cohort_size AS retention
FROM reports JOIN cohorts USING (cohort_month)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
