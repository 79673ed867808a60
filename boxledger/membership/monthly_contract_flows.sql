-- Terms that start and end per provider and month, with the running balance.
WITH terms AS ${term_rows},
flows AS (
    SELECT tsp, data_attivazione AS day, if(term_no = 1, 'first', 'further') AS kind FROM terms
    UNION ALL
    SELECT tsp, ended_on, if(ended_on < data_fine_adesione, 'early', 'full') FROM terms
), months AS (
    SELECT tsp, date_trunc('month', day)::DATE AS month_start,
           count(*) FILTER (kind = 'first') AS first_terms,
           count(*) FILTER (kind = 'further') AS further_terms,
           count(*) FILTER (kind = 'early') AS ended_early,
           count(*) FILTER (kind = 'full') AS ended_in_full
    FROM flows
    GROUP BY ALL
)
SELECT *, (sum(first_terms + further_terms - ended_early - ended_in_full)
           OVER (PARTITION BY tsp ORDER BY month_start))::BIGINT AS balance
FROM months
