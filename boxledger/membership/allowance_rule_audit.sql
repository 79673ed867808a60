-- Each term's base allowance against the rule in force at its activation.
WITH terms AS (
    SELECT $term,
           first(soglia ORDER BY di_datafile DESC, di_run DESC, soglia DESC)
               FILTER (soglia IS NOT NULL) AS soglia
    FROM ${clean_history}
    GROUP BY ALL
), coded_terms AS (
    SELECT *, translate(trim(COLUMNS('^(categoria|alimentazione|classe)'), ' '), $capitals) AS "\1"
    FROM terms
), rules AS (
    SELECT rule_id, valid_from, valid_to, km_per_year,
           translate(trim(COLUMNS('^(categoria|alimentazione|classe)'), ' '), $capitals) AS "\1"
    FROM allowance_rules
)
SELECT $term, soglia, rule_id, km_per_year,
       CASE WHEN rule_id IS NULL THEN 'no_rule'
            WHEN soglia IS NULL THEN 'not_reported'
            WHEN soglia > km_per_year THEN 'too_high'
            WHEN soglia < km_per_year THEN 'too_low'
            ELSE 'ok' END AS finding
FROM coded_terms t
LEFT JOIN rules r
    ON t.categoria = r.categoria AND t.alimentazione = r.alimentazione AND t.classe = r.classe
   AND data_attivazione BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY $term ORDER BY valid_from DESC, rule_id DESC) = 1
