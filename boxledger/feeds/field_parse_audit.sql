-- Null, blank, readable and unreadable values per provider and field.
WITH judged AS (
    SELECT tsp, field, text,
           CASE WHEN text IS NULL THEN 'null'
                WHEN trim(text, ' ') = '' THEN 'blank'
                WHEN if(field LIKE 'data%',
                        try_strptime(regexp_extract(text, '$day_first'), '%d-%m-%Y') IS NOT NULL,
                        regexp_matches(replace(trim(text, ' '), ',', '.'), '$plain_decimal'))
                THEN 'ok'
                ELSE 'unreadable' END AS state,
           count(*) OVER (PARTITION BY tsp, field, text) AS frequency
    FROM box_snapshots UNPIVOT INCLUDE NULLS (text FOR field IN (
        COLUMNS('^(a[12]_|data_(adesione|attivazione|fine_adesione|revoca|riattivazione))')))
)
SELECT tsp, field,
       count(*) FILTER (state = 'null') AS n_null,
       count(*) FILTER (state = 'blank') AS n_blank,
       count(*) FILTER (state = 'ok') AS n_ok,
       count(*) FILTER (state = 'unreadable') AS n_unreadable,
       first(text ORDER BY frequency DESC, text) FILTER (state = 'unreadable') AS top_unreadable
FROM judged
GROUP BY ALL
