-- Each term's last reading against its limit.
SELECT $term,
       km_tot::DOUBLE AS km_used,
       km_max_percorribili AS km_limit,
       if(km_limit > 0, km_used / km_limit, NULL) AS used_share,
       if(km_limit > 0, greatest(km_tot - km_limit, 0), NULL)::DOUBLE AS km_over,
       min(di_datafile) FILTER (km_max_percorribili > 0 AND km_max_percorribili <= km_tot)
           OVER term AS reached_on,
       min(try_strptime(regexp_extract(data_raggiungimento_km_max, '$day_first'), '%d-%m-%Y')::DATE)
           OVER term AS declared_on,
       CASE WHEN reached_on IS NULL AND declared_on IS NULL THEN 'within_limit'
            WHEN reached_on IS NULL THEN 'unsupported'
            WHEN declared_on IS NULL THEN 'undeclared'
            ELSE 'confirmed' END AS finding
FROM ${ledger_rows}
WINDOW term AS (PARTITION BY $term)
QUALIFY place = max(place) OVER term
