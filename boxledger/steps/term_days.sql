-- Every reported term with its length, if that is a year.
SELECT DISTINCT $term, if(length IN (365, 366), length, NULL)::INTEGER AS giorni_anno
FROM (SELECT *, data_fine_adesione - data_attivazione AS length FROM ${parse_dates})
