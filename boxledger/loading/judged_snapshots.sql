-- Every snapshot with the reason for which it is rejected, if any.
SELECT * EXCLUDE (day_adesione, day_attivazione, day_fine_adesione),
       CASE WHEN list_count([tipo_adesione, data_adesione, data_attivazione,
                             data_fine_adesione]) < 4 THEN 'missing_required'
            WHEN list_count([day_adesione, day_attivazione, day_fine_adesione]) < 3 THEN 'bad_date'
            WHEN day_fine_adesione - day_attivazione NOT IN (365, 366) THEN 'term_length'
            WHEN day_adesione > day_attivazione THEN 'joined_after_activation'
       END AS reason
FROM (
    SELECT *, try_strptime(
               regexp_extract(COLUMNS('^data_(adesione|attivazione|fine_adesione)$'), '$day_first'),
               '%d-%m-%Y')::DATE AS "day_\1"
    FROM box_snapshots
)
