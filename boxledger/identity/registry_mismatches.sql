-- Fields on which a term and the register record in force at its activation disagree.
WITH terms AS (
    SELECT DISTINCT $term FROM ${clean_history} WHERE targa_hmac IS NOT NULL
), matched AS (
    SELECT *, (SELECT r FROM vehicle_registry r
               WHERE r.targa_hmac = terms.targa_hmac AND valid_from <= data_attivazione
               ORDER BY valid_from DESC, record_id DESC LIMIT 1) AS record
    FROM terms
), compared AS (
    SELECT $term,
           unnest(['categoria_veicolo', 'alimentazione_veicolo', 'classe_ambientale']) AS field,
           record.record_id AS record_id,
           unnest([categoria_veicolo, alimentazione_veicolo, classe_ambientale]) AS declared,
           unnest([record.categoria_veicolo, record.alimentazione_veicolo,
                   record.classe_ambientale]) AS registered
    FROM matched
    WHERE record IS NOT NULL
)
SELECT * FROM compared
WHERE translate(trim(declared, ' '), $capitals)
      IS DISTINCT FROM translate(trim(registered, ' '), $capitals)
UNION ALL
SELECT $term, 'unregistered', NULL, NULL, NULL FROM matched WHERE record IS NULL
