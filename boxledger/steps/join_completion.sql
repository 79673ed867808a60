-- Settled rows with their term's fraction completed; null where the contract's key has a null.
SELECT s.* EXCLUDE (revoked), perc_compl_del_serv_da_rinnovo
FROM (SELECT *, coalesce(data_revoca, DATE 'infinity') AS revoked FROM ${service_days}) s
LEFT JOIN (SELECT *, coalesce(data_revoca, DATE 'infinity') AS revoked FROM ${term_ledger})
    USING ($term, data_adesione, revoked)
