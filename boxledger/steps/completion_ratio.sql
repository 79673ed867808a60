-- Settled rows with their own days served as a fraction of the term.
SELECT *, round(giorni_diff / giorni_anno, 2) + 0.0 AS perc_compl_del_serv_da_rinnovo
FROM ${service_days}
