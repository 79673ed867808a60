-- Days served and fraction completed per contract and set of lifecycle dates.
SELECT $contract, data_adesione, data_attivazione, data_fine_adesione, data_revoca, giorni_anno,
       sum(DISTINCT giorni_diff)::BIGINT AS giorni_diff,
       round(sum(DISTINCT giorni_diff) / giorni_anno, 2) + 0.0 AS perc_compl_del_serv_da_rinnovo
FROM ${served_rows}
GROUP BY $contract, data_adesione, data_attivazione, data_fine_adesione, data_revoca, giorni_anno
