-- One figure of days served per contract and set of lifecycle dates.
SELECT * EXCLUDE (perc_compl_del_serv_da_rinnovo) FROM ${term_ledger}
