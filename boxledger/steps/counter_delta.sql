-- Each reading with the distance since the vehicle's previous one.
SELECT * EXCLUDE (km_tot_cumulati) FROM ${running_total}
