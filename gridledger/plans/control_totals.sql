SELECT 'data' AS table_name, count(*) AS row_count, sum(end_mwh_2) AS total FROM $outage_fact
UNION ALL SELECT 'db_man_htb_hta_2', count(*), sum(puissance_coupee) FROM $manoeuvre_extract
UNION ALL SELECT 'db_inci_htb', count(*), sum(puissance_coupee) FROM $incident_extract
UNION ALL SELECT 'db_tcel_hta', count(*), sum(energie) FROM $live_readings
