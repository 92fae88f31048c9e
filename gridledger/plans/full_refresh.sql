SELECT table_name, write_order, row_count, column_count, least(row_count, 5)::INT AS preview_count
FROM $control_totals
JOIN (VALUES ('data', 1, 47), ('db_man_htb_hta_2', 2, 13), ('db_inci_htb', 3, 15),
             ('db_tcel_hta', 4, 5)) shapes(table_name, write_order, column_count) USING (table_name)
