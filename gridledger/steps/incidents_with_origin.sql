SELECT * FROM $raw_incidents JOIN origin_codes USING (code_origine_bcc)
