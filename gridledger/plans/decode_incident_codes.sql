SELECT i.* EXCLUDE (signalisation, cause, code_origine_bcc),
       s.description AS signalisation, c.description AS cause, o.description AS origine
FROM $raw_incidents i
JOIN signal_codes s ON s.code_signal = i.signalisation
JOIN cause_codes c ON c.code_cause = i.cause
JOIN origin_codes o ON o.code_origine_bcc = i.code_origine_bcc
