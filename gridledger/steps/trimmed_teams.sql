SELECT resp_incident, rtrim(resp_incident, $whitespace) AS respo FROM incidents
