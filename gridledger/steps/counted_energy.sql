SELECT *, IF(seconds <= 180, 0, end_kwh) AS end_kwh_2 FROM $recomputed_energy
