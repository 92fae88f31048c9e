SELECT make_date(annee, mois, 1) AS debut_mois, energie, nombre_heures FROM $monthly_energy
