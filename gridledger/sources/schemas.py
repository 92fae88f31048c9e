"""Declared schemas for all inputs. Column names are in French to match the source systems."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Columns shared by incidents and manoeuvres and used by most jobs.
START = "date_heure_debut"
END = "date_heure_fin"
ENTERED_AT = "date_saisie"
ASSET = "nom_expl"
SUBSTATION = "poste_nom_site"
DIRECTORATE = "nom_abrege_d"
POWER = "puissance_coupee"


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "meter_readings": _table(
        libelle_direction=TEXT,
        libelle_ouvrage=TEXT,
        libelle_depart=TEXT,
        date_releve=TIMESTAMP_NTZ,
        energie_livree=NUMBER,
        date_saisie=TIMESTAMP_NTZ,
    ),
    "energy_history": _table(
        date_mois=DATE, energie=NUMBER, depart=TEXT, poste_source=TEXT, observation=TEXT
    ),
    "incidents": _table(
        nom_abrege_d=TEXT,
        poste_nom_site=TEXT,
        date_heure_debut=TIMESTAMP_NTZ,
        date_heure_fin=TIMESTAMP_NTZ,
        nom_expl=TEXT,
        imputation=TEXT,
        puissance_coupee=NUMBER,
        energie_non_dist=NUMBER,
        lieu_defaut_hta=TEXT,
        reen_mode=TEXT,
        resp_incident=TEXT,
        signalisation=INTEGER,
        cause=INTEGER,
        code_origine_bcc=INTEGER,
        date_saisie=TIMESTAMP_NTZ,
    ),
    "manoeuvres": _table(
        date_heure_debut=TIMESTAMP_NTZ,
        date_heure_fin=TIMESTAMP_NTZ,
        nom_abrege_d=TEXT,
        poste_nom_site=TEXT,
        nom_expl=TEXT,
        lieu_defaut_hta=TEXT,
        puissance_coupee=NUMBER,
        duree_manoeuvres_travaux_mn=NUMBER,
        energie_non_dist=NUMBER,
        nature=TEXT,
        imputation=TEXT,
        resp_end=TEXT,
        niveau_tension=TEXT,
        date_saisie=TIMESTAMP_NTZ,
    ),
    "signal_codes": _table(code_signal=INTEGER, description=TEXT),
    "cause_codes": _table(code_cause=INTEGER, description=TEXT),
    "origin_codes": _table(code_origine_bcc=INTEGER, description=TEXT),
    "tmc_objectives": _table(ligne=INTEGER, debut_mois=DATE, objectif_tmc=NUMBER),
    "unit_structures": _table(imputation=TEXT, groupement=TEXT, segment=TEXT),
    "workbooks": _table(
        file_path=TEXT,
        file_kind=TEXT,
        modified_at=TIMESTAMP_NTZ,
        file_bytes=BinaryType(),
    ),
}

LARGE_INPUTS = ("meter_readings", "energy_history", "incidents", "manoeuvres")
EVENT_INPUTS = ("incidents", "manoeuvres")
REFRESH_INPUTS = tuple(name for name in SCHEMAS if name != "workbooks")

# The event-time column of each large input.
TIME_COLUMNS = {
    "meter_readings": "date_releve",
    "energy_history": "date_mois",
    "incidents": START,
    "manoeuvres": START,
}

# Not every source system provides these, and the refresh does not require them.
OPTIONAL_COLUMNS = (ENTERED_AT, "observation")

# Manually maintained sheets may have extra columns. In the history they distinguish otherwise
# identical rows; in the hierarchy they are passed through to the outage table.
INPUTS_ALLOWING_EXTRA_COLUMNS = ("energy_history", "unit_structures")

# Maps alternative source column names (lowercased) to their canonical names.
SOURCE_COLUMN_ALIASES = {
    "duree_manoeuvres_travaux(mn)": "duree_manoeuvres_travaux_mn",
    "debut mois": "debut_mois",
    "objectif tmc": "objectif_tmc",
}
