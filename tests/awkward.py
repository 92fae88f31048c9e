"""Small synthetic inputs with a high rate of edge cases.

Values are drawn from short lists and timestamps from a coarse grid, so duplicate keys, ties and
exact rule boundaries occur far more often than in real data.
"""

from datetime import date, datetime, timedelta
from random import Random

NAN = float("nan")
MICROSECOND = timedelta(microseconds=1)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
FEEDERS = ["F1", "F1", "F1", "F2", "f2", "F2 ", "", "É3", "Ｆ", "\U0001d405", None]
SUBSTATIONS = ["S1", "S1", "S2", "S3", "", None]
DIRECTORATES = ["D1", "D1", "D2", None]
UNITS = [
    "U1",
    "U1",
    " U1\t",
    "U2\u00a0",
    "UNITÉ 3",
    "unite 3",
    "U4",
    "U5",
    "U9",
    "",
    " ",
    None,
]
PLACES = [
    "pole 1",
    "pole 1 ",
    "pole 2",
    "S1",
    "",
    "\u3000",
    'a "long"\nnote ' * 300,
    None,
]
POWERS = [1200.0, 1200.0, 2500.0, 5000.0, 0.5, 0.0, -0.0, -50.0, NAN, None]
SECONDS = [
    None,
    -90,
    0,
    60,
    180,
    180.000001,
    600,
    1800,
    3600,
    86400,
    3 * 86400,
    40 * 86400,
]

# Year ends, a leap day, the hours skipped and repeated by DST, and a mistyped future year.
BOUNDARY_TIMES = [
    datetime(2019, 12, 31, 23),
    datetime(2020, 12, 31, 23),
    datetime(2023, 2, 28, 23),
    datetime(2024, 2, 28, 23),
    datetime(2024, 12, 30, 23),
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 10, 26, 1, 30),
    datetime(2025, 12, 31, 23),
    datetime(2026, 3, 10),
]
ENTRY_TIMES = [
    None,
    datetime(2024, 6, 1),
    datetime(2025, 1, 1),
    datetime(2025, 4, 5) - MICROSECOND,
    datetime(2025, 4, 5),
    datetime(2025, 7, 5),
    datetime(2025, 12, 1),
    datetime(2025, 12, 20),
    datetime(2026, 1, 3),
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the nine input tables of the refresh."""
    rng = Random(seed)
    fact_tables = {
        "meter_readings": [_random_reading(rng) for _ in range(900)],
        "energy_history": [_random_history_row(rng) for _ in range(400)],
        "incidents": [_random_incident(rng) for _ in range(700)],
        "manoeuvres": [_random_manoeuvre(rng) for _ in range(300)],
    }
    for name, rows in fact_tables.items():
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 5)]
        for row in duplicates[::2]:
            if "date_saisie" in row:
                row["date_saisie"] = rng.choice(ENTRY_TIMES)
        fact_tables[name] = rng.sample(rows + duplicates, len(rows) + len(duplicates))
    return fact_tables | _random_lookups(rng)


def _random_reading(rng: Random) -> dict:
    feeder = rng.choice(FEEDERS)
    reading_time = rng.choice(BOUNDARY_TIMES[4:8]) + timedelta(
        days=rng.randint(-12, 2), hours=rng.choice([0, 0, 1])
    )
    typical_values = [100.0] if feeder == "F2" else [96.0, 100.0, 100.0, 101.5, 104.0]
    return {
        "libelle_direction": rng.choice(DIRECTORATES),
        "libelle_ouvrage": rng.choice(["S4", "S5"] if feeder == "É3" else SUBSTATIONS),
        "libelle_depart": feeder,
        "date_releve": _sometimes_null(rng, reading_time),
        "energie_livree": rng.choice(
            [rng.choice(typical_values)] * 25 + [0.0, -5.0, 1e3, NAN, None]
        ),
        "date_saisie": rng.choice(ENTRY_TIMES),
    }


def _random_history_row(rng: Random) -> dict:
    day = date(
        rng.choice([2019, 2020, 2021, 2023, 2024, 2025]),
        rng.choice([1, 2, 3, 12]),
        rng.choice([1, 1, 15]),
    )
    energy = rng.choice([3000.0, 3100.25, 2900.0, 0.0, -10.0, NAN, None])
    return {
        "date_mois": _sometimes_null(rng, day),
        "energie": None if (day.year, day.month) == (2023, 3) else energy,
        "depart": rng.choice(FEEDERS),
        "poste_source": rng.choice(SUBSTATIONS),
        "observation": rng.choice([None, None, "checked", " "]),
    }


def _random_event(rng: Random) -> dict:
    start = rng.choice(BOUNDARY_TIMES) + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    start += timedelta(
        days=rng.choice([0, 0, 0, 1, 3]), minutes=10 * rng.randint(0, 12)
    )
    seconds = rng.choice(SECONDS)
    return {
        "nom_abrege_d": rng.choice(DIRECTORATES),
        "poste_nom_site": rng.choice(SUBSTATIONS),
        "date_heure_debut": _sometimes_null(rng, start),
        "date_heure_fin": (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "nom_expl": rng.choice(FEEDERS),
        "imputation": rng.choice(UNITS),
        "puissance_coupee": rng.choice(POWERS),
        "energie_non_dist": rng.choice([10.0, 10.0, 0.0, NAN, None]),
        "lieu_defaut_hta": rng.choice(PLACES),
        "date_saisie": rng.choice(ENTRY_TIMES),
    }


def _random_incident(rng: Random) -> dict:
    def random_code() -> int | None:
        return rng.choice([1, 2, 3] * 6 + [4, 99, None])

    return _random_event(rng) | {
        "reen_mode": rng.choice(["remote", "on site", None]),
        "resp_incident": rng.choice(["team", "team  ", " team\x1f", None]),
        "signalisation": random_code(),
        "cause": random_code(),
        "code_origine_bcc": random_code(),
    }


def _random_manoeuvre(rng: Random) -> dict:
    return _random_event(rng) | {
        "duree_manoeuvres_travaux_mn": rng.choice([5.0, NAN, None]),
        "nature": rng.choice(["pruning", "pruning\u2009", "Pruning", "  ", None]),
        "resp_end": rng.choice(["team", "team ", "", None]),
        "niveau_tension": rng.choice(["HTA", "hta", None]),
    }


def _random_lookups(rng: Random) -> dict[str, list[dict]]:
    def make_code_rows(key: str, *entries: tuple) -> list[dict]:
        return [{key: code, "description": label} for code, label in entries]

    months = [
        date(year, month, 1)
        for year in range(2020, 2027)
        for month in (1, 2, 3, 10, 12)
    ]
    months = [month for month in months if month != date(2024, 3, 1)]
    months += [date(2025, 4, 15), date(2024, 2, 1), None]
    targets = [2.5, 1.0, 0.5, 1.25, 0.0, NAN, None]
    hierarchy = [
        ("U1", "G1", "A"),
        ("U1\r\n", " G1", "A\u00a0"),
        ("U2", None, "A"),
        ("U2", "G2", "B"),
        ("UNITÉ 3", "G2", " "),
        ("U4", "G2", None),
        ("", "G3", "B"),
        (None, "G3", "B"),
        ("U7", "G3", "C"),
    ]
    return {
        "signal_codes": make_code_rows(
            "code_signal", (1, "s1"), (2, "s2"), (2, "s2"), (3, "s3"), (7, "s7")
        ),
        "cause_codes": make_code_rows(
            "code_cause",
            (1, "a"),
            (1, "b"),
            (2, "c"),
            (3, "c"),
            (4, None),
            (None, "unset"),
        ),
        "origin_codes": make_code_rows(
            "code_origine_bcc", (1, "o1"), (2, "o2 "), (3, "o3"), (4, "o4")
        ),
        "tmc_objectives": [
            {"ligne": line, "debut_mois": month, "objectif_tmc": rng.choice(targets)}
            for line, month in enumerate(months, 2)
        ],
        "unit_structures": [
            {"imputation": unit, "groupement": group, "segment": segment}
            for unit, group, segment in hierarchy
        ],
    }


def _sometimes_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.03 else value
