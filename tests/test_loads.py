"""Incremental loads are idempotent and independent of load order."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from gridledger.functions.clock import parse_timestamp
from gridledger.loads.incidents import (
    QUARANTINE_TABLE,
    TEXT_LOAD_TABLE,
    load_text_times,
    merge_incident_load,
)
from gridledger.loads.readings import load_new_readings
from gridledger.operators.frames import literal_table
from gridledger.sources.tables import read_table
from gridledger.statements import load_statement
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    to_sorted_tuples,
    write_inputs,
)


def test_incident_merge_is_idempotent_and_order_independent(spark, awkward, warehouse):
    incidents_df = read_table(spark, awkward, "incidents")
    for load_number in (2, 0, 2, 1):
        batch_df = incidents_df.filter(pmod(F.hash("date_saisie"), 3) == load_number)
        stored_df = merge_incident_load(
            spark, {"incidents": batch_df}, warehouse, load_number
        )
    assert_tables_equal(
        stored_df, run_sql(awkward, load_statement("merge_incident_load"))
    )
    null_key_df = incidents_df.filter("nom_expl IS NULL OR date_heure_debut IS NULL")
    assert_tables_equal(
        warehouse.read(QUARANTINE_TABLE).drop("load_number"), null_key_df
    )


@pytest.fixture
def export(tmp_path):
    """Return a function that writes input tables to a new directory on each call."""
    export_ids = count()
    return lambda **tables: write_inputs(tmp_path / str(next(export_ids)), **tables)


@pytest.fixture
def load(spark, warehouse):
    """Return a function that loads new readings and lists the rewritten month numbers."""

    def run_load(source, **options):
        months_df = load_new_readings(spark, source, warehouse=warehouse, **options)
        return [month.month for (month,) in to_sorted_tuples(months_df)]

    return run_load


@pytest.fixture
def readings(tmp_path):
    timestamps = [
        ("2025-01-10", None),
        ("2025-02-10", "2025-02-11"),
        ("2025-03-10", "2025-03-11"),
        ("2025-02-10", "2025-04-01"),
        ("2025-02-10", "2025-04-01"),
        ("2025-04-10", "2025-04-11"),
    ]
    rows = [
        {"date_releve": read_at, "date_saisie": entered_at}
        for read_at, entered_at in timestamps
    ]
    return write_inputs(tmp_path, meter_readings=rows)


def make_reading(month, entered_at, kwh=1.0):
    return {
        "date_releve": f"2025-{month:02}-10",
        "date_saisie": entered_at,
        "energie_livree": kwh,
    }


TIMESTAMP_PARSE_CASES = {
    "31/12/2025 08:05:07": "2025-12-31 08:05:07",
    # Falls in a DST gap in the session time zone.
    "30/03/2025 02:30:00": "2025-03-30 02:30:00",
    "01/01/0001 00:00:00": "0001-01-01 00:00:00",
    "12/31/2025 08:05:07": None,
    "29/02/2025 08:05:07": None,
    "31/12/2025 08:05:07.250000": None,
    "31/12/2025 24:00:00": None,
    " 31/12/2025 08:05:07": None,
    "": None,
    None: None,
}


def test_invalid_timestamps_abort_strict_load_but_not_lenient_load(spark, warehouse):
    rows = [(text, None) for text in TIMESTAMP_PARSE_CASES]
    raw_df = literal_table(spark, rows, "start_text string, end_text string")
    pattern = "dd/MM/yyyy HH:mm:ss"
    with pytest.raises(PySparkException, match="Not a time of the form dd/MM/yyyy"):
        load_text_times(raw_df, pattern, True, warehouse)
    assert not warehouse.exists(TEXT_LOAD_TABLE)

    stored_df = load_text_times(raw_df, pattern, False, warehouse)
    parsed_df = stored_df.selectExpr(
        "start_text", "string(date_heure_debut)", "bad_values"
    )
    expected = [
        (text, parsed, text is not None and not parsed)
        for text, parsed in TIMESTAMP_PARSE_CASES.items()
    ]
    assert_rows_equal(to_sorted_tuples(parsed_df), expected)
    assert (
        load_text_times(
            stored_df.filter("bad_values = 0"), pattern, True, warehouse
        ).count()
        == 4
    )


def test_parse_timestamp_defaults_to_iso_format(spark):
    raw_df = literal_table(
        spark, [("2025-03-30T02:30:00.5",), ("soon",)], "value string"
    )
    lenient_df = raw_df.select(parse_timestamp("value", strict=False).cast("string"))
    assert to_sorted_tuples(lenient_df) == [(None,), ("2025-03-30 02:30:00.5",)]
    with pytest.raises(PySparkException, match="soon"):
        raw_df.select(parse_timestamp("value")).collect()
