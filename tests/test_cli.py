"""Test the CLI and site configuration."""

from pathlib import Path

import pytest

from gridledger.cli import main
from gridledger.config import ConfigError, InputConfig, Site
from gridledger.loads.spreadsheets import validate_workbooks
from gridledger.scratch import unique_name
from gridledger.sources.tables import InputError, read_table
from gridledger.statements import expand_references
from tests.derby import embedded_database
from tests.sheets import HISTORY_HEADERS, make_workbook
from tests.support import run_sql, to_sorted_tuples, write_inputs


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    expected_jobs = {
        ("run", "full_refresh"),
        ("run", "load_new_readings"),
        ("stream", "open_outages"),
    }
    assert expected_jobs <= {tuple(line[:2]) for line in lines}
    assert all(len(line) == 3 for line in lines)


def test_superseded_prints_old_version_directories(spark, warehouse, capsys):
    for row_count in (1, 2):
        warehouse.replace("t", spark.range(row_count))
    site_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    assert main(["superseded", "t", *site_args]) == 0
    assert capsys.readouterr().out.split() == [warehouse.versions("t")[1]]


def test_stream_ingests_files_from_landing_directory(spark, awkward, tmp_path):
    namespace = unique_name("cli")
    read_table(spark, awkward, "meter_readings").write.parquet(
        f"{tmp_path}/in/meter_readings"
    )
    site_args = (
        f"--warehouse {tmp_path}/out --namespace {namespace} --state-partitions 2"
    )
    assert (
        main(f"stream monthly_energy --landing {tmp_path}/in {site_args}".split()) == 0
    )
    reading_count_df = spark.sql(
        f"SELECT sum(readings) FROM {namespace}.live_substation_energy"
    )
    assert to_sorted_tuples(reading_count_df) == to_sorted_tuples(
        run_sql(awkward, expand_references("SELECT count(*) FROM $live_readings"))
    )


def test_full_refresh_loads_database_and_workbooks_via_staging(
    spark, tmp_path, monkeypatch
):
    sheets = {
        "history": [HISTORY_HEADERS, ["2023-10-01", 744_000, "f", "s"]],
        "targets": [
            ["DEBUT MOIS", "OBJECTIF TMC"],
            ["2023-11-01", 1],
            ["2023-10-01", 2.5],
        ],
        "units": [
            ["IMPUTATION", "GROUPEMENT", "SEGMENT", "SITE"],
            ["u ", "g", "s", "north"],
        ],
    }
    for name, rows in sheets.items():
        (tmp_path / f"{name}.xlsx").write_bytes(make_workbook(rows))
    manoeuvre = {
        "date_heure_debut": "2023-10-09 08:00",
        "date_heure_fin": "2023-10-09 08:30",
        "puissance_coupee": 1200,
        "imputation": "u",
        "resp_end": "team",
    }
    manoeuvres_df = read_table(
        spark, write_inputs(tmp_path / "works", manoeuvres=[manoeuvre]), "manoeuvres"
    )
    manoeuvres_df = manoeuvres_df.drop("date_saisie")
    namespace = unique_name("cli")
    (tmp_path / "site.toml").write_text(f"""
        input_folder = "{write_inputs(tmp_path / "rest")}"
        settings.run_date = 2024-01-04
        databases.site.url = "${{SITE_DATABASE}}"
        inputs.manoeuvres = {{ database = "site", query = "SELECT * FROM works" }}
        inputs.cause_codes.query = "SELECT 1 AS code_cause, 'wind' AS description"
        inputs.energy_history.workbooks = "{tmp_path}/history.xlsx"
        inputs.tmc_objectives.workbooks = "{tmp_path}/targets.xlsx"
        inputs.unit_structures = {{ workbooks = "{tmp_path}/units.xlsx", extra_headers = ["SITE"] }}

        [destination]
        namespace = "{namespace}"
        root = "{tmp_path}/warehouse"
        staging_database = "site"
        """)
    with embedded_database(spark) as database:
        database.replace_table(
            manoeuvres_df.toDF(*map(str.upper, manoeuvres_df.columns)), "works"
        )
        monkeypatch.setenv("SITE_DATABASE", database.url)
        assert (
            main(["run", "full_refresh", "--config", str(tmp_path / "site.toml")]) == 0
        )
        assert database.read(spark, "temp_df_data").count() == 1
    outages_df = spark.table(f"{namespace}.data")
    assert to_sorted_tuples(outages_df, "TMC mm (PmoyJ)", "cumul obj tmc", "site") == [
        (36, 3.5, "north")
    ]


def test_missing_or_invalid_workbooks_raise_input_error(spark, tmp_path):
    site = Site(inputs={"energy_history": InputConfig(workbooks=str(tmp_path))})
    with pytest.raises(InputError, match="No workbook"):
        read_table(spark, site.open_source(spark), "energy_history")
    (tmp_path / "good.xlsx").write_bytes(make_workbook([HISTORY_HEADERS]))
    (tmp_path / "wrong.xlsx").write_bytes(make_workbook([HISTORY_HEADERS[1:]]))
    with pytest.raises(InputError, match="wrong.xlsx .* no header date_mois"):
        read_table(spark, site.open_source(spark), "energy_history")


def test_workbook_validation_infers_file_kind_from_directory(spark, tmp_path):
    for subdir in ("history/north", "objectives", "other"):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "envoi é.XLSX").write_bytes(
            make_workbook([HISTORY_HEADERS, [1]])
        )
    site = Site(inputs={"workbooks": InputConfig(workbooks=str(tmp_path))})
    statuses = to_sorted_tuples(
        validate_workbooks(spark, site.open_source(spark)), "file_kind", "status"
    )
    assert statuses == [
        ("", "ok"),
        ("history", "ok"),
        ("objectives", "missing_headers"),
    ]


def test_extra_columns_preserve_numeric_values_as_strings(spark, tmp_path):
    rows = [[None] * 4 + [code] for code in (0.5, 12_000_000, "a")]
    (tmp_path / "history.xlsx").write_bytes(
        make_workbook([[*HISTORY_HEADERS, "Code No."], *rows])
    )
    config = InputConfig(workbooks=str(tmp_path), extra_headers=["Code No."])
    source = Site(inputs={"energy_history": config}).open_source(spark)
    history_df = read_table(spark, source, "energy_history").distinct()
    assert to_sorted_tuples(history_df, "code no.") == [("0.5",), ("12000000",), ("a",)]


def test_example_config_loads_and_omits_secrets_from_repr(monkeypatch):
    # Dummy password for this test only.
    for env_var in ("METERING_PASSWORD", "CONTROL_ROOM_PASSWORD"):
        monkeypatch.setenv(env_var, "not-a-password")
    site = Site.load(Path(__file__).parent.parent / "site.example.toml")
    assert site.databases["metering"].options["password"] == "not-a-password"
    assert "not-a-password" not in repr(site)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('inputs.incident.parquet = "x"', "Unknown inputs: incident"),
        ('inputs.incidents = { database = "d", table = "t" }', "Unknown databases: d"),
        ('inputs.incidents = { parquet = "x", table = "t" }', "exactly one"),
        ('databases.d.url = "${GRIDLEDGER_UNSET}"', "GRIDLEDGER_UNSET"),
        ('destination.name = "x"', "name"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        Site.load(tmp_path / "site.toml")


@pytest.mark.parametrize(
    "command",
    [
        "run monthly_energy",
        "run monthly_energy --option colour=1",
        "run monthly_energy --save-as energy",
        "stream open_outages --landing nowhere",
    ],
)
def test_incomplete_command_fails_and_logs_error(spark, command, caplog):
    assert main(command.split()) == 2
    assert caplog.records[-1].levelname == "ERROR"
