"""Tests for reading, validating and merging workbooks."""

from datetime import date, timedelta
from random import Random

from gridledger.loads.history import merge_history_workbooks
from gridledger.loads.spreadsheets import (
    QUARANTINE_TABLE,
    read_history_workbooks,
    read_objective_workbooks,
    read_structure_workbooks,
    validate_workbooks,
)
from gridledger.sources.xlsx import read_first_sheet
from gridledger.steps.values import history_date_cells
from tests.sheets import HISTORY_HEADERS, MAIN_NS, RawCell, make_workbook, workbook_row
from tests.support import (
    assert_rows_equal,
    sample_folder,
    to_sorted_tuples,
    write_inputs,
)

ERROR = RawCell('t="e"><v>#REF!</v>')
FIRST_SHEET_PATH = "xl/worksheets/sheet2.xml"


def make_history_file(path, rows, saved="2025-01-01", **options):
    return workbook_row(
        path, "history", make_workbook([HISTORY_HEADERS, *rows], **options), saved
    )


def test_history_workbooks_round_trip(spark, tmp_path):
    rng, files, expected = Random(7), [], []
    for file_index in range(30):
        use_1904_epoch, column_order = file_index % 2 == 1, rng.sample(range(5), 5)
        epoch = date(1904, 1, 1) if use_1904_epoch else date(1899, 12, 30)
        sheet = [[*HISTORY_HEADERS, "Observation"]]
        for sheet_row in range(2, rng.randint(2, 40)):
            serial = rng.randint(100, 60_000)
            energy = rng.choice([rng.random(), None])
            texts = rng.choices([" é\t<&>\n", "\U0001d405", "", "x" * 3000, None], k=3)
            sheet.append([serial + 0.75, energy, *texts])
            expected.append(
                (
                    f"f {file_index}",
                    sheet_row,
                    epoch + timedelta(serial),
                    energy,
                    *texts,
                )
            )
        content = make_workbook(
            [[row[i] for i in column_order] for row in sheet], use_1904_epoch
        )
        files.append(workbook_row(f"f {file_index}", "history", content))
    history_df = read_history_workbooks(spark, write_inputs(tmp_path, workbooks=files))
    assert_rows_equal(to_sorted_tuples(history_df), expected)


def test_parses_all_cell_types(spark, tmp_path):
    rich_text = (
        "<r><t>Dé</t></r><r><rPr><b/></rPr><t>part</t></r><rPh><t>hint</t></rPh>"
    )
    rows = [
        [
            45658,
            RawCell("><f>1+2</f><v>3</v>"),
            RawCell(f't="inlineStr"><is>{rich_text}</is>'),
            "a_x000D_b",
        ],
        [],
        [RawCell('s="1">'), RawCell("><f>A1</f>")],
        [ERROR],
        ["2025-02-01", "12", 7, RawCell('t="str"><f>A1</f><v>text</v>')],
        [RawCell('t="d"><v>2025-03-01T08:00:00</v>'), RawCell('t="b"><v>1</v>')],
        [None, None, None, None, None, "beside the table"],
    ]
    source = write_inputs(tmp_path, workbooks=[make_history_file("f", rows)])
    assert [
        row[1:-1] for row in to_sorted_tuples(read_history_workbooks(spark, source))
    ] == [
        (2, date(2025, 1, 1), 3, "Départ", "a\rb"),
        (5, None, None, None, None),
        (6, date(2025, 2, 1), None, None, "text"),
        (7, date(2025, 3, 1), None, None, None),
        (8, None, None, None, None),
    ]


def test_date_cells_parse_to_null_unless_valid(spark, tmp_path):
    cases = {
        1: date(1900, 1, 1),
        59: date(1900, 2, 28),
        60: None,
        61: date(1900, 3, 1),
        2958465.5: date(9999, 12, 31),
        2958466: None,
        1e300: None,
        -1: None,
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-09\n": None,
        "2024-02-09 10:00": None,
        "0000-01-01": None,
    }
    source = write_inputs(
        tmp_path, workbooks=[make_history_file("f", [[cell] for cell in cases])]
    )
    parsed_rows = to_sorted_tuples(
        history_date_cells(spark, source), "sheet_row", "date_mois"
    )
    assert [parsed_date for _, parsed_date in parsed_rows] == list(cases.values())


def test_missing_row_and_cell_references_default_to_next_position():
    xml = (
        f'<x:worksheet xmlns:x="{MAIN_NS}"><x:sheetData><x:row r="4"/><x:row>'
        '<x:c><x:v>1</x:v></x:c><x:c r="AB5"/><x:c><x:v>2</x:v></x:c>'
        "</x:row></x:sheetData></x:worksheet>"
    )
    assert read_first_sheet(
        make_workbook([], replaced_parts={FIRST_SHEET_PATH: xml})
    ).rows == {5: {1: 1, 29: 2}}


def test_invalid_files_are_quarantined_without_affecting_valid_files(
    spark, tmp_path, warehouse
):
    valid_file = make_history_file("good", [[45658, 1, "a", "b"], [], [ERROR]])
    # The corrupt files are synthetic test data.
    truncated_xml = (
        f'<worksheet xmlns="{MAIN_NS}"><sheetData><row r="2"><c><v>1</v></c></row><row'
    )
    files = [
        valid_file,
        make_history_file("headers only", []),
        workbook_row(
            "misnamed", "history", make_workbook([["depart", "energie ", 5], [1]])
        ),
        workbook_row("other kind", "notes", make_workbook([["a"], [1]])),
        workbook_row("x cut off", "history", valid_file["file_bytes"][:-30]),
        workbook_row("x empty", "history", b""),
        make_history_file("x no sheet", [], replaced_parts={FIRST_SHEET_PATH: None}),
        make_history_file(
            "x unfinished", [], replaced_parts={FIRST_SHEET_PATH: truncated_xml}
        ),
    ]
    source = write_inputs(tmp_path, workbooks=files)
    assert [
        row[2:]
        for row in to_sorted_tuples(validate_workbooks(spark, source, warehouse))
    ] == [
        ("ok", None, 2),
        ("empty", None, 0),
        ("missing_headers", "date_mois,energie,poste_source", 1),
        ("ok", None, 1),
        *[("unreadable", None, None)] * 4,
    ]
    invalid_files = [
        (file["file_path"], file["file_bytes"]) for file in [files[2], *files[4:]]
    ]
    assert (
        to_sorted_tuples(warehouse.read(QUARANTINE_TABLE), "file_path", "file_bytes")
        == invalid_files
    )

    assert (
        to_sorted_tuples(read_history_workbooks(spark, source, warehouse), "file_path")
        == [("good",)] * 2
    )
    skipped_df = warehouse.read("skipped_history_workbooks")
    assert to_sorted_tuples(skipped_df, "file_path") == [
        (path,) for path, _ in invalid_files
    ]


def test_targets_accumulate_per_file_and_year_in_sheet_order(spark, tmp_path):
    sheet = [
        ["objectif tmc", "Debut Mois"],
        [2, "2025-03-01"],
        [1, "2025-01-01"],
        ["n/a", "2025-02-01"],
        [9, None],
        [4, "2026-01-01"],
        [1, "2025-01-01"],
    ]
    files = [workbook_row(path, "objectives", make_workbook(sheet)) for path in "ab"]
    targets_df = read_objective_workbooks(
        spark, write_inputs(tmp_path, workbooks=files)
    )
    assert [row[-1] for row in to_sorted_tuples(targets_df)] == [
        2,
        3,
        None,
        None,
        4,
        4,
    ] * 2


def test_hierarchy_is_trimmed_before_deduplication(spark, tmp_path):
    sheet = [
        ["SEGMENT", "IMPUTATION", "GROUPEMENT", "SITE"],
        ["s ", "\u00a0u", None, "x"],
        ["s", "u", 5, "x"],
        ["s", "u", None, "x "],
    ]
    files = [workbook_row("f", "structures", make_workbook(sheet))]
    assert to_sorted_tuples(
        read_structure_workbooks(spark, write_inputs(tmp_path, workbooks=files))
    ) == [
        ("f", 2, "u", None, "s", "x"),
        ("f", 4, "u", None, "s", "x "),
    ]


def test_merge_keeps_latest_value_regardless_of_load_order(spark, tmp_path, warehouse):
    history = [
        {"depart": "kept", "date_mois": "2023-01-01", "energie": 1},
        {"depart": "kept", "date_mois": "2023-01-01", "energie": 1},
        {"depart": "kept", "date_mois": "2023-01-20", "energie": 2},
        {"depart": "no value", "date_mois": "2024-01-01"},
        {"depart": "updated", "date_mois": "2024-01-01"},
    ]
    stale_file = make_history_file(
        "z", [["2024-01-01", 10, "updated"]], saved="2025-01-01"
    )
    files = [
        stale_file,
        make_history_file("a", [["2024-01-01", 20, "updated"]], saved="2025-02-01"),
        make_history_file(
            "b",
            [
                ["2024-01-01", 40, "updated"],
                ["2024-01-15", 30, "updated"],
                ["2024-01-01", None, "updated"],
                ["2025-01-01", 5, "new"],
            ],
            saved="2025-02-01",
        ),
    ]
    expected = [
        ("kept", date(2023, 1, 1), 3, None, "kept"),
        ("new", date(2025, 1, 1), 5, "b", "inserted"),
        ("no value", date(2024, 1, 1), None, None, "kept"),
        ("updated", date(2024, 1, 1), 30, "b", "updated"),
    ]
    for run, input_files in enumerate([files, files, [stale_file]]):
        source = write_inputs(
            tmp_path / str(run), energy_history=history, workbooks=input_files
        )
        assert (
            to_sorted_tuples(merge_history_workbooks(spark, source, warehouse))
            == expected
        )


def test_read_and_validation_row_counts_match_on_sample_files(spark):
    source = sample_folder("sf0.01")
    valid_df = validate_workbooks(spark, source).filter(
        "file_kind = 'history' AND status = 'ok'"
    )
    row_counts_df = read_history_workbooks(spark, source).groupBy("file_path").count()
    assert (
        to_sorted_tuples(row_counts_df)
        == to_sorted_tuples(valid_df, "file_path", "data_rows")
        != []
    )
