"""Tests for CSV exports and manually maintained spreadsheets."""

from datetime import date

import pytest

from pagetide.sources import csv_files, schemas
from tests.support import collect_sorted_rows, table

# Synthetic values that exercise CSV writer and reader edge cases.
EDGE_CASE_STRINGS = [
    *[None, "", " ", " padded ", "\t", "null", "\\N", "#hash", "水路 🌱", "\ufeffmark"],
    *[
        '"',
        '""',
        'a "b"',
        '"a',
        'a"',
        "a,b",
        '","',
        "\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "a\x00b",
    ],
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (-1, date(2024, 2, 29), text, text, 0.1 + 0.2, 2**63 - 1, 1e-300, None, None)
        for text in EDGE_CASE_STRINGS
    ]
    source_df = table(spark, "traffic_all", rows)
    export_dir = str(tmp_path / "export")
    csv_files.write_csv(source_df, export_dir)
    assert collect_sorted_rows(
        csv_files.read_csv(spark, export_dir, source_df.schema)
    ) == collect_sorted_rows(source_df)


def test_export_fully_overwrites_previous_export(spark, tmp_path):
    csv_files.write_bundle(
        {name: table(spark, name, [(1,), (2,)]) for name in schemas.FACTS},
        str(tmp_path),
    )
    csv_files.write_bundle(
        {name: table(spark, name, []) for name in schemas.FACTS}, str(tmp_path)
    )
    for name, df in csv_files.read_bundle(spark, str(tmp_path)).items():
        assert df.isEmpty()
        assert [file.read_text() for file in (tmp_path / name).glob("*.csv")] == [
            ",".join(df.columns) + "\n"
        ]


def test_sheet_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "\ufeffmedia_subtype,notes,media_type,session_source,media"
    lines = [header, '"","a,\nb",News, a.test,#A', ",only a note,,,"]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(
        csv_files.read_outlet_sheet(spark, str(tmp_path / "sheet.csv"))
    ) == [("#A", " a.test", "News", None)]


def test_rejects_sheet_missing_required_column(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("media,source,media_type,media_subtype\n")
    with pytest.raises(ValueError, match="no column session_source"):
        csv_files.read_outlet_sheet(spark, str(tmp_path / "sheet.csv"))
