"""Tests for loading undated vendor sheets, using synthetic data."""

import pytest

from fundloom import cli
from fundloom.jobs import vendor_sheets
from fundloom.sources.database import Database
from tests.helpers import day, collect_rows

HEADER = (
    "scheme_name,amfi_code,fund_house,category,expense_ratio_pct,"
    "return_1yr_pct,return_3yr_pct,return_5yr_pct,remark\n"
)


def test_sheets_load_out_of_order_and_reload_after_failure(
    spark, tmp_path, monkeypatch
):
    newer_path = tmp_path / "newer.csv"
    older_path = tmp_path / "older.csv"
    warehouse_dir = str(tmp_path / "store")
    newer_path.write_text(
        HEADER + 'New,7,"",Gilt,9,,,,x\nAlso new,7,,,,,2,,x\nLost,,,,,,,,x\n'
    )
    older_path.write_text(
        HEADER + "Old,7,House,Liquid,0.5,1,1,1,x\nOther,3,,,,N.A.,,,x\n"
    )
    cli.main(
        [
            "load-sheet",
            str(newer_path),
            str(day(9)),
            warehouse_dir,
            "--database",
            "sheets",
        ]
    )
    warehouse = Database(spark, warehouse_dir, "sheets")
    original_replace = warehouse.replace

    def fail_on_fact_table(table_name, df):
        if table_name == vendor_sheets.FACT_TABLE:
            raise ConnectionError
        original_replace(table_name, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "replace", fail_on_fact_table)
        vendor_sheets.load_vendor_sheet(warehouse, str(older_path), day(1))
    for sheet_path, as_of in ((older_path, day(1)), (newer_path, day(9))):
        vendor_sheets.load_vendor_sheet(warehouse, str(sheet_path), as_of)

    assert collect_rows(vendor_sheets.get_latest_vendor_metrics(warehouse)) == [
        (3, "Other", None, None, None, 1, 1, day(1), None, None, None),
        (7, "New", "House", "Gilt", 0.5, 2, 1, day(9), None, 2.0, None),
    ]
    fact_rows = collect_rows(
        warehouse.read(vendor_sheets.FACT_TABLE),
        "performance_id",
        "amfi_code",
        "date_key",
    )
    assert fact_rows == [(1, 7, day(9)), (2, 3, day(1)), (3, 7, day(1))]
    assert collect_rows(warehouse.read("dim_date"), "date_key") == [
        (day(1),),
        (day(9),),
    ]
    rejected_df = warehouse.read(vendor_sheets.REJECTED_ROWS_TABLE)
    assert collect_rows(rejected_df, "scheme_name", "reject_reason") == [
        ("Lost", "code_required")
    ]
