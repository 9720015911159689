"""Tests for reading do-not-contact workbooks. All files, including corrupt ones, are synthetic."""

import io
import zipfile

import pytest

from listwright.plans.lists import report_workbooks
from listwright.plans.store import Store
from listwright.sources.warehouse import build_source
from listwright.sources.workbooks import Workbooks
from listwright.sources.xlsx import WorkbookError, read_column_cells
from tests.support import to_multiset, rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(sheets, shared_strings=None):
    """Build an xlsx file from each sheet's row XML. Parts are numbered in reverse sheet order."""
    buffer = io.BytesIO()
    relationships = ""
    sheet_entries = ""
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, (name, data) in enumerate(sheets.items()):
            part = f"xl/worksheets/sheet{len(sheets) - i}.xml"
            sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
            archive.writestr(part, sheet)
            sheet_entries += f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
            relationships += f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/{part}"/>'
        if shared_strings:
            archive.writestr(
                "xl/texts.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
            )
            relationships += f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        )
    return buffer.getvalue()


def make_inline_rows(*texts):
    """Build row XML with one inline string cell per row and no row numbers or cell references."""
    return "".join(
        f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>' for text in texts
    )


def test_reads_all_text_cell_types_and_skips_other_cells():
    shared_strings = (
        "<si><t>Correo</t></si>"
        '<si><r><t xml:space="preserve"> Two</t></r><r><t>@runs</t></r><rPh><t>x</t></rPh></si>'
        "<si><t/></si>"
    )
    data = (
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="AB2" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="AB3" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c></row>'
        '<row r="5"><c r="AB5" t="s"><v>2</v></c></row>'
        '<row r="6"><c r="AB6"><v>42</v></c></row>'
        '<row r="8"><c r="AA8"/><c t="str"><f>A1</f><v>formula@x</v></c></row>'
        '<row><c r="AB9" t="inlineStr"><is><t>a_x000D_&amp;_x005F_x0041_</t></is></c></row>'
    )
    content = make_workbook(
        {"Notas": make_inline_rows("Correo", "no@x"), "Correos": data}, shared_strings
    )
    assert list(read_column_cells(content, "Correos", "Correo")) == [
        (3, " Two@runs"),
        (8, "formula@x"),
        (9, "a\r&_x0041_"),
    ]


@pytest.mark.parametrize("data", ["<row>", '<row><c t="s"><v>7</v></c></row>'])
def test_corrupt_sheet_makes_workbook_unreadable(data):
    with pytest.raises(WorkbookError, match="unreadable"):
        list(read_column_cells(make_workbook({"Correos": data}), "Correos", "Correo"))


def test_folder_scan_returns_cells_and_reports_invalid_workbooks(
    spark, tmp_path, caplog
):
    files = {
        "a.xlsx": make_workbook({"Correos": make_inline_rows("Correo", "A@x", "b@x")}),
        "b.XLSX": make_workbook(
            {
                "Otros": make_inline_rows("Correo", "no@x"),
                "Correos": make_inline_rows("Correo", "c@x"),
            }
        ),
        "headed.xlsx": make_workbook({"Correos": make_inline_rows("Correo")}),
        "no_sheet.xlsx": make_workbook({"correos": make_inline_rows("Correo", "no@x")}),
        "no_heading.xlsx": make_workbook(
            {"Correos": make_inline_rows("Mail", "Correo", "no@x")}
        ),
        "unreadable.xlsx": b"not an archive",
        **{f"damaged{i}.xlsx": b"not an archive" for i in range(25)},
        "empty.xlsx": b"",
        "_urgent.xlsx": make_workbook(
            {"Correos": make_inline_rows("Correo", "urgent@x")}
        ),
        "notes.txt": b"not a workbook",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    workbooks_df = build_source("dnc_sheet", Workbooks(str(tmp_path))).scan(spark)
    report = report_workbooks(Store(spark, tmp_path / "store"), workbooks_df)

    cells_df = workbooks_df.filter("sheet_name = 'Correos'")
    assert rows(cells_df, "row_no", "email") == to_multiset(
        (2, "A@x"), (3, "b@x"), (2, "c@x")
    )
    problems = {
        problem: problem
        for problem in ("no_sheet", "no_heading", "unreadable", "empty")
    }
    problems |= {
        "_urgent": "hidden",
        **{f"damaged{i}": "unreadable" for i in range(25)},
    }
    expected = (
        (f"file:{tmp_path}/{name}.xlsx", problem) for name, problem in problems.items()
    )
    assert rows(spark.read.parquet(report.path)) == to_multiset(*expected)
    assert report.n_problems == 30 and "30 workbooks gave no addresses" in caplog.text
