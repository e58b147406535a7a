"""Builders for landing zone test files: CSV, XLSX, PDF and HTML directory pages."""

import csv
import io
import zlib
from collections.abc import Iterable, Mapping, Sequence
from html import escape
from pathlib import Path
from zipfile import ZipFile

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_landing_files(landing_dir: Path, files: Mapping[str, str | bytes]) -> str:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(landing_dir)


def make_csv_text(rows: Iterable[Sequence]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_raw_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from raw XML, storing its first sheet after the notes sheet in the archive."""
    parts = {
        "xl/workbook.xml": f"""<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Shops" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>
            </Relationships>""",
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for sheet_number, data in (
        (1, '<row r="1"><c r="A1"><v>0</v></c></row>'),
        (2, sheet_data),
    ):
        sheet_xml = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{data}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(rows: Sequence[Sequence[str | None]]) -> bytes:
    def make_cell(address: str, text: str) -> str:
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return make_raw_workbook(
        "".join(
            f'<row r="{row_number}">'
            + "".join(
                make_cell(f"{chr(ord('A') + col_index)}{row_number}", text)
                for col_index, text in enumerate(row)
                if text is not None
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
        )
    )


def make_raw_pdf(*content_streams: bytes, deflate: bool = False) -> bytes:
    """Build a PDF with one page per content stream, storing the pages in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (3 + 2 * page) for page in range(len(content_streams))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] >>" % page_refs,
    ]
    stream_filter = b"/Filter /FlateDecode" if deflate else b""
    for page, content in enumerate(content_streams):
        data = zlib.compress(content) if deflate else content
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * page)
        )
        objects.append(
            b"<< /Length %d %b >>\nstream\n%b\nendstream"
            % (len(data), stream_filter, data)
        )
    indirect_objects = [
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in enumerate(objects, 1)
    ]
    return (
        b"%PDF-1.4\n"
        + b"".join(reversed(indirect_objects))
        + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    )


def pdf(*pages: Sequence[Sequence[str]], deflate: bool = False) -> bytes:
    """Build a PDF with one ruled table per page, drawing the cells in reverse order."""
    content_streams = []
    for rows in pages:
        commands = []
        for row_index, row in enumerate(rows):
            for col_index, text in enumerate(row):
                x, y = 100 * col_index, 9000 - 80 * row_index
                commands.append(f"{x} {y} 100 80 re S")
                for line_index, line in enumerate(text.split("\n") if text else ()):
                    for special_char in "\\()":
                        line = line.replace(special_char, "\\" + special_char)
                    commands.append(
                        f"BT /F1 8 Tf {x + 3} {y + 70 - 10 * line_index} Td ({line}) Tj ET"
                    )
        content_streams.append("\n".join(reversed(commands)).encode("cp1252"))
    return make_raw_pdf(*content_streams, deflate=deflate)


def make_directory_page(rows: Iterable[Sequence]) -> str:
    table = "".join(
        "<tr>" + "".join(f"<td>{escape(str(cell))}</td>" for cell in row) + "</tr>"
        for row in [["Postal codes"], [""], ["Code", "Town", "County"], *rows]
    )
    return f"<html><body><table>{table}</table></body></html>"
