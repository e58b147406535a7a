"""Extract cell text from the sheets of an XLSX workbook. Runs on executors, one file at a time."""

import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def sheet_tables(body: bytes) -> Iterator[list[tuple[int, list[str | None]]]]:
    """Yield each sheet's non-empty rows as (zero-based row index, cells starting at column A)."""
    with ZipFile(io.BytesIO(body)) as archive:
        sheet_paths, strings_path = _locate_parts(archive)
        shared_strings = [
            _rich_text(item)
            for item in _iter_optional_elements(archive, strings_path, "si")
        ]
        for sheet_path in sheet_paths:
            yield list(_iter_sheet_rows(archive, sheet_path, shared_strings))


def _iter_sheet_rows(
    archive: ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, list]]:
    row_number = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        values, col_idx = {}, -1
        for cell in row.iterfind("{*}c"):
            col_idx = _column_index(cell.get("r")) if cell.get("r") else col_idx + 1
            if (value := _cell_text(cell, shared_strings)) is not None:
                values[col_idx] = value
        if values:
            yield row_number - 1, [
                values.get(index) for index in range(max(values) + 1)
            ]


def _locate_parts(archive: ZipFile) -> tuple[Iterator[str], str]:
    """Return the archive paths of the sheets, in workbook order, and of the shared strings."""
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    rels = _read_relationships(archive, workbook_path)
    sheets = _iter_elements(archive, workbook_path, "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return (rels[rel_id] for rel_id in rel_ids), rels.get(
        "sharedStrings", "xl/sharedStrings.xml"
    )


def _read_relationships(archive: ZipFile, member: str) -> dict[str, str]:
    """Return an archive member's relationship targets, keyed by both relationship ID and type."""
    directory, name = posixpath.split(member)
    rels = {}
    for rel in _iter_optional_elements(
        archive, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.get("Target"))
        ).lstrip("/")
        rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type", ""))] = target
    return rels


def _iter_optional_elements(
    archive: ZipFile, member: str, tag: str
) -> Iterable[Element]:
    return _iter_elements(archive, member, tag) if member in archive.namelist() else ()


def _iter_elements(archive: ZipFile, member: str, tag: str) -> Iterator[Element]:
    """Stream XML elements with the given tag, so that large sheets are never fully in memory."""
    with archive.open(member) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        inline_string = cell.find("{*}is")
        return None if inline_string is None else _rich_text(inline_string)
    raw_value = cell.findtext("{*}v")
    if not raw_value:
        return raw_value if cell_type == "str" else None
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _rich_text(item: Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda escape: chr(int(escape[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in re.match(r"[A-Z]{1,3}", cell_ref)[0]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
