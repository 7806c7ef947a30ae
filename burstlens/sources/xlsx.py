"""Reading the first sheet of an ``.xlsx`` workbook from its bytes.

A small codec run inside Spark tasks (one call per file): it walks the zip
archive's sheet XML as a stream and yields each sheet row's cell texts.
Shared and inline strings, plain numbers, booleans, error cells and numbers
styled as dates are understood; everything else about the workbook (formats,
formulas, further sheets) is ignored.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Cell texts that count as blank (the common spreadsheet null markers).
NULL_TEXTS = frozenset(
    [
        "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
        "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    ]
)

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

# The largest sheet the format allows; a file that names cells beyond it is damaged.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_index(letters: str) -> int:
    """0-based column index of column letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def serial_to_text(serial: float, date1904: bool = False) -> str:
    """A day serial as ``yyyy-MM-dd HH:mm:ss``, to the second.  Day 0 is
    1899-12-30, or 1904-01-01 for workbooks in the 1904 date system."""
    seconds = round(serial * 86400.0)
    base = _DAY_ZERO_1904 if date1904 else _DAY_ZERO
    return (base + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def number_to_text(raw: str) -> str:
    """Shortest decimal text of a number; whole numbers without a fraction."""
    value = float(raw)
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[ymdhs]", stripped))


def _text_of(elem) -> str:
    """Text of a string item: its ``<t>`` or its rich-text runs, without
    phonetic guides."""
    parts = []
    for child in elem:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile, names: set[str]) -> tuple[str, bool]:
    """Path of the first sheet, and whether the workbook counts dates in the
    1904 system."""
    if "xl/workbook.xml" not in names:
        raise WorkbookError("no xl/workbook.xml")
    root = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    date1904 = any(
        _local(e.tag) == "workbookPr" and e.get("date1904", "0").lower() in ("1", "true") for e in root.iter()
    )
    sheets = [e for e in root.iter() if _local(e.tag) == "sheet"]
    if not sheets:
        raise WorkbookError("workbook has no sheets")
    rid = sheets[0].get(f"{{{_REL_NS}}}id")
    target = None
    if rid and "xl/_rels/workbook.xml.rels" in names:
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    if path not in names:
        raise WorkbookError(f"first sheet {path} is missing")
    return path, date1904


def _shared_strings(zf: zipfile.ZipFile, names: set[str]) -> list[str]:
    if "xl/sharedStrings.xml" not in names:
        return []
    out = []
    for _event, elem in ElementTree.iterparse(io.BytesIO(zf.read("xl/sharedStrings.xml"))):
        if _local(elem.tag) == "si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _date_styles(zf: zipfile.ZipFile, names: set[str]) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in names:
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for e in root.iter():
        if _local(e.tag) == "numFmt":
            custom[int(e.get("numFmtId", "0"))] = e.get("formatCode", "")
    styles = set()
    for e in root.iter():
        if _local(e.tag) == "cellXfs":
            for i, xf in enumerate(x for x in e if _local(x.tag) == "xf"):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                    styles.add(i)
    return styles


def _cell_text(cell, shared: list[str], date_styles: set[int], date1904: bool = False) -> str | None:
    kind = cell.get("t", "n")
    value = None
    for child in cell:
        tag = _local(child.tag)
        if tag == "v":
            value = child.text
        elif tag == "is" and kind == "inlineStr":
            return _text_of(child)
    if kind == "inlineStr":
        return None
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind in ("str", "d"):
        return value
    if kind == "b":
        return "True" if value.strip() == "1" else "False"
    if kind == "e":
        return None
    style = int(cell.get("s", "0"))
    if style in date_styles:
        try:
            return serial_to_text(float(value), date1904)
        except OverflowError:  # no such day, as in a cell that shows an error
            return None
    return number_to_text(value)


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(sheet_row, {column_index: text})`` for each row of the first
    sheet holding at least one non-blank cell, in row order.  Row 1 is
    yielded as found, so blank header cells are absent from its dict.

    Raises ``WorkbookError`` when the bytes are not a readable workbook.
    """
    if not content:
        raise WorkbookError("empty file")
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
        sheet, date1904 = _first_sheet_path(zf, names)
        shared = _shared_strings(zf, names)
        date_styles = _date_styles(zf, names)
        stream = zf.open(sheet)
    except WorkbookError:
        raise
    except Exception as exc:  # damaged, encrypted and unknown contents fail in many ways
        raise WorkbookError(f"not a readable workbook: {exc}") from exc
    row_number = 0
    try:
        sheet_data = None
        for event, elem in ElementTree.iterparse(stream, events=("start", "end")):
            if event == "start":
                if _local(elem.tag) == "sheetData":
                    sheet_data = elem
                continue
            if _local(elem.tag) != "row":
                continue
            row_number = int(elem.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_ROWS:
                raise WorkbookError(f"row {row_number} lies outside any sheet")
            cells: dict[int, str] = {}
            next_col = 0
            for cell in elem:
                if _local(cell.tag) != "c":
                    continue
                ref = _CELL_REF.match(cell.get("r", ""))
                col = column_index(ref.group(1)) if ref else next_col
                if not 0 <= col < MAX_COLUMNS:
                    raise WorkbookError(f"row {row_number} has a cell outside any sheet")
                next_col = col + 1
                text = _cell_text(cell, shared, date_styles, date1904)
                if text is not None and text not in NULL_TEXTS:
                    cells[col] = text
            if sheet_data is not None:
                sheet_data.clear()  # rows already read
            if cells:
                yield row_number, cells
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(f"not a readable workbook: {exc}") from exc
