"""Build small .xlsx files in memory for tests (all content is made up)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx(
    rows: list[list],
    shared: bool = True,
    date_columns: tuple[int, ...] = (),
    second_sheet: list[list] | None = None,
    date_format: str | None = None,
    date1904: bool = False,
) -> bytes:
    """A workbook whose first sheet holds ``rows`` (None is a blank cell).

    Strings go to the shared-string table (or inline), numbers in
    ``date_columns`` are styled as dates.
    """
    strings: list[str] = []

    def sheet_xml(data: list[list]) -> str:
        out = []
        for r, row in enumerate(data, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    if shared:
                        strings.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                else:
                    style = ' s="1"' if c in date_columns and r > 1 else ""
                    cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
            if cells:
                out.append(f'<row r="{r}">{"".join(cells)}</row>')
        return f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'

    sheets = [sheet_xml(rows)] + ([sheet_xml(second_sheet)] if second_sheet else [])
    sheet_entries = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">{pr}<sheets>{sheet_entries}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        fmt_id, custom = (22, "") if date_format is None else (
            164, f'<numFmts count="1"><numFmt numFmtId="164" formatCode="{escape(date_format, {'"': '&quot;'})}"/></numFmts>'
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{_MAIN}">{custom}<cellXfs count="2"><xf numFmtId="0"/>'
            f'<xf numFmtId="{fmt_id}" applyNumberFormat="1"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        for i, s in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", s)
    return buf.getvalue()
