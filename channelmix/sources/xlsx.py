"""Reading and writing ``.xlsx`` workbooks inside Spark tasks.

A workbook is a zip of XML parts: ``xl/workbook.xml`` names the sheets,
``xl/_rels/workbook.xml.rels`` maps them to files, ``xl/sharedStrings.xml``
holds shared text and ``xl/styles.xml`` the number formats that mark date
cells. Cells may be skipped in a row; they read as missing. Sheets are read row
by row, so a sheet's size doesn't matter.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd

from channelmix.schemas import MissingColumnsError
from channelmix.sources.csv_records import column_key

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_NS = {"m": _MAIN, "r": _OFFICE, "p": f"{_PACKAGE}/relationships"}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
#: Rows handed back to Spark at a time.
ROWS = 20_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    """The part that holds each sheet, by sheet name, in the workbook's order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target").lstrip("/") for r in rels.findall("p:Relationship", _NS)}
    sheets = ElementTree.fromstring(book.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)
    found = {s.get("name"): targets[s.get(f"{{{_OFFICE}}}id")] for s in sheets}
    return {name: t if t.startswith("xl/") else f"xl/{t}" for name, t in found.items()}


def _elements(part: io.IOBase, tag: str, within: str) -> Iterator[ElementTree.Element]:
    """Every ``tag`` of an XML part in turn; each is dropped after its use."""
    parent = None
    for event, element in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            if element.tag == f"{{{_MAIN}}}{within}":
                parent = element
        elif element.tag == f"{{{_MAIN}}}{tag}":
            yield element
            parent.clear()


def _plain(text: str | None) -> str:
    """Text as it was before characters were written by number, such as ``_x000D_``."""
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if text else ""


def _rich_text(item: ElementTree.Element) -> str:
    """The text of an item, plain or in runs; reading hints (``rPh``) aren't part of it."""
    return "".join(_plain(t.text) for t in item.findall("m:t", _NS) + item.findall("m:r/m:t", _NS))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as part:
        return [_rich_text(si) for si in _elements(part, "si", "sst")]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code))
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _cell(cell: ElementTree.Element, strings: list[str], dates: set[int]) -> object:
    kind = cell.get("t", "n")
    v = cell.find("m:v", _NS)
    if kind == "inlineStr":
        return _rich_text(cell.find("m:is", _NS))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return _plain(v.text)
    if kind == "b":
        return v.text == "1"
    number = int(v.text) if re.fullmatch(r"-?[0-9]+", v.text) else float(v.text)
    return _EXCEL_EPOCH + dt.timedelta(days=number) if int(cell.get("s", "0")) in dates else number


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        return list(_sheet_paths(book))


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[list[object]]:
    """The rows of a sheet as lists of cell values: the sheet named ``sheet``, or
    the first. A workbook without that sheet has no rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        paths = _sheet_paths(book)
        name = next(iter(paths), None) if sheet is None else sheet
        if name not in paths:
            return
        strings, dates = _shared_strings(book), _date_styles(book)
        with book.open(paths[name]) as part:
            for row in _elements(part, "row", "sheetData"):
                values: dict[int, object] = {}
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    values[_column_index(ref) if ref else pos] = _cell(cell, strings, dates)
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]


def _text(v: object) -> str | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _number(v: object) -> float | None:
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _whole(v: object) -> int | None:
    number = v if isinstance(v, int) else _number(v)
    return None if number is None or isinstance(v, bool) or number != number else int(number)


#: Conversion and pandas type for each type of column.
_TYPES = {"string": (_text, object), "double": (_number, float), "int": (_whole, "Int32"), "bigint": (_whole, "Int64")}


def typed_frames(
    rows: Iterable[list[object]], places: dict[str, int | None], columns: dict[str, str]
) -> Iterator[pd.DataFrame]:
    """Rows as typed columns, some thousands at a time. A column without a place is null."""

    def frame(part: list[list[object]]) -> pd.DataFrame:
        out = {}
        for name, kind in columns.items():
            convert, dtype = _TYPES[kind]
            i = places.get(name)
            values = [None if i is None or i >= len(r) else convert(r[i]) for r in part]
            out[name] = pd.Series(pd.array(values, dtype=dtype) if dtype in ("Int32", "Int64") else values, dtype=dtype)
        return pd.DataFrame(out)

    part: list[list[object]] = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS:
            yield frame(part)
            part = []
    if part:
        yield frame(part)


def _header(rows: Iterator[list[object]]) -> list[str]:
    return [column_key(str(h)) if h is not None else "" for h in next(rows, [])]


def ad_order_columns(header: list[str]) -> list[str]:
    """Needed columns that an ad-order sheet lacks."""
    needed = ["market_place", "asin", "ppc_orders"] + ([] if "date" in header else ["year", "month", "day"])
    return [c for c in needed if c not in header]


AD_ORDER_COLUMNS = {
    "unnamed_0": "bigint", "date": "string", "year": "int", "month": "string", "day": "int",
    "market_place": "string", "asin": "string", "ppc_orders": "double",
}


def ad_order_frames(name: str, content: bytes) -> Iterator[pd.DataFrame]:
    """The first sheet of the workbook ``name`` in the ad-order layout. The
    first row is the header; the leading index column is kept as ``unnamed_0``.
    A sheet without a needed column fails by name."""
    rows = sheet_rows(content)
    header = _header(rows)
    if missing := ad_order_columns(header):
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    places = {c: header.index(c) for c in AD_ORDER_COLUMNS if c in header} | {"unnamed_0": 0}
    for frame in typed_frames(rows, places, AD_ORDER_COLUMNS):
        frame.insert(0, "source_file", name)
        yield frame


def sheet_header(content: bytes, sheet: str | None = None) -> list[str]:
    """The column names in a sheet's first row."""
    return _header(sheet_rows(content, sheet))


def tab_frames(content: bytes, sheet: str, columns: dict[str, str]) -> Iterator[pd.DataFrame]:
    """The rows of a named sheet as typed ``columns``, bound by its first row."""
    rows = sheet_rows(content, sheet)
    header = _header(rows)
    return typed_frames(rows, {c: header.index(c) for c in columns if c in header}, columns)


# -- writing ------------------------------------------------------------------
def _letters(index: int) -> str:
    out = ""
    while index >= 0:
        index, rest = index // 26 - 1, index % 26
        out = chr(65 + rest) + out
    return out


def _quoted(text: str) -> str:
    """Text for a cell. Characters that XML can't hold, or would change, are written by number."""
    code = lambda m: f"_x{ord(m[0]):04X}_"
    text = re.sub(r"_(?=x[0-9A-Fa-f]{4}_)", code, text)
    return escape(re.sub("[\x00-\x08\x0b-\x1f\ufffe\uffff]", code, text), {'"': "&quot;"})


def _written_row(number: int, cells: Iterable[str | None], numeric: list[bool]) -> str:
    out = []
    for i, (text, is_number) in enumerate(zip(cells, numeric)):
        if text is None:
            continue
        ref = f"{_letters(i)}{number}"
        if is_number and text not in ("NaN", "Infinity", "-Infinity"):
            out.append(f'<c r="{ref}"><v>{text}</v></c>')
        else:
            out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_quoted(text)}</t></is></c>')
    return f'<row r="{number}">{"".join(out)}</row>'


def workbook_bytes(sheets: dict[str, tuple[dict[str, bool], Iterable[Iterable[str | None]]]]) -> bytes:
    """A workbook with the given sheets: the columns of each, whether they hold
    numbers, and its rows as text. A null has no cell.

    Its comment is one line break, which makes it the last byte of the file."""
    xml = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    parts = {f"worksheets/sheet{i}.xml": name for i, name in enumerate(sheets, start=1)}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        book.comment = b"\n"
        types = "".join(f'<Override PartName="/xl/{p}" ContentType="{kind}.worksheet+xml"/>' for p in parts)
        book.writestr(
            "[Content_Types].xml",
            f'{xml}<Types xmlns="{_PACKAGE}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            f'<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{types}</Types>',
        )
        link = lambda i, what, to: f'<Relationship Id="rId{i}" Type="{_OFFICE}/{what}" Target="{to}"/>'
        rels = lambda links: f'{xml}<Relationships xmlns="{_PACKAGE}/relationships">{links}</Relationships>'
        book.writestr("_rels/.rels", rels(link(1, "officeDocument", "xl/workbook.xml")))
        book.writestr("xl/_rels/workbook.xml.rels", rels("".join(link(i, "worksheet", p) for i, p in enumerate(parts, start=1))))
        tabs = "".join(f'<sheet name="{_quoted(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
        book.writestr("xl/workbook.xml", f'{xml}<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets>{tabs}</sheets></workbook>')
        for path, name in parts.items():
            columns, rows = sheets[name]
            with book.open(f"xl/{path}", "w") as part:
                part.write(f'{xml}<worksheet xmlns="{_MAIN}"><sheetData>{_written_row(1, columns, [False] * len(columns))}'.encode())
                for number, row in enumerate(rows, start=2):
                    part.write(_written_row(number, row, list(columns.values())).encode())
                part.write(b"</sheetData></worksheet>")
    return out.getvalue()
