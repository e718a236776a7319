"""Read the cells of a single .xlsx workbook as strings, sheet by sheet."""

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Exceptions that reading a corrupt workbook can raise.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)

# IDs of the built-in date formats, and the epochs of Excel's two date systems.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

# Quoted text, escaped characters, and bracketed colours or locales, all ignored when detecting date formats.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^]]*]')


class Workbook:
    """An .xlsx reader. Date-formatted serial numbers are read as ISO dates, including the time of day if present."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._space = self._book.tag.removesuffix("workbook")
        self._shared = [
            self._rich_text(item)
            for item in self._optional_part("xl/sharedStrings.xml")
        ]
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in self._book.findall("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if uses_1904_epoch else _EPOCH_1900

        styles = self._optional_part("xl/styles.xml")
        custom_formats = {
            int(fmt.get("numFmtId", 0)): fmt.get("formatCode", "")
            for fmt in styles.findall("{*}numFmts/*")
        }
        date_format_ids = _DATE_FORMAT_IDS | {
            format_id
            for format_id, code in custom_formats.items()
            if _is_date_format(code)
        }
        style_format_ids = [
            int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/*")
        ]
        self._date_styles = {
            str(index)
            for index, format_id in enumerate(style_format_ids)
            if format_id in date_format_ids
        }

    def sheets(self) -> Iterator[tuple[str, Iterator[dict[int, str]]]]:
        """Yield each sheet's name and non-empty rows, as dicts of column index to text. Error cells are omitted."""
        relationships = ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        )
        targets_by_id = {rel.get("Id"): rel.get("Target", "") for rel in relationships}
        for sheet in self._book.findall("{*}sheets/{*}sheet"):
            target = targets_by_id[
                {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
            ]
            yield sheet.get("name"), self._rows(
                target[1:] if target.startswith("/") else f"xl/{target}"
            )

    def _optional_part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            self._archive.read(name) if name in self._archive.namelist() else "<none/>"
        )

    def _rows(self, sheet_path: str) -> Iterator[dict[int, str]]:
        row_tag = f"{self._space}row"
        for _, element in ElementTree.iterparse(self._archive.open(sheet_path)):
            if element.tag == row_tag:
                cells, position = {}, -1
                for cell in element:
                    position = (
                        _column_position(cell.get("r"))
                        if "r" in cell.attrib
                        else position + 1
                    )
                    if (text := self._text(cell)) is not None:
                        cells[position] = text
                if cells:
                    yield cells
                element.clear()

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self._space}v")
        if cell_type == "inlineStr":
            return self._rich_text(cell)
        if not value or cell_type == "e":
            return None
        if cell_type in ("s", "b"):
            return (self._shared if cell_type == "s" else ("false", "true"))[int(value)]
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._moment(value)
        return value.removesuffix(".0") if cell_type == "n" else value

    def _moment(self, serial_date: str) -> str:
        try:
            return str(
                self._epoch + dt.timedelta(seconds=round(float(serial_date) * 86_400))
            ).removesuffix(" 00:00:00")
        except (OverflowError, ValueError):
            return serial_date

    def _rich_text(self, element: ElementTree.Element) -> str:
        """Concatenate a cell's text runs and decode _xHHHH_ escape sequences."""
        text = "".join(run.text or "" for run in element.iter(f"{self._space}t"))
        if "_x" not in text:
            return text
        unescaped = re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
        )
        return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _is_date_format(format_code: str) -> bool:
    return bool(re.search("(?i)[dy]", _FORMAT_LITERALS.sub("", format_code)))


def _column_position(cell_ref: str) -> int:
    position = 0
    for letter in cell_ref.rstrip("0123456789"):
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1
