"""Read deal rules from an input table or directly from the Excel workbook that rule authors edit."""

import io
import logging
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from dealvault.schemas import RULE_TYPES
from dealvault.session import create_local_df
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.inputs import read_input

log = logging.getLogger(__name__)

# Column headers of a rule sheet, in the order of the rule table's columns.
HEADER_COLUMNS = ["column_name", "operator", "value", "logical_operator"]


def read_rules(
    spark: SparkSession, data_dir: str, table: str = "deal_rules"
) -> DataFrame:
    """Read the rules from ``<table>.xlsx`` if it exists, falling back to the input table."""
    workbook = ImmutableFileStore(spark, data_dir).read_last(f"{table}.xlsx")
    if workbook is None:
        return read_input(spark, data_dir, table)
    return create_local_df(spark, list(read_workbook_rows(workbook)), RULE_TYPES)


def read_workbook_rows(workbook: bytes) -> Iterator[tuple]:
    """Yield the rows of an .xlsx file with one sheet per deal. Malformed sheets are logged and skipped."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:

        def read_xml_part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.join("/xl", name).lstrip("/"))
            )

        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [_extract_text(item) for item in read_xml_part("sharedStrings.xml")]
            if has_shared_strings
            else []
        )
        part_paths = {
            rel.get("Id"): rel.get("Target")
            for rel in read_xml_part("_rels/workbook.xml.rels")
        }
        for sheet in read_xml_part("workbook.xml").iterfind("{*}sheets/{*}sheet"):
            rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
            try:
                rows = _parse_sheet_rows(
                    read_xml_part(part_paths[rel_id]), shared_strings
                )
            except (ElementTree.ParseError, LookupError, ValueError) as error:
                log.warning("sheet %r cannot be read: %r", sheet.get("name"), error)
                continue
            yield from ((sheet.get("name"), *row) for row in rows)


def _parse_sheet_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> list[tuple]:
    """Return the data rows, each prefixed with its offset from the header row."""
    rows = {
        int(row.attrib["r"]): _parse_cells(row, shared_strings)
        for row in sheet.iterfind("{*}sheetData/{*}row")
    }
    header_row = min(rows, default=0)
    columns = {
        (header or "").strip(): letter
        for letter, header in rows.pop(header_row, {}).items()
    }
    return [
        (
            row_number - header_row,
            *(cells.get(columns.get(name)) for name in HEADER_COLUMNS),
        )
        for row_number, cells in rows.items()
    ]


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[str, str | None]:
    """Return the row's values as strings, keyed by column letter. Empty cells map to None."""

    def parse_value(cell: ElementTree.Element) -> str | None:
        if cell.get("t") == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        raw_value = cell.findtext("{*}v")
        return (
            shared_strings[int(raw_value)]
            if raw_value and cell.get("t") == "s"
            else raw_value
        )

    return {
        re.sub(r"\d", "", cell.attrib["r"]): parse_value(cell) or None
        for cell in row.iterfind("{*}c")
    }


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
