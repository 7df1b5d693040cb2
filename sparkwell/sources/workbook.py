"""Workbook folder source: the first sheet of every ``.xlsx`` workbook in a folder, with
columns picked by 1-based position, as one DataFrame.

Spark has no spreadsheet source, so the files are listed and read by the ``binaryFile``
source (one row per file, spread over tasks) and each workbook is parsed on the
executors with the standard library (an ``.xlsx`` file is a zip of XML parts). Work
is parallel across files; a workbook is parsed by the one task that holds it.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.sources.tables import SCHEMAS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Positions (1-based) of the eleven patient columns on the cohort sheet, in table order.
PATIENT_SHEET_POSITIONS = [1, 2, 3, 4, 15, 21, 24, 25, 26, 27, 28]


def column_number(ref: str) -> int:
    """1-based column number of a cell reference such as ``AB12`` (-> 28)."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_text(c: ElementTree.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def sheet_rows(content: bytes, positions: Sequence[int], skip_header: bool = True) -> list[list[str | None]]:
    """Text of the cells at ``positions`` for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    wanted = {p: i for i, p in enumerate(positions)}
    out = []
    for r_index, row in enumerate(sheet.iter(f"{{{_NS['m']}}}row")):
        if skip_header and r_index == 0:
            continue
        values: list[str | None] = [None] * len(positions)
        for c in row.findall("m:c", _NS):
            pos = column_number(c.get("r"))
            if pos in wanted:
                values[wanted[pos]] = _cell_text(c, shared)
        out.append(values)
    return out


def read_workbooks(spark: SparkSession, folder: str, names: Sequence[str], positions: Sequence[int],
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder`` as text columns ``names``,
    plus ``source_file``."""
    text_schema = ", ".join([*(f"`{n}` string" for n in names), "source_file string"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content, positions)
                frame = pd.DataFrame(rows, columns=list(names), dtype=object)
                frame["source_file"] = path
                yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(parse, text_schema)


def _excel_date(text):
    """A date cell: ISO text, or an Excel day serial (days since 1899-12-30)."""
    serial = F.when(text.rlike(r"^[0-9]+(\.0+)?$"), text.try_cast("double").cast("int"))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"),
                      F.date_add(F.lit("1899-12-30").cast("date"), serial))


def read_patient_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The raw patient table from a folder of cohort workbooks (first sheet, eleven columns)."""
    cols = [c.split()[0] for c in SCHEMAS["patients"].split(", ")]
    types = dict(c.split() for c in SCHEMAS["patients"].split(", "))
    raw = read_workbooks(spark, folder, cols, PATIENT_SHEET_POSITIONS, pattern)

    def typed(c: str):
        col = F.col(c)
        if types[c] == "bigint":
            return F.when(col.rlike(r"^\s*-?[0-9]+(\.0+)?\s*$"), F.trim(col).try_cast("double").cast("bigint"))
        if types[c] == "date":
            return _excel_date(col)
        return col
    return raw.select(*[typed(c).alias(c) for c in cols])
