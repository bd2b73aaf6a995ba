"""Spreadsheet (xlsx) cells as a table, for workbooks such as observed profiles with one sheet per
technology and one column per series.

An xlsx file is a ZIP archive of XML parts; each workbook is read by its own task with the standard
library (no spreadsheet package is needed), yielding one row per non-empty cell: path, sheet, row and
column number (from 1) and the cell text. Numbers stay text here and are typed by the caller.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventasol.functions import decimal_number

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def workbook_cells(path: str, sheets: list[str] | None = None):
    """(sheet, row, col, text) of every non-empty cell of the workbook at ``path``."""
    with zipfile.ZipFile(path) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
            name = sheet.get("name")
            if sheets is not None and name not in sheets:
                continue
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            root = ET.fromstring(z.read(part))
            for c in root.iter(f"{{{NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if m is None:
                    continue
                kind = c.get("t")
                if kind == "inlineStr":
                    value = _text(c)
                else:
                    v = c.find("m:v", NS)
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                yield name, int(m.group(2)), _column_number(m.group(1)), value


def read_workbook_cells(spark: SparkSession, path: str, sheets: list[str] | None = None) -> DataFrame:
    """Cells of every ``.xlsx`` workbook under ``path``, one task per workbook.

    Workbooks are listed by Spark without reading them; each task opens its workbook by path, so
    executors must see the same storage.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .option("pathGlobFilter", "*.xlsx").load(path).select("path"))
    n = max(1, listing.count())

    def cells(frames):
        for frame in frames:
            for uri in frame["path"]:
                local = uri[len("file:"):] if uri.startswith("file:") else uri
                rows = list(workbook_cells(local, sheets))
                if rows:
                    df = pd.DataFrame(rows, columns=["sheet", "row", "col", "value"])
                    df.insert(0, "path", uri)
                    yield df

    return listing.repartition(n, "path").mapInPandas(cells, CELL_SCHEMA)


def actuals_from_cells(cells: DataFrame) -> DataFrame:
    """Observed-profile sheets as the ``actuals`` layout: the first row holds the labels, and each later
    row is numbered from 0 (the leading row, then the hours and any trailer rows)."""
    labels = cells.where(F.col("row") == 1).select("path", "sheet", "col", F.col("value").alias("label"))
    values = cells.where(F.col("row") > 1).select("path", "sheet", "col", (F.col("row") - 2).alias("row_no"),
                                                  decimal_number("value").alias("value"))
    return values.join(labels, ["path", "sheet", "col"]).select("sheet", "label", "row_no", "value")
