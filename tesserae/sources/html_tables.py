"""Extracting a table from scraped HTML pages.

Pages arrive as rows ``(page_id, html)``.  Parsing markup is the one step
Spark's built-in functions cannot express on loose HTML (unclosed cells and
rows, entities, nested inline tags), so it runs in Python workers through
``mapInPandas`` with the standard library's tolerant ``html.parser``; each
task parses its own pages and returns plain rows ``(page_id, tr_index,
cells)``.  Everything after that (choosing rows, cleaning cells, naming
columns) is ordinary Spark column work.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class token of the price table on the scraped pages.
PRICE_TABLE_CLASS = "table-price1"
# Rows of the table before its data: the column names and a note.
LEADING_ROWS = 2

TABLE_ROWS_SCHEMA = "page_id bigint, tr_index int, cells array<string>"


class _TableCells(HTMLParser):
    """Collects the td texts of each tr of the first table carrying a class token."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0          # table nesting depth inside the target table (0 = outside)
        self.found = False
        self.done = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self):
        if self.cell is not None:
            self.row.append("".join(self.cell))
            self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
                return
            classes = (dict(attrs).get("class") or "").split()
            if self.css_class in classes:
                self.found = True
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag == "td":
            if self.row is None:
                self.row = []
            self._close_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)

    def result(self) -> list[list[str]] | None:
        if self.found and not self.done:
            self._close_row()
        return self.rows if self.found else None


def table_cells(html: str, css_class: str = PRICE_TABLE_CLASS) -> list[list[str]] | None:
    """Rows of td texts of the first table whose class list holds ``css_class``; None if absent."""
    parser = _TableCells(css_class)
    parser.feed(html or "")
    parser.close()
    return parser.result()


def _parse_batches(css_class: str, keep: tuple[str, ...]):
    def parse(batches):
        for pdf in batches:
            picked, indexes, cells = [], [], []
            for pos, html in enumerate(pdf["html"]):
                rows = table_cells(html, css_class)
                for i, row in enumerate(rows or []):
                    picked.append(pos)
                    indexes.append(i)
                    cells.append(row)
            out = pdf.iloc[picked][["page_id", *keep]].reset_index(drop=True)
            out["tr_index"] = pd.Series(indexes, dtype="int32")
            out["cells"] = pd.Series(cells, dtype="object")
            yield out
    return parse


def table_rows(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every tr of each page's table as ``(page_id, *keep, tr_index, cells)``, cells uncleaned.

    Columns named in ``keep`` travel with each row through the parsing step,
    so page attributes never have to be joined back by page_id.
    """
    # Ship this module's code with the task instead of requiring it on the workers.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kept = [pages.schema[c] for c in keep]
    schema = ", ".join(["page_id bigint", *[f"{f.name} {f.dataType.simpleString()}" for f in kept],
                        "tr_index int", "cells array<string>"])
    return pages.select("page_id", "html", *keep).mapInPandas(_parse_batches(css_class, tuple(keep)), schema)


def html_table_header(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS, width: int = 3) -> DataFrame:
    """Column names: the first ``width`` cells of the table's first row, uncleaned."""
    first = table_rows(pages, css_class).where(F.col("tr_index") == 0)
    named = first.select("page_id", F.posexplode(F.slice("cells", 1, width)).alias("_pos", "name"))
    return named.select("page_id", (F.col("_pos") + 1).cast("int").alias("position"), "name")


def html_table_rows(pages: DataFrame, css_class: str = PRICE_TABLE_CLASS,
                    skip_rows: int = LEADING_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data rows after the first ``skip_rows``, numbered from 0, with CR and LF deleted from cells."""
    rows = table_rows(pages, css_class, keep).where(F.col("tr_index") >= skip_rows)
    return rows.select(
        "page_id", *keep, (F.col("tr_index") - skip_rows).cast("int").alias("row_no"),
        F.transform("cells", lambda c: F.translate(c, "\r\n", "")).alias("cells"),
    )
