"""Index membership from crawled HTML pages.

Each page is parsed on an executor by a small standard-library HTML parser
inside ``mapInPandas`` (Arrow batches of pages); Spark distributes the pages.
Only the first ``<table>`` of a page is read; later tables (removals and the
like) are ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIVERSE_SCHEMA = "page_id long, fetched_at timestamp, symbol string"


class _FirstTable(HTMLParser):
    """Collects the rows of the first <table> element as lists of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[tuple[str, str]]] = []
        self._depth = 0
        self._done = False
        self._row: list[tuple[str, str]] | None = None
        self._cell: list[str] | None = None
        self._cell_tag = ""

    def handle_starttag(self, tag, attrs):
        if self._done:
            return
        if tag == "table":
            self._depth += 1
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
            self._cell_tag = tag

    def handle_endtag(self, tag):
        if self._done:
            return
        if tag == "table":
            if self._depth == 1:
                self._close_row()
                self._done = True
            self._depth = max(0, self._depth - 1)
        elif self._depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self._depth == 1 and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if not self._done and self._depth == 1 and self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append((self._cell_tag, "".join(self._cell).strip()))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None


def first_table_column(html: str | None, column: str = "Symbol") -> list[str]:
    """Text of ``column`` in every data row of the page's first table:
    tags removed, entities decoded, white space trimmed, upper-cased."""
    if not html:
        return []
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    header_at = None
    values: list[str] = []
    for row in parser.rows:
        texts = [t for _, t in row]
        if header_at is None:
            if any(tag == "th" for tag, _ in row) and column in texts:
                header_at = texts.index(column)
            continue
        if all(tag == "th" for tag, _ in row):
            continue
        if header_at < len(texts):
            value = texts[header_at].strip().upper()
            if value:
                values.append(value)
    return values


def _parse_pages(batches, column: str):
    for pdf in batches:
        out = {"page_id": [], "fetched_at": [], "symbol": []}
        for page_id, fetched_at, html in zip(pdf["page_id"], pdf["fetched_at"], pdf["html"]):
            for symbol in first_table_column(html, column):
                out["page_id"].append(page_id)
                out["fetched_at"].append(fetched_at)
                out["symbol"].append(symbol)
        yield pd.DataFrame(out, columns=["page_id", "fetched_at", "symbol"])


def universe_from_html(pages: DataFrame, column: str = "Symbol") -> DataFrame:
    """One row per (page, listed symbol) from each page's first table."""
    slim = pages.select("page_id", "fetched_at", "html")
    return (slim.mapInPandas(lambda it: _parse_pages(it, column), UNIVERSE_SCHEMA)
            .dropDuplicates(["page_id", "symbol"]))


def latest_universe(pages: DataFrame, as_of=None, column: str = "Symbol") -> DataFrame:
    """Members listed by the newest page, or with ``as_of`` by the newest page
    fetched on or before that day.  When no page is that old, the earliest
    page stands in as the closest membership snapshot there is.

    Only the chosen page is parsed: a one-row aggregate picks it, and the
    semi-join back to the pages broadcasts that single row.
    """
    slim = pages.select("page_id", "fetched_at", "html")
    micros = F.unix_micros("fetched_at")
    if as_of is None:
        order = F.struct(micros, F.col("page_id"))
    else:
        cutoff = F.unix_micros(_utc_midnight(F.date_add(F.lit(as_of).cast("date"), 1)))
        before = micros < cutoff
        order = F.struct(before, F.when(before, micros).otherwise(-micros), F.col("page_id"))
    newest = slim.agg(F.max_by("page_id", order).alias("page_id"))
    chosen = slim.join(F.broadcast(newest), "page_id", "left_semi")
    return universe_from_html(chosen, column).select("symbol")


def _utc_midnight(day_col):
    """Timestamp of 00:00 UTC on a DATE column, independent of session zone."""
    return F.timestamp_micros(F.unix_date(day_col).cast("long") * F.lit(86_400_000_000))
