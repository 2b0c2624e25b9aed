"""Landed CSV lines to records keyed by their file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Split on commas that are outside double quotes (an even number of quotes follows).
_CELL_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(?s)(.*)"$'
_BOM = "\ufeff"


def split_cells(line: Column) -> Column:
    """Cells of one CSV line: comma separated, double-quote quoting, '""' inside quotes is a quote."""
    quoted = F.transform(F.split(line, _CELL_SPLIT, -1), lambda c: F.when(
        c.rlike(_QUOTED), F.replace(F.regexp_extract(c, _QUOTED, 1), F.lit('""'), F.lit('"'))
    ).otherwise(c))
    # Most lines hold no quote at all; they take the plain single-character split.
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def _cells_map(names: Column, cells: Column) -> Column:
    """Map header names to cells; cells past the header are dropped, a short row lacks keys.

    A name repeated in the header keeps its first column; only then are the pairs searched one by one.
    """
    both = F.least(F.size(names), F.size(cells))
    plain = F.map_from_arrays(F.slice(names, F.lit(1), both), F.slice(cells, F.lit(1), both))
    differ = F.size(F.array_distinct(names)) == F.size(names)
    pairs = F.arrays_zip(names.alias("k"), cells.alias("v"))
    pairs = F.filter(pairs, lambda e: e["k"].isNotNull() & e["v"].isNotNull())
    first_only = F.filter(pairs, lambda e, i: F.array_position(names, e["k"]) == i + 1)
    return (F.when(differ & (F.size(names) == F.size(cells)), F.map_from_arrays(names, cells))
            .when(differ, plain).otherwise(F.map_from_entries(first_only)))


def scan_csv_records(lines: DataFrame) -> DataFrame:
    """One record per data row of each landed CSV file.

    Line 1 of a file is its header (a leading byte-order mark is dropped).  Later
    non-empty lines are data rows; ``index`` is a row's 0-based position among
    its file's data rows, and ``cells`` maps every header name to the row's cell
    text, unchanged ('' for an empty cell, key absent for a cell the row lacks).

    The file is the only shuffle key: one window pass finds the header and the
    row position, so each file is sorted once.

    Columns: file_name, line_no, landed_at, header_at (when the header landed), index, cells.
    """
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    running = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Lines move as they are, since their cells take twice the space, and are split afterwards.
    filled = lines.filter((F.col("line_no") == 1) | ((F.col("line_no") > 1) & (F.col("line") != ""))).select(
        "file_name", "line_no", "landed_at", "line", F.when(F.col("line_no") == 1, F.col("line")).alias("_first_line"))
    header_at = F.first(F.when(F.col("line_no") == 1, F.col("landed_at")), ignorenulls=True).over(running)
    ranked = filled.select("*", F.first("_first_line", ignorenulls=True).over(running).alias("_header"), header_at.alias("header_at"),
                           F.lag("line_no").over(in_file).alias("_before"), F.dense_rank().over(in_file).alias("_rank"))
    # The header has rank 1.  A repeated line counts once: only the first copy of a line number stays.
    data = ranked.filter((F.col("line_no") > 1) & F.col("_header").isNotNull() & (F.col("_before") != F.col("line_no")))
    header = F.when(F.col("_header").startswith(_BOM), F.substring("_header", 2, 1 << 30)).otherwise(F.col("_header"))
    cells = data.select("file_name", "line_no", "landed_at", "header_at", (F.col("_rank") - 2).cast("bigint").alias("index"),
                        split_cells(header).alias("_names"), split_cells(F.col("line")).alias("_cells"))
    return cells.select("file_name", "line_no", "landed_at", "header_at", "index",
                        _cells_map(F.col("_names"), F.col("_cells")).alias("cells"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header line, with its landing time."""
    return (lines.filter(F.col("line_no") == 1)
            .groupBy("file_name").agg(F.min("line").alias("header"), F.min("landed_at").alias("landed_at")))
