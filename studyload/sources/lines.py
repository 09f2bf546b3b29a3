"""Data-file lines: cleaning, header detection and body extraction.

Every data file arrives as rows of (file_path, line_no, line). A file's
header is its first line that is not a comment ('#'). It is found with one
aggregation per file, which combines map-side, so a file holding a third of
all lines still costs one small record per partition in the shuffle. The
header table (one row per file) is joined back to the lines; adaptive query
execution broadcasts it when it is small and splits skewed files otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyload.functions.columns import drop_trailing_cr

COMMENT_PREFIX = "#"


def clean_lines(data_lines: DataFrame) -> DataFrame:
    """(file_path, line_no, text) with one trailing CR removed from each line."""
    return data_lines.select("file_path", "line_no", drop_trailing_cr("line").alias("text"))


def _is_comment():
    return F.col("text").startswith(COMMENT_PREFIX)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header_line_no, header text and the count of non-empty, non-comment lines."""
    return (lines.where(~_is_comment())
            .groupBy("file_path")
            .agg(F.min("line_no").alias("header_line_no"),
                 F.min_by("text", "line_no").alias("header"),
                 F.count(F.when(F.col("text") != "", 1)).alias("content_lines")))


def scan_file_headers(data_lines: DataFrame) -> DataFrame:
    """Header line number, column names, width and body line count of every data file."""
    h = file_headers(clean_lines(data_lines))
    columns = F.split("header", "\t", -1)
    return h.select(
        "file_path", "header_line_no",
        columns.alias("columns"),
        F.size(columns).cast("int").alias("n_columns"),
        (F.col("content_lines") - F.when(F.col("header") != "", 1).otherwise(0)).cast("long").alias("body_lines"),
    )


def by_path(routed: DataFrame) -> DataFrame:
    """Routed manifest rows with ``file_path`` = ``data_path``, for joins by column name."""
    return routed.withColumn("file_path", F.col("data_path"))


def files_of(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Lines of the files named by routed manifest rows (a semi join on the path)."""
    return lines.join(routed.select(F.col("data_path").alias("file_path")), "file_path", "left_semi")


def body_lines(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Body lines of routed files with the header attached, one row per (manifest row, line).

    The body is every non-comment, non-empty line after the header. Columns:
    the routed manifest columns, file_path, line_no, header (array of names)
    and cells (the line split on tab, empty fields kept).
    """
    ln = files_of(lines, routed)
    hdr = file_headers(ln).select("file_path", "header_line_no", "header")
    body = (ln.join(hdr, "file_path")
            .where((F.col("line_no") > F.col("header_line_no")) & ~_is_comment() & (F.col("text") != "")))
    return (body.join(by_path(routed), "file_path")
            .select(*routed.columns, "file_path", "line_no",
                    F.split("header", "\t", -1).alias("header"),
                    F.split("text", "\t", -1).alias("cells")))


def first_lines(lines: DataFrame, routed: DataFrame, n: int = 5) -> DataFrame:
    """Per routed file, its first ``n`` physical lines as a line_no -> text map."""
    ln = files_of(lines, routed).where(F.col("line_no") <= n)
    return (ln.groupBy("file_path")
            .agg(F.map_from_entries(F.collect_list(F.struct("line_no", "text"))).alias("first_lines")))
