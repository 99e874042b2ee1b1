"""Small helpers shared by the tests."""

from __future__ import annotations


def rows(df, *cols):
    """Sorted plain tuples of the given columns (all columns when none given)."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())


def lines_df(spark, lines, path="/data/f1"):
    """A line table like the stored ones: file_path, line_no, line."""
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string")
