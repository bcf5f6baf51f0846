"""Remove per-site boilerplate lines using only Spark SQL.

Only line hashes are shuffled, after map-side partial aggregation. Each site's boilerplate hashes are then
joined to its pages as a single array. The array does not grow with the number of pages: its length is less
than the site's average number of lines per page divided by the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    lit,
    split,
    transform,
    xxhash64,
)

from skerry.llm.columns import column, pack_columns, unpack_columns
from skerry.plans.scratch import Scratch
from skerry.plans.skew import join_skewed

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    pages: DataFrame,
    host_col: str | Column,
    text_col: str = "text",
    *,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text_col`` that appear in more than ``ratio`` of the host's pages.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns.
    A line counts once per page, and by default every row counts as a page, including duplicates. Blank lines
    and lines exactly at the ratio are kept. Null hosts are grouped as one site. Null text stays null, has no
    lines and is excluded from the page count. Texts are never truncated. Empty input produces empty output.

    Args:
        pages: Input pages. Other columns are preserved unless they share a name with an output column.
        host_col: Column name, or an expression such as ``parse_url``, that identifies a page's site.
        text_col: Name of the text column to rewrite.
        ratio: Fraction of a site's pages above which a line is boilerplate.
        min_pages: Minimum number of pages that must contain a line, so that small sites keep their content.
        copies_count_once: Deduplicate a site's pages by their lines before counting, so that a heavily
            duplicated article is not mistaken for boilerplate.

    Returns:
        One row per page, with ``n_lines`` and ``n_dropped`` added.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    host_col = column(host_col) if isinstance(host_col, str) else host_col
    site_key = coalesce(concat(lit("/"), host_col.cast("string")), lit(""))
    lines_df = pack_columns(
        pages, site=site_key, lines=split(column(text_col).cast("string"), "\n")
    )
    with Scratch(pages.sparkSession) as scratch:
        line_hashes = array_distinct(
            transform(F.filter("lines", lambda line: _trim_line(line) != ""), _key)
        )
        hashes_df = lines_df.where("lines IS NOT NULL").select(
            "site", line_hashes.alias("keys")
        )
        # Append a null sentinel to every page, so the same aggregation also counts each site's pages.
        line_hash = explode_outer(array_append("keys", lit(None).cast("long"))).alias(
            "line"
        )
        grouped = (
            (hashes_df.distinct() if copies_count_once else hashes_df)
            .select("site", line_hash)
            .groupBy("site", "line")
        )
        line_counts = scratch.store(
            grouped.count().where(col("count") >= min_pages),
            sites="count_if(line IS NULL)",
        )
        site_totals = line_counts.where(
            "line IS NULL", line_counts.metrics["sites"]
        ).select("site", "count AS total")
        candidates_df = join_skewed(
            line_counts.frame.where("line IS NOT NULL"), site_totals, "site"
        )
        frequent_by_site = candidates_df.where(
            col("count") / col("total") > ratio
        ).groupBy("site")
        boilerplate = scratch.keep(
            scratch.store(frequent_by_site.agg(collect_list("line").alias("of_site")))
        )

    # Use explode to evaluate the intersection once per page. The optimiser could inline a plain column into the filter.
    page_boilerplate = explode(
        array(array_intersect("of_site", transform("lines", _key)))
    ).alias("of_page")
    joined_df = join_skewed(lines_df, boilerplate, "site", "left").select(
        "row", "lines", page_boilerplate
    )
    content_lines = F.filter(
        "lines", lambda line: ~array_contains("of_page", _key(line)).eqNullSafe(True)
    )
    n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
    output_cols = {
        text_col: array_join("kept", "\n"),
        "n_lines": n_lines,
        "n_dropped": n_lines - coalesce(array_size("kept"), lit(0)),
    }
    return unpack_columns(joined_df.withColumn("kept", content_lines), **output_cols)


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _key(line: Column) -> Column:
    return xxhash64(_trim_line(line))
