"""Extract the main text of web pages using per-host wrapper induction.

1. Parse every page in one pass into text blocks and a *shape*: its token stream with repeats collapsed.
2. Aggregate statistics for each text slot over all pages with the same host and shape.
3. Align each host's shapes one at a time into a wrapper, and classify its slots using those statistics.
   Hosts with many shapes are split into bounded cohorts, with one wrapper each, so that no task is overloaded.
4. Keep the blocks of each page that are aligned with main-content slots.
"""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, md5, unhex

from skerry.llm.columns import add_arrow_columns, column, pack_columns, unpack_columns
from skerry.llm.main_slots import SlotStats, select_main_content
from skerry.llm.markup import parse_page
from skerry.llm.urls import extract_host
from skerry.llm.wrappers import Term, merge_into_wrapper, render
from skerry.plans.blocks import map_blocks
from skerry.plans.scratch import Scratch
from skerry.plans.skew import join_skewed

_PAGE_SCHEMA = (
    "shape string, blocks array<string>, block_slots array<int>,"
    " slots array<struct<chars: bigint, link_chars: bigint, longest_chars: bigint, text: bigint, longest: bigint>>"
)
_CLASSIFIED_SCHEMA = (
    "layout binary, is_main array<boolean>, host string, wrapper string"
)


class ExtractionResult(NamedTuple):
    """``pages`` has one row per page; ``wrappers`` has ``(host, wrapper)``, with each wrapper in standard notation."""

    pages: DataFrame
    wrappers: DataFrame


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", *, cohort_shapes: int = 256
) -> ExtractionResult:
    """Replace the ``html`` column with ``text``: the main content, without boilerplate or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by a blank line. Two consecutive ``<br>`` tags end a block.

    HTML that is null, empty or has no main content yields an empty string. There is no limit on page length or
    nesting depth. Pages without a host are treated as one site. Duplicate pages get the same text and are not
    mistaken for a template. Ties between regions go to the first. Other columns pass through unless they are
    named ``text``. Empty input returns no rows. Each wrapper covers about ``cohort_shapes`` shapes.
    """
    packed_df = pack_columns(
        pages, [html], host=extract_host(column(url)), html=column(html).cast("string")
    )
    parsed_df = add_arrow_columns(
        packed_df, _parse_pages, ["html"], _PAGE_SCHEMA, ["html"]
    )
    with Scratch(pages.sparkSession) as scratch:
        parsed_pages = scratch.keep(
            scratch.store(
                parsed_df.withColumn("layout", unhex(md5(concat("host", "shape"))))
            )
        )
        shapes = scratch.store(_aggregate_shapes(parsed_pages.frame))
        cohort_counts_df = shapes.frame.groupBy("host").agg(
            expr(f"ceil(count(1) / {cohort_shapes}) AS cohorts")
        )
        cohorts_df = join_skewed(
            shapes.frame, scratch.store(cohort_counts_df, shapes), "host"
        )
        cohorts_df = cohorts_df.withColumn(
            "cohort", expr("pmod(hash(layout), cohorts)")
        ).repartition("host", "cohort")
        inferred_df = map_blocks(
            cohorts_df,
            _infer_wrappers,
            _CLASSIFIED_SCHEMA,
            ["host", "cohort"],
            cohort_shapes,
        )
        classified = scratch.keep(scratch.store(inferred_df))
    blocks_df = parsed_pages.frame.select("row", "layout", "blocks", "block_slots")
    joined_df = join_skewed(
        blocks_df, classified.select("layout", "is_main"), "layout", "left"
    )
    main_text = expr(
        r"array_join(filter(blocks, (block, number) -> is_main[block_slots[number]]), '\n\n')"
    )
    return ExtractionResult(
        unpack_columns(joined_df, text=main_text),
        classified.frame.select("host", "wrapper").where("wrapper IS NOT NULL"),
    )


def _parse_pages(htmls: pa.Array) -> list:
    rows = []
    for html in htmls.to_pylist():
        shape, blocks, link_chars = parse_page(html or "")
        block_slots, slots = [0] * len(blocks), []
        for slot_index, slot in enumerate(shape.slots()):
            for block_index in slot.members:
                block_slots[block_index] = slot_index
            texts = [blocks[block_index] for block_index in slot.members]
            text = "".join(texts)
            longest = max(texts, key=len)
            slot_link_chars = sum(
                link_chars[block_index] for block_index in slot.members
            )
            slots.append(
                (
                    len(text),
                    slot_link_chars,
                    len(longest),
                    crc32(text.encode()),
                    crc32(longest.encode()),
                )
            )
        rows.append(
            (
                json.dumps(shape.dump(), separators=(",", ":")),
                blocks,
                block_slots,
                slots,
            )
        )
    return list(zip(*rows))


def _aggregate_shapes(parsed_df: DataFrame) -> DataFrame:
    """Return one row per host and shape that contains text, with the ``SlotStats`` of each of its slots."""
    stats_expr = """struct(
        sum(slot.chars) AS chars, sum(slot.link_chars) AS link_chars, sum(slot.longest_chars) AS longest_chars,
        array(min(slot.text), max(slot.text)) AS texts, array(min(slot.longest), max(slot.longest)) AS longest,
        array(min(page), max(page)) AS pages)"""
    return (
        parsed_df.selectExpr(
            "host", "layout", "shape", "slots", "xxhash64(slots) AS page"
        )
        .selectExpr("* EXCEPT (slots)", "posexplode(slots) AS (number, slot)")
        .groupBy(
            "host", "layout", "number", expr("IF(number = 0, shape, NULL) AS shape")
        )
        .agg(expr("count(1) AS pages"), expr(f"{stats_expr} AS sums"))
        .groupBy("host", "layout")
        .agg(
            expr("max(shape) AS shape"),
            expr("max(pages) AS pages"),
            expr("sort_array(collect_list(struct(number, sums))).sums AS evidence"),
        )
    )


def _infer_wrappers(block: pa.Table) -> pa.Table:
    """Align each cohort's shapes, most frequent first. Only the row of that first shape carries the wrapper."""
    block = block.sort_by([("pages", "descending"), ("layout", "ascending")])
    rows_by_cohort = defaultdict(list)
    for row, cohort in enumerate(
        zip(block["host"].to_pylist(), block["cohort"].to_pylist())
    ):
        rows_by_cohort[cohort].append(row)
    is_main = [[] for _ in range(len(block))]
    rendered_wrappers = [None] * len(block)
    for rows in rows_by_cohort.values():
        slot_stats = []
        shapes = [Term.load(json.loads(block["shape"][row].as_py())) for row in rows]
        for row, shape in zip(rows, shapes):
            for slot, aggregates in zip(
                shape.slots(), block["evidence"][row].as_py(), strict=True
            ):
                slot.members.append(len(slot_stats))
                slot_stats.append(SlotStats(row, **aggregates))
        wrapper = shapes[0]
        for shape in shapes[1:]:
            merge_into_wrapper(wrapper, shape)
        main_members = select_main_content(wrapper, slot_stats)
        for member, slot in enumerate(slot_stats):
            is_main[slot.shape].append(member in main_members)
        rendered_wrappers[rows[0]] = render(wrapper.children)
    columns = [
        block["layout"],
        is_main,
        block["host"],
        pa.array(rendered_wrappers, pa.string()),
    ]
    return pa.table(columns, ["layout", "is_main", "host", "wrapper"])
