"""Input datasets for the job tests. All rows here are synthetic, and the malformed text is deliberate."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skerry.sources.tables import SCHEMAS
from tests.helpers import LARGEST_ID, SMALLEST_ID

NAN, INFINITY = float("nan"), float("inf")
NEW_ID_BASE = 10**12


def march_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2025, 3, day, hour, minute, second, microsecond, tzinfo=UTC)


_EDGE_CASE_LINES = {
    "../odd name [1].txt": [
        " 010 +9 x",
        f"{SMALLEST_ID}\u00a0{LARGEST_ID}",
        "\u20031\u30009\u2028tail",
        f"{'0' * 40}7\t-0",
        "\u00a0",
        "",
        "#1 2",
    ],
    "broken.txt": [
        " # indented",
        "7",
        "1.5 2",
        "1_000 2",
        f"{LARGEST_ID + 1} 1",
        "1\u200b2",
        "\uff11 2",
        "3 4",
    ],
    "marked.txt": ["\ufeff1 2"],
    "comments.txt": ["# nothing else"],
    "pair.txt": ["2 1"],
}

EDGE_CASE_ROWS = {
    "web_links": [
        (SMALLEST_ID, LARGEST_ID),
        (LARGEST_ID, NEW_ID_BASE),
        (NEW_ID_BASE, LARGEST_ID),
        (NEW_ID_BASE + 1, NEW_ID_BASE + 1),
        (NEW_ID_BASE + 2, None),
        (None, None),
        *[(NEW_ID_BASE + 3, NEW_ID_BASE + 4)] * 1500,
        (NEW_ID_BASE + 4, NEW_ID_BASE + 5),
        (NEW_ID_BASE + 5, NEW_ID_BASE + 6),
    ],
    "web_nodes": [
        (SMALLEST_ID, "\u00c9COLE.Example", 2**40, True),
        (LARGEST_ID, "\u00e9cole.example", None, None),
        (NEW_ID_BASE, "", 0, False),
        (NEW_ID_BASE + 3, None, None, None),
        (NEW_ID_BASE + 9, "lonely.example", 1, True),
    ],
    "link_events": [
        (NEW_ID_BASE, march_timestamp(4), "add", NEW_ID_BASE + 4, NEW_ID_BASE + 5),
        (
            NEW_ID_BASE + 1,
            march_timestamp(4),
            "remove",
            NEW_ID_BASE + 4,
            NEW_ID_BASE + 5,
        ),
        (
            NEW_ID_BASE + 1,
            march_timestamp(4),
            "remove",
            NEW_ID_BASE + 4,
            NEW_ID_BASE + 5,
        ),
        (NEW_ID_BASE + 2, march_timestamp(5), "remove", NEW_ID_BASE, LARGEST_ID),
        (
            NEW_ID_BASE + 3,
            march_timestamp(5, 23, 59, 59, 999_999),
            "add",
            NEW_ID_BASE + 20,
            SMALLEST_ID,
        ),
        (
            NEW_ID_BASE + 4,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
            "add",
            NEW_ID_BASE + 21,
            NEW_ID_BASE + 20,
        ),
        (NEW_ID_BASE + 5, None, "add", 1, 2),
        (NEW_ID_BASE + 6, march_timestamp(6), "ADD", NEW_ID_BASE + 22, 2),
        (
            NEW_ID_BASE + 7,
            march_timestamp(6),
            "add",
            NEW_ID_BASE + 23,
            NEW_ID_BASE + 23,
        ),
        (NEW_ID_BASE + 8, march_timestamp(6), "add", None, NEW_ID_BASE + 24),
        *[
            (
                NEW_ID_BASE + 10 + day,
                march_timestamp(day),
                "add",
                NEW_ID_BASE + 100 - day,
                NEW_ID_BASE + 99 - day,
            )
            for day in range(17, 24)
        ],
        *[
            (
                NEW_ID_BASE + 50 + index,
                march_timestamp(9, 10, 4 * index),
                "add",
                NEW_ID_BASE + 200 + index,
                NEW_ID_BASE + 199,
            )
            for index in range(14)
        ],
    ],
    "pair_probes": [
        (NEW_ID_BASE, None, None),
        (NEW_ID_BASE + 1, NEW_ID_BASE + 999, NEW_ID_BASE + 999),
        (NEW_ID_BASE + 2, NEW_ID_BASE + 21, NEW_ID_BASE),
        (NEW_ID_BASE + 3, SMALLEST_ID, NEW_ID_BASE),
        (NEW_ID_BASE + 4, NEW_ID_BASE + 83, NEW_ID_BASE + 76),
    ],
    "edge_lines": [
        (NEW_ID_BASE + 100 * file_index + line_index, file_path, text)
        for file_index, (file_path, lines) in enumerate(_EDGE_CASE_LINES.items())
        for line_index, text in enumerate(lines)
    ],
    "graph_catalog": [
        ("007", "../odd name [1].txt"),
        ("", "../odd name [1].txt"),
        ("it's broken", "broken.txt"),
        ("Marked", "marked.txt"),
        ("Comments", "comments.txt"),
        ("\u0416 = 100%", "pair.txt"),
    ],
    "chain_links": [
        (LARGEST_ID, SMALLEST_ID),
        (SMALLEST_ID, NEW_ID_BASE),
        (NEW_ID_BASE, NEW_ID_BASE),
        (None, NEW_ID_BASE),
        (NEW_ID_BASE + 1, NEW_ID_BASE + 2),
    ],
    "record_matches": [
        (NEW_ID_BASE, "9", "10", 0.8, NAN, None, None, None),
        (NEW_ID_BASE + 1, "\uffff", "\U0001f600", 0.0, INFINITY, 0.5, True, True),
        (NEW_ID_BASE + 2, "\u00e9", "e\u0301", NAN, 0.5, 0.5, False, None),
        (NEW_ID_BASE + 3, "10", "9", 0.99, 0.5, 0.5, False, False),
        (NEW_ID_BASE + 4, "Unknown", "unknown ", 0.9, 0.5, 0.5, False, None),
        (NEW_ID_BASE + 5, "", "9", 1.0, 0.5, 0.5, False, True),
        (NEW_ID_BASE + 6, "x" * 5000, "x" * 5000 + "y", 0.7, 0.5, 0.5, False, None),
        (NEW_ID_BASE + 7, "alone", "alone", None, None, None, None, True),
        (NEW_ID_BASE + 8, None, "orphan", 0.9, 0.5, 0.5, False, True),
    ],
    "lineitem": [
        (NEW_ID_BASE, NEW_ID_BASE, 48.0),
        (NEW_ID_BASE + 1, NEW_ID_BASE, NAN),
        (NEW_ID_BASE + 2, None, 50.0),
        (LARGEST_ID, NEW_ID_BASE, 49.0),
        (NEW_ID_BASE, 1, None),
    ],
}


def write_tables(
    source_dir: Path,
    target_dir: Path,
    extra_rows: dict[str, list[tuple]],
    keep_sample: bool = False,
) -> str:
    """Write every table with its ``extra_rows``, appended to the sample in ``source_dir`` if ``keep_sample`` is set."""
    for name, ddl in SCHEMAS.items():
        columns = [field.split()[0] for field in ddl.split(",")]
        sample = pq.read_table(source_dir / f"{name}.parquet", columns=columns)
        records = [
            dict(zip(columns, row, strict=True)) for row in extra_rows.get(name, [])
        ]
        extra_table = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, extra_table]) if keep_sample else extra_table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
