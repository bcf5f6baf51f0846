from __future__ import annotations

from skerry.llm.lines import drop_boilerplate_lines
from tests.helpers import rows_by_key
from tests.llm.samples import EDGE_CASE_TEXTS

PAGE_SCHEMA = "id int, host string, text string"


def test_drops_lines_by_document_frequency_per_host(table, at_any_size):
    big_host_texts = [
        f"Menu\n\nown {page_id}\n"
        + (" Legal\r" if page_id < 21 else "Rare" if page_id < 41 else "")
        for page_id in range(80)
    ]
    pages = [("big", text) for text in big_host_texts] + [("big", None)] * 40
    pages += [("small", "Menu\nRare"), ("small", "Rare\nx\nx\nx"), ("small", "Rare")]
    pages += [(None, "Same\nSame")] * 3 + [
        ("", "Same"),
        ("twice", "Copy"),
        ("twice", "Copy"),
    ]
    pages_df = table(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    actual = rows_by_key(drop_boilerplate_lines(pages_df, "host", ratio=0.25))
    assert [actual[page_id][1:] for page_id in (0, 30, 79, 80)] == [
        ("\nown 0", 4, 2),
        ("\nown 30\nRare", 4, 1),
        ("\nown 79\n", 4, 1),
        (None, 0, 0),
    ]
    assert [actual[page_id][1] for page_id in range(120, 129)] == [
        "Menu",
        "x\nx\nx",
        "",
        "",
        "",
        "",
        "Same",
        "Copy",
        "Copy",
    ]


def test_duplicate_pages_can_be_counted_once(table):
    texts = ["Footer\nA much copied article"] * 30 + [
        f"Footer\nown {i}" for i in range(10)
    ]
    pages_df = table([(i, "site", text) for i, text in enumerate(texts)], PAGE_SCHEMA)
    result_df = drop_boilerplate_lines(pages_df, "host", copies_count_once=True)
    assert rows_by_key(result_df.select("id", "text")) == {
        i: text.removeprefix("Footer\n") for i, text in enumerate(texts)
    }


def test_preserves_edge_case_and_long_texts(table):
    long_text = "\n".join(map(str, range(60_000)))
    texts = [*EDGE_CASE_TEXTS, f"{long_text}\nFooter", "Footer", "Footer"]
    result_df = drop_boilerplate_lines(
        table([(i, "site", text) for i, text in enumerate(texts)], PAGE_SCHEMA), "host"
    )
    assert rows_by_key(result_df.select("id", "text")) == dict(
        enumerate([*EDGE_CASE_TEXTS, long_text, "", ""])
    )


def test_query_plan_has_no_python_udfs(table, capsys):
    drop_boilerplate_lines(table([(1, "site", "text")], PAGE_SCHEMA), "host").explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_extra_columns_and_empty_tables(table, check_columns):
    check_columns(
        lambda df: drop_boilerplate_lines(df, "host"),
        table([(None, None, "a")] * 3, PAGE_SCHEMA),
        "n_lines",
    )
