"""Tests for wrapper inference and main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm.extraction import extract_main_text
from skerry.llm.markup import parse_page
from skerry.llm.wrappers import merge_into_wrapper, render
from tests.helpers import rows_by_key
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id int, url string, html string"

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<footer>{extra}</footer></article><section id=comments>{comments}</section></main><aside>{extra}</aside>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-notice><p>{fixed}</div>"
        "<div class=content-sidebar-wrap><div class='post post-{number}'><h1>{title}</h1><div class=ad>{extra}</div>"
        "{body}</div><div class=sidebar><p>{extra}</div></div><div class=comment-list>{comments}</div></div></form>"
    ),
    "unnamed": (
        "<div><div>{menu}</div><div><p>{fixed}</p></div></div><div><div><h1>{title}</h1>{body}<div>{fixed}</div>"
        "<div>{menu}</div></div><div><h3>Readers</h3>{comments}</div></div><div>{extra}</div>"
    ),
    "headline outside": (
        "<div class=qa>{menu}</div><div class=qb><div class=qc><h1>{title}</h1></div><div class=qd>{body}</div>"
        "<div class=qe>{comments}</div></div><div class=qf><p>{fixed}</p><p>{extra}</p></div>"
    ),
    "comments inside": "<div class=qa><h2>{title}</h2>{body}<div class=qb><h3>Readers</h3>{comments}</div></div>",
    "numbered": (
        "<div class=c1>{menu}</div><div class=c2><h1>{title}</h1></div><div class=c3>{body}</div>"
        "<div class=c4><p>{extra}</p></div>"
    ),
    "fixtures inside": "<article><h1>{title}</h1><div>{body}</div><p>{fixed}</p><h2>Read on</h2>{menu}</article>",
    "flat": "<p><a href=/>Home</a> | <a href=/us>About</a></p><h1>{title}</h1>{body}<hr><p>{fixed}</p>",
    "links inside": "<article><h1>{title}</h1>{body}<p><a href=/s>Send</a> <a href=/p>Print</a></p></article>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{extra}<tr><td>{fixed}</table>",
    "form around": "<form id=all><div class=qa>{menu}</div><div class=qb><h2>{title}</h2>{body}</div></form>",
    "frame around": "<div class='wrap sidebar-left'><div><h2>{title}</h2>{body}</div><p class=sidebar>{extra}</div>",
    "state in a class": "<nav>{menu}</nav><article class='post comments-open'><h2>{title}</h2>{body}</article>",
    "captioned comments": "<div><h1>{title}</h1>{body}<h3>{number} Comments</h3><p>{extra}<h4>qa</h4><p>{extra}</div>",
    "captioned advert": "<article><h1>{title}</h1><div><div>Advertisement</div><p>{extra}</div>{body}</article>",
    "custom elements": "<site-nav>{menu}</site-nav><div><h1>{title}</h1>{body}<comment-list><p>{extra}</comment-list>",
    "aria": (
        "<article><h1>{title}</h1>{body}<div aria-hidden=true>{extra}</div>"
        "<section aria-label='Reader comments'><p>{extra}</section></article>"
    ),
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    title = generate_text(4, seed)
    paragraphs = [
        generate_text(30, 100 * seed + index) for index in range(1 + seed % 4)
    ]
    tags = ["p", "p", "h2", "blockquote"]
    comment_template = "<div class=qx><div class=qy>{}</div><p>{}</p></div>"
    html = layout.format(
        number=seed,
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>\n" for tag, text in zip(tags, paragraphs)),
        menu=f"<ul>{''.join(f'<li><a href=/>{generate_text(2, seed + index)}</a>' for index in range(4))}</ul>",
        comments="".join(
            comment_template.format(
                generate_text(1, index), generate_text(50, seed + index)
            )
            for index in range(seed % 5)
        ),
        extra=generate_text(12, -seed),
        fixed=generate_text(150, 999),
    )
    return html, "\n\n".join([title, *paragraphs])


def infer_template(pages):
    wrapper, *other_shapes = (parse_page(page).shape for page in pages)
    for shape in other_shapes:
        merge_into_wrapper(wrapper, shape)
    return render(wrapper.children)


def test_mismatches_become_optional_and_repeated_terms():
    pages = [
        "<h1>a</h1><ul><li>b</ul>",
        "<h1>c</h1><p>d</p><ul><li>e<li>f</ul><dl><dt>g<dd>h<dt>i<dd>j</dl>",
    ]
    assert infer_template(pages) == (
        "<h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul>(<dl>((<dt>#text</dt>)*(<dd>#text</dd>)*)+</dl>)?"
    )


def containers(elements):
    content = st.lists(elements, min_size=1, max_size=3).map("".join)
    return st.builds("<{0}>{1}</{0}>".format, st.sampled_from(["div", "ul"]), content)


ELEMENTS = st.recursive(
    st.sampled_from(["<p>#text</p>", "<div>#text</div>"]), containers, max_leaves=5
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(ELEMENTS, max_size=4).map("".join), min_size=1, max_size=4))
def test_inferred_wrapper_matches_all_input_pages(pages):
    wrapper_regex = re.compile(infer_template(pages))
    assert all(wrapper_regex.fullmatch(page) for page in pages)


def test_extracts_article_from_every_layout(table):
    cases = [
        (host, *generate_page(layout, seed))
        for host, layout in LAYOUTS.items()
        for seed in range(1, 13)
    ]
    cases += [
        ("mixed", html, text)
        for host, html, text in cases
        if host in ("semantic", "table", "named")
    ]
    cases += [("copies", *generate_page(LAYOUTS["named"], 3))] * 3
    pages = table(
        [
            (page_id, f"https://{host}/{page_id}", html)
            for page_id, (host, html, _) in enumerate(cases)
        ],
        PAGE_SCHEMA,
    )
    result = extract_main_text(pages)
    texts = rows_by_key(result.pages.drop("url"))
    assert [(host, texts[page_id]) for page_id, (host, *_) in enumerate(cases)] == [
        (host, text) for host, _, text in cases
    ]
    assert rows_by_key(result.wrappers).keys() == {host for host, *_ in cases}


def test_keeps_lead_and_separated_paragraphs_that_vary_by_page(table):
    layout = "<div><h1>{}</h1><div class=qa><p>{}</div><div class=qb><p>{}<p><a>{}</a> <a>{}</a><hr><p>{}</div></div>"
    texts = [
        [
            generate_text(num_words, 100 * page_id + num_words)
            for num_words in (4, 15, 90, 2, 3, 20)
        ]
        for page_id in range(5)
    ]
    pages = table(
        [
            (page_id, "https://site/", layout.format(*parts))
            for page_id, parts in enumerate(texts)
        ],
        PAGE_SCHEMA,
    )
    expected = ["{}\n\n{}\n\n{}\n\n{} {}\n\n{}".format(*parts) for parts in texts]
    assert rows_by_key(extract_main_text(pages).pages.drop("url")) == dict(
        enumerate(expected)
    )


def test_infers_multiple_wrappers_for_host_with_many_page_shapes(table, as_if_large):
    cases = [generate_page(LAYOUTS["semantic"], seed) for seed in range(100)]
    pages = table(
        [(page_id, "https://big/", html) for page_id, (html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    result = extract_main_text(pages, cohort_shapes=3)
    assert rows_by_key(result.pages.drop("url")) == {
        page_id: text for page_id, (_, text) in enumerate(cases)
    }
    assert result.wrappers.count() > 1


def test_handles_malformed_empty_deeply_nested_and_long_pages(table):
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav><div class=ad>buy</div><footer>end</footer>": "",
        "<div class='column sidebar'><h2>a</h2><p>b</div><form class=login><h2>c</h2><p>d</form>": "",
        "<article>a<br>b<br> <br><br>c<button><br><br>d</button><br>e": "a b\n\nc e",
        f"<h1>Comments</h1><p>{'a' * 200}<h2>Comments</h2><p>b<h2>c</h2><p>d": f"Comments\n\n{'a' * 200}\n\nc\n\nd",
        "<article><h1>a</h1><h4>3 comments</h4><p>b<p>c": "a\n\nb\n\nc",
        "<div><div>Advertisement</div><p>a<p>b</div>": "a\n\nb",
        "bare &amp; a < b &#x41;&lt;p&gt;": "bare & a < b A<p>",
        "<P>one\n\t <B>t</b>wo<br>three&nbsp; <p title='a>b'>four</div></p>": "one two three\n\nfour",
        "<title>t</title><script>s='</p>'</script><p>a<!-- <p>b -->c<button>d</button><style>": "ac",
        "<article><p>a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f</article>": "ae",
        "<article><p>a</p><ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table><p>g": "a\n\nb\n\nc\n\nd\n\ne\n\nf\n\ng",
        f"<article>{'<div>' * 3000}deep": "deep",
        f"<article>{'<p>a</p><h2>b</h2>' * 20_000}": "\n\n".join("ab" * 20_000),
    }
    pages = table(
        [
            (page_id, f"https://{page_id}/", html)
            for page_id, html in enumerate(expected)
        ],
        PAGE_SCHEMA,
    )
    assert rows_by_key(extract_main_text(pages).pages.drop("url")) == dict(
        enumerate(expected.values())
    )


def test_extra_columns_and_empty_tables(table, check_columns):
    pages = table([(None, None, text) for text in EDGE_CASE_TEXTS], PAGE_SCHEMA)
    check_columns(lambda df: extract_main_text(df).pages, pages, "text")
