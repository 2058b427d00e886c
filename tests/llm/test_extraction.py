import random

import pytest

from ledgerweave.llm.extraction import (
    EMPTY_TEMPLATE,
    infer_templates,
    extract_main_text,
)
from ledgerweave.llm.markup import parse_page
from ledgerweave.llm.templates import select_main_text
from tests.llm.corpora import collect_sorted, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic site layouts. Only the first two identify their sections by semantic tag or class name.
HTML_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="ad">{advert}</div>
        <main><article><header><h1>{title}</h1></header>{body}<footer>{teaser}</footer></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside>""",
    "named": """<form><div class="has-sidebar"><div class="topMenu">{menu}</div><div class="post">
        <h1>{title}</h1><div class="entry">{body}</div></div><div class="sidebar">{teaser}</div>
        </div><div class="cookie-notice">We use cookies</div></form>""",
    "obscure": """<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}
        <div class="c3">{advert}</div><p>Tell your friends about us</p>
        <div class="c4">{comments}</div></div><div class="c5"><p>{teaser}</p></div>
        <div class="c6">{legal}</div>""",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{legal}</div>",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td colspan=3>{legal}</table>""",
}


def generate_site_pages(layout: str, num_pages: int):
    rng = random.Random(layout)
    adverts = [prose(rng, 12) for _ in range(3)]
    syndicated = prose(rng, 9)
    menu = "".join(f'<li><a href="/{n}">{prose(rng, 2)}</a>' for n in range(5))
    legal = prose(rng, 300)
    for page_index in range(num_pages):
        title = prose(rng, 5)
        body = [prose(rng, rng.randint(3, 70)) for _ in range(rng.randint(1, 6))]
        body += [syndicated] * (page_index % 2)
        comments = "".join(
            f'<div class="k"><b>{prose(rng, 1)}</b><p>{prose(rng, 40)}</p></div>'
            for _ in range(rng.randrange(4))
        )
        html = HTML_TEMPLATES[layout].format(
            menu=f"<ul>{menu}</ul>",
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in body),
            advert=rng.choice(adverts),
            teaser=prose(rng, 25),
            comments=comments,
            legal=legal,
        )
        yield f"https://{layout}.example.org/{page_index}", html, "\n".join(
            [title, *body]
        )


def run_extraction(spark, cases) -> list[str]:
    pages_df = table(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGE_SCHEMA
    )
    rows = collect_sorted(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id"
    )
    return [row.text for row in rows]


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_extracts_articles_from_every_layout(request, session):
    cases = [
        case
        for layout in HTML_TEMPLATES
        for case in generate_site_pages(layout, 150 if layout == "obscure" else 12)
    ]
    assert run_extraction(request.getfixturevalue(session), cases) == [
        text for *_, text in cases
    ]


def test_extraction_without_semantic_markup_requires_template():
    _, html, text = next(generate_site_pages("obscure", 1))
    assert select_main_text(parse_page(html), EMPTY_TEMPLATE) != text


def test_infers_separate_templates_for_rare_layouts_on_same_host(large_data_spark):
    pages = [
        *generate_site_pages("semantic", 2_000),
        *generate_site_pages("obscure", 150),
        *generate_site_pages("table", 12),
    ]
    cases = [("https://one.example.org/", html, text) for _, html, text in pages]
    assert run_extraction(large_data_spark, cases) == [text for *_, text in cases]


def test_handles_single_duplicate_and_missing_pages(spark):
    single_page = next(generate_site_pages("semantic", 1))
    duplicate_page = next(generate_site_pages("named", 1))
    cases = [
        single_page,
        *[duplicate_page] * 6,
        (None, *single_page[1:]),
        ("", "plain", "plain"),
        (None, None, ""),
    ]
    cases += [
        ("https://empty.example.org/", html, "") for html in (None, "", "<nav>x</nav>")
    ]
    cases += [
        ("https://deep.example.org/", "<div>" * 20_000 + text, text) for text in "ab"
    ]
    assert run_extraction(spark, cases) == [text for *_, text in cases]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; &#233;&#x41; \n\t b<b>c</b> </p><p> </p><P>d<br>e",
            "a &lt; éA bc\nd\ne",
        ),
        (
            '<script>x = "</p>";</script><style>p {}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<title>no</title><p>1 < 2 <button>no</button><span hidden>no</span></i>",
            "1 < 2",
        ),
        (
            "<article><p><b>open<br><p>next<ul><li>a<li>b</ul></article>no",
            "open\nnext\na\nb",
        ),
        ("<p>kept<svg/> too<!-- never closed <p>no", "kept too"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"a&#{'9' * 5_000};b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<p>cut <a href='x", "cut"),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behaviour(html, text):
    assert select_main_text(parse_page(html), EMPTY_TEMPLATE) == text
