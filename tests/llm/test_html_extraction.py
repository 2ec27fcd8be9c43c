"""Tests for main text extraction and boilerplate removal, including on unseen layouts."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from pagetide.llm import queries
from pagetide.llm.dom import PageParser
from pagetide.llm.dom_features import Forest
from pagetide.llm.html_extraction import (
    decode,
    generate_example_pages,
    extract_main_text,
    fit_extractor,
)
from pagetide.llm.page_layouts import example_page
from tests.llm.site_layouts import KNOWN_LAYOUTS, UNSEEN_LAYOUTS, filled
from tests.llm.support import (
    PAGE_SCHEMA,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_folder

ARTICLE = [
    "A made-up title",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 40),
    generate_text(3, 90),
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE[1:]]
ARTICLE_HTML = TITLE + "".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(6))
NOISE = generate_text(8, 30)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i, 110)}</p></div>" for i in range(9, 15)
)
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></main>
        <aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
    "classes": f"""<body class="single has-sidebar"><div id="cookieBar"><p>{NOISE}</p></div>
        <ul class="top_menu">{LINKS}</ul>
        <div id="content"><div class="post">{ARTICLE_HTML}</div><div class="userComments">{COMMENTS_HTML}</div></div>
        <div id="sidebar"><p>{NOISE}</p></div><div id="footer"><p>{NOISE}</p></div>""",
    "roles": f"""<div role="banner">{NOISE}</div><div role="main">{ARTICLE_HTML}</div>
        <div role="complementary"><p>{NOISE}</div>""",
    "unnamed": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><ul>{LINKS}</ul></div></div><div class="x5">{COMMENTS_HTML}</div><div class="x6">{generate_text(8, 9)}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>&copy; {generate_text(8, 6)}</table>""",
    "insets": f"""<article><header>{TITLE}</header>{PARAGRAPHS[0]}
        <div class="ad-slot"><p>{NOISE}</p></div>{PARAGRAPHS[1]}
        <aside>{NOISE}</aside>{PARAGRAPHS[2]}<form><p>{NOISE}</p><input></form>{PARAGRAPHS[3]}<footer>{NOISE}</footer>
        <section class="comments">{COMMENTS_HTML}</section></article>""",
    "page in a form": f"""<form id="page"><div class="nav">{LINKS}</div><div class="story">{ARTICLE_HTML}</div></form>""",
}
BODY_PARAGRAPHS = [generate_text(i, 35 + i) for i in range(20, 25)]
BODY = "".join(f"<p>{text}</p>" for text in BODY_PARAGRAPHS)
# Article markup whose attributes or links resemble boilerplate, mapped to the blocks it adds to the main text.
BOILERPLATE_LOOKALIKES = {
    f'<div class="commentary-body">{BODY}</div>': BODY_PARAGRAPHS,
    f'<div class="subscriber-content">{BODY}</div>': BODY_PARAGRAPHS,
    f'<div class="post-body has-ads tag-cookies">{BODY}</div>': BODY_PARAGRAPHS,
    f'<section id="related-work"><h2>Related work</h2><p>{BODY_PARAGRAPHS[0]}<p>{BODY_PARAGRAPHS[1]}</section>': [
        "Related work",
        *BODY_PARAGRAPHS[:2],
    ],
    f'<section id="social-impact"><h2>Social impact</h2><p>{BODY_PARAGRAPHS[0]}</section>': [
        "Social impact",
        BODY_PARAGRAPHS[0],
    ],
    f'<h2 id="market-share">Market share</h2><p>{BODY_PARAGRAPHS[0]}': [
        "Market share",
        BODY_PARAGRAPHS[0],
    ],
    f'<h2 class="subheader">Next</h2><p>{BODY_PARAGRAPHS[0]}': [
        "Next",
        BODY_PARAGRAPHS[0],
    ],
    '<table><tr class="header"><th>Year<th>Sum<tr class="odd"><td>2024<td>7</table>': [
        "Year",
        "Sum",
        "2024",
        "7",
    ],
    f'<p><a href="/a">Read the whole study here</a><p>{BODY_PARAGRAPHS[0]}': [
        "Read the whole study here",
        BODY_PARAGRAPHS[0],
    ],
    '<h2>Sources</h2><ul><li><a href="/a">A study of rivers</a><li><a href="/b">Notes on lakes</a></ul>': [
        "Sources",
        "A study of rivers",
        "Notes on lakes",
    ],
    f'<p>{BODY_PARAGRAPHS[0]} <span class="ad">Buy <b>boots</b> now</span> {BODY_PARAGRAPHS[1]}': [
        f"{BODY_PARAGRAPHS[0]} {BODY_PARAGRAPHS[1]}"
    ],
    f'<p>{BODY_PARAGRAPHS[0]} <span class="highlight">Mind this</span> {BODY_PARAGRAPHS[1]}': [
        f"{BODY_PARAGRAPHS[0]} Mind this {BODY_PARAGRAPHS[1]}"
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_example_pages(spark))


def extract_texts(spark, model, htmls):
    pages = frame(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(htmls)],
        PAGE_SCHEMA,
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages, model), "page_id", "text"
        )
    ]


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, "\n\n".join(ARTICLE))


@pytest.mark.parametrize(
    "layouts", [KNOWN_LAYOUTS, UNSEEN_LAYOUTS], ids=["covered", "unseen"]
)
def test_extracts_exact_article_from_common_site_layouts(spark, model, layouts):
    htmls, articles = zip(
        *(filled(layout, seed) for layout in layouts.values() for seed in range(20))
    )
    assert [text.split("\n\n") for text in extract_texts(spark, model, htmls)] == list(
        articles
    )


@pytest.mark.parametrize("lead", [0, 1, 4])
@pytest.mark.parametrize("framed", [False, True])
def test_preserves_article_text_in_boilerplate_like_markup(spark, model, framed, lead):
    template = (
        f"<nav><ul>{LINKS}</ul></nav>{{}}<footer>{NOISE}</footer>" if framed else "{}"
    )
    snippets = [
        snippet for snippet in BOILERPLATE_LOOKALIKES if lead or "<p>" in snippet
    ]
    htmls = [
        template.format(
            f"<article>{TITLE}{''.join(PARAGRAPHS[:lead])}{snippet}</article>"
        )
        for snippet in snippets
    ]
    actual = [text.split("\n\n") for text in extract_texts(spark, model, htmls)]
    assert dict(zip(snippets, actual)) == {
        snippet: ARTICLE[: lead + 1] + BOILERPLATE_LOOKALIKES[snippet]
        for snippet in snippets
    }


@pytest.mark.parametrize("is_main", [False, True], ids=["clutter", "article"])
def test_classifies_compound_and_non_english_class_names_and_other_attributes(
    spark, model, is_main
):
    boilerplate_attrs = [
        *(
            f'class="{name}"'
            for name in "adbox cookiebanner relatedposts commentsarea werbung commentaires".split()
        ),
        *(
            'aria-label="Advertisement"',
            'data-testid="ad-container"',
            'itemprop="comment"',
            'role="alertdialog"',
        ),
    ]
    article_attrs = [
        *(
            f'class="{name}"'
            for name in "commentary footnotes sidenote postbody railway adoption inhalt".split()
        ),
        *(
            'aria-label="Chart of ad spending"',
            'itemprop="articleBody"',
            'data-share-url="/x" aria-label data-role',
        ),
    ]
    attrs = article_attrs if is_main else boilerplate_attrs
    lead = "".join(PARAGRAPHS[:3])
    rest = PARAGRAPHS[3]
    htmls = [
        f"<article>{TITLE}{lead}<div {attr}><p>{NOISE}</p></div>{rest}</article>"
        for attr in attrs
    ]
    expected = "\n\n".join([*ARTICLE[:4], *[NOISE] * is_main, ARTICLE[4]])
    assert dict(zip(attrs, extract_texts(spark, model, htmls))) == dict.fromkeys(
        attrs, expected
    )


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_page(index):
        snippet = f'<p class="{"reklam" if index % 2 else "ingress"}">{NOISE}</p>'
        blocks = ARTICLE if index % 2 else [*ARTICLE[:2], NOISE, *ARTICLE[2:]]
        return (
            f"<article>{TITLE}{PARAGRAPHS[0]}{snippet}{''.join(PARAGRAPHS[1:])}</article>",
            "\n\n".join(blocks),
        )

    site_model = fit_extractor(
        spark.createDataFrame(map(make_page, range(40)), ["html", "text"]),
        trees=20,
        depth=3,
    )
    assert extract_texts(spark, site_model, [make_page(0)[0], make_page(1)[0]]) == [
        make_page(0)[1],
        make_page(1)[1],
    ]


def test_precision_and_recall_on_held_out_generated_pages(spark, model):
    htmls, expected_texts = zip(*map(example_page, range(10_000, 10_300)))
    actual, expected = (
        {*"\n\n".join(texts).split("\n\n")}
        for texts in (extract_texts(spark, model, htmls), expected_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n<b>b</b>c<br>d &amp;lt; &#x1F331;&nbsp;</p>tail",
            ["a bc d &lt; 🌱", "tail"],
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul></b></i>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>x -->a<![if x]>',
            ["a"],
        ),
        (
            '<div hidden><p>x</div><p style="display: none">x<p>a<select><option>x</select><svg><text>x</svg>',
            ["a"],
        ),
        (f"&#{'9' * 5_000};&#xD800;", ["\ufffd\ufffd"]),
        ("1 < 2<hr>3<br> <br/>4", ["1 < 2", "3", "4"]),
    ],
)
def test_parser_extracts_visible_text_blocks(html, blocks):
    assert list(PageParser(html).texts.values()) == blocks


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = Forest([PageParser("<div><p>a</p>b<div><p>c</div></div>d").nodes])
    rng = np.random.default_rng(5)
    masks = [np.array(mask) for mask in product([False, True], repeat=len(forest.root))]
    consistent_masks = [mask for mask in masks if (mask[forest.parent] | ~mask).all()]
    for log_odds in rng.normal(size=(100, len(forest.root))):
        assert (
            decode(forest, log_odds) == max(consistent_masks, key=log_odds.dot)
        ).all()


def test_handles_edge_case_rows_and_empty_input(spark, model):
    long_article = [generate_text(i, 60) for i in range(5_000)]
    cases = {
        None: "",
        "": "",
        "<html><script>only()</script>": "",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer>": "",
        generate_text(1): generate_text(1),
        "<div>" * 3_000 + ARTICLE_HTML: "\n\n".join(ARTICLE),
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_article)}": "\n\n".join(
            long_article
        ),
    }
    rows = [(page_id, "u", html) for page_id, html in enumerate(cases)] + [
        (None, None, ARTICLE_HTML)
    ] * 2
    pages = with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA)).withColumnRenamed(
        "row", "text"
    )
    expected = [(page_id, "u", text) for page_id, text in enumerate(cases.values())] + [
        (None, None, "\n\n".join(ARTICLE))
    ] * 2
    assert collect_sorted_rows(extract_main_text(pages, model)) == expected
    assert extract_main_text(pages.limit(0), model).collect() == []
    assert extract_texts(spark, fit_extractor(pages.limit(0)), ["<nav>a</nav>b"]) == [
        "a\n\nb"
    ]


@pytest.mark.samples
def test_sample_page_text_matches_article_element(spark):
    def extract_article_with_regex(html):
        blocks = re.split(
            r"</?(?:p|h1|h2|li)>", re.search("(?s)<article>.*</article>", html)[0]
        )
        texts = (
            " ".join(
                unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            )
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    folder = sample_folder("sf0.1")
    actual = {
        page_id: rest
        for page_id, _, *rest in queries.page_main_texts(spark, folder).collect()
    }
    pages = collect_sorted_rows(
        spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "html"
    )
    expected_texts = {
        page_id: extract_article_with_regex(html) for page_id, html in pages
    }
    assert actual == {
        page_id: [text, len(text)] for page_id, text in expected_texts.items()
    }
