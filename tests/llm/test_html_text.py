import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.html_text import extract_text, main_text
from playmart.llm.tables import read_table
from playmart.llm.words import STOP_WORDS
from tests.llm.plain import random_prose
from tests.support.compare import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (random_prose(60, seed) for seed in (1, 3, 5))
NAV_LINKS_HTML = "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(5))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div><div><ul>{NAV_LINKS_HTML}</ul></div><div>© Site</div>",
        f"<div id='cookieNotice'><p>{OTHER}</div><div class='post'>{ARTICLE_HTML}</div>"
        f"<div id='comments'><article>{OTHER}</article></div>",
        f"<body class='sidebar'><form><div class='has-sidebar'><main>{ARTICLE_HTML}<form><label>Search</label></form></main>",
        f"<main><article>{ARTICLE_HTML}<div class='ad-slot'>{OTHER}</div><ul>{NAV_LINKS_HTML}</ul></article>"
        "<article><p>A teaser</article></main>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td class=sidebar>{OTHER}</table><p hidden>{OTHER}",
        f"<title>T</title><style>p {{}}</style><script>var a = '<p>{OTHER}'</script><!-- {OTHER} --><![if IE]>{ARTICLE_HTML}",
    ],
)
def test_removes_boilerplate_and_keeps_full_article(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("intro", [OTHER, "A short intro."], ids=["long", "short"])
def test_keeps_title_and_intro_of_article_split_across_siblings(intro):
    page = (
        f"<div class='post-title'>Title</div><div class='post-intro'><p>{intro}</div>"
    )
    page += f"<div class='post-body'>{f'<p>{FIRST}' * 5}</div><div class='post'><p>A teaser</div><div>Imprint</div>"
    assert main_text(page) == "\n".join(["Title", intro, *[FIRST] * 5])


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post comments-open'>{}</article>",
        "<article class='post social-enabled'>{}</article>",
        "<article class='sponsored'>{}</article>",
        f"<div class='content-sidebar-wrap'><div class='post'>{{}}</div><div class='sidebar'><p>{OTHER}</div></div>",
        "<div class='widget Blog'><div class='post'>{}</div></div>",
        "<form><div class='post'>{}<form><label>Search</label></form></div></form>",
        "<form><div>{}</div></form>",
        "<article><div class='elementor-widget-container'>{}</div><div class='share'>Share this</div></article>",
    ],
)
@pytest.mark.parametrize("title", ["h1", "h2"])
def test_keeps_main_content_despite_boilerplate_tag_or_class(page, title):
    comments = f"<div id='comments'>{f'<article><p>{OTHER}</article>' * 4}</div>"
    assert (
        main_text(page.format(ARTICLE_HTML.replace("h1", title)) + comments)
        == ARTICLE_TEXT
    )


def test_keeps_layout_section_and_code_elements_inside_article():
    page = (
        "<article><h1>Title</h1>"
        + f"<div class='elementor-widget-container'><p>{FIRST}</div>" * 2
    )
    page += f"<section id='discussion'><h2>Discussion</h2><p>{SECOND}</section>"
    page += f"<section id='related-work'>{OTHER}</section>"
    page += "<pre><span class='hljs-comment'># why</span></pre><p>x = 1 <span class='hljs-comment'># one</span>"
    page += f"<section id='comments'><p>{OTHER}</section><div class='related'><p>{OTHER}</div></article>"
    assert main_text(page).split("\n") == [
        "Title",
        FIRST,
        FIRST,
        "Discussion",
        SECOND,
        OTHER,
        "# why",
        "x = 1 # one",
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<article>{story}</article><div><h3>3 responses</h3><div><p>{comment}</div></div>",
        "<article>{story}</article><h2>What readers say</h2>" + "<p>{comment}" * 5,
        "<p>{comment}<article>{story}<h3>1 Comment</h3><p>{comment}</article>",
        "<div>{story}<h2>12 replies to “Title”</h2><h3>A reader</h3><p>{comment}</div>",
    ],
)
def test_removes_comments_and_notices_without_class_or_id_hints(page):
    assert main_text(page.format(story=ARTICLE_HTML, comment=OTHER)) == ARTICLE_TEXT


@pytest.mark.parametrize("paragraphs", [1, 3, 50])
def test_keeps_short_sibling_article_and_removes_teasers(paragraphs):
    page = f"<article>{f'<p>{FIRST}' * paragraphs}</article><article><h2>Update</h2><p>It is over.</article>"
    page += f"<article><h2><a href=/next>Next</a></h2><p>{OTHER}</article>"
    page += f"<article><h2>Last</h2><p>{OTHER}<p><a href=/last>Read on</a></article><p>Imprint"
    assert main_text(page) == "\n".join(
        [*[FIRST] * paragraphs, "Update", "It is over."]
    )


def test_keeps_title_and_lead_preceding_article_element():
    page = f"<p>{SECOND}<ul>{NAV_LINKS_HTML}</ul><h1>Title</h1><p>{OTHER}</p><article><p>{FIRST}</article>"
    assert main_text(page) == f"Title\n{OTHER}\n{FIRST}"


def reference_two_pass_filter(blocks: list[tuple[str, bool]]) -> list[str]:
    """Return the text of the content blocks, assuming each (text, is_link) block has its own container."""

    def classify_block(text: str, is_link: bool) -> bool | None:
        words = text.replace(".", " ").split()
        is_prose = len(text) >= 200 and sum(
            word in STOP_WORDS for word in words
        ) >= 0.15 * len(words)
        return False if is_link else is_prose or None

    def get_first_label(labels: list[bool | None]) -> bool:
        return next((label for label in labels if label is not None), False)

    labels = [classify_block(*block) for block in blocks]
    return [
        text
        for i, (text, _) in enumerate(blocks)
        if get_first_label(labels[i::-1]) and get_first_label(labels[i:])
    ]


def test_pages_without_semantic_markup_match_two_pass_reference():
    for rng in map(random.Random, range(300)):
        blocks = [
            (
                random_prose(rng.choice([2, 15, 70]), rng.randrange(999)),
                rng.random() < 0.25,
            )
            for _ in range(12)
        ]
        blocks.insert(rng.randrange(12), (FIRST, False))
        page = "".join(
            f"<div><p>{f'<a href=/>{text}</a>' if is_link else text}</div>"
            for text, is_link in blocks
        )
        assert main_text(page).split("\n") == reference_two_pass_filter(blocks)


def test_decodes_character_references_with_many_leading_zeros():
    assert (
        main_text(f"<p>&#{'0' * 9_000}65; &#{'0' * 200}1114112; &#{'1' * 9_000};")
        == "A \ufffd \ufffd"
    )


def test_short_block_inherits_label_from_neighbors():
    page = f"<div><p>{FIRST}</div><div><p>Kept</div><div><p>{SECOND}</div>"
    page += f"<ul>{NAV_LINKS_HTML}</ul><div><p>Lost</div><ul>{NAV_LINKS_HTML}</ul>"
    assert main_text(page) == f"{FIRST}\nKept\n{SECOND}"


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<article><header><h1> A&amp;B\n&lt;p&gt; </h1></header>"
    page += "<p>un<b>bro</b>ken&nbsp;&#x1F600;<br>next<br> <br>last <a href=x>l</a>"
    assert main_text(page) == "A&B <p>\nunbroken 😀 next\nlast l"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p",
                "</p>",
                "<a href>",
                "<div class>",
                ">",
                "<![",
                "<!--",
                "&#",
                "9" * 5000,
                "&#xD800;",
                "x ",
                "<br>",
                "<article>",
                "</",
            ]
        )
    )
)
def test_malformed_html_returns_encodable_text(fragments):
    main_text("".join(fragments)).encode()


def test_handles_edge_case_rows(spark):
    long_html = "<div>" * 20_000 + f"<p>{FIRST}</p>" * 5_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (None, "u", "just text"),
        (5, "u", long_html),
        (5, "u", long_html),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "'other' AS text"
    )
    expected_texts = ["", "", "", "just text", *["\n".join([FIRST] * 5_000)] * 2]
    assert_rows(
        extract_text(pages_df),
        [(*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = []
    for page in read_table(spark, sample, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample), expected)
