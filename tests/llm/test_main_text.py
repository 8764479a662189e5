import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, create_df
from tierwise.llm.main_text import _extract_text_batch, extract_main_text

FIRST_PARAGRAPH = (
    "The harbour opened in spring, after years of work, and boats came back at once."
)
SECOND_PARAGRAPH = (
    "Fishers, traders and ferries now share the quay, though not always in peace."
)
ASIDE_TEXT = (
    "Something else entirely, with commas, many commas, and a fair length of its own."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS_HTML = "".join(
    f'<p><a href="/{number}">{ASIDE_TEXT}</a></p>' for number in range(9)
)
HTML_FRAGMENTS = '< > </ <! <![ -- &# ; " = x p li td tr a br main h1 article'.split()


def extract_text(html: str) -> str:
    return _extract_text_batch(pa.array([html]))[0].as_py()


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{ASIDE_TEXT * 9}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form")
        ),
        *(
            f"<{tag}>{ASIDE_TEXT}</{tag}>"
            for tag in ("style", "noscript", "button", "title")
        ),
        '<script>if (a < b) write("</p><p>text, more, text");</script>',
        f'<div class="ad">{ASIDE_TEXT}</div>',
        f'<ins class="adsbygoogle">{ASIDE_TEXT}</ins><div role="alert">{ASIDE_TEXT}</div>',
        f'<ol class="commentlist"><li>{ASIDE_TEXT}</ol><div id="disqus_thread">{ASIDE_TEXT}</div>',
        f'<div id="cookieNotice"><p>{ASIDE_TEXT}</p></div>',
        f'<div role="complementary"><p>{ASIDE_TEXT}</p></div>',
        f'<section class="reader-comments">{f"<article><p>{ASIDE_TEXT}</p></article>" * 20}</section>',
        f'<p style="display: none">{ASIDE_TEXT}</p><p hidden>{ASIDE_TEXT}</p><!-- <p>{ASIDE_TEXT}</p> -->',
        f"<div>{LINKS_HTML}</div>",
        f"<div><h3>20 Comments</h3>{f'<p>{ASIDE_TEXT}</p>' * 20}</div>",
        f"<div><h2>Kommentare (20)</h2>{f'<p>{ASIDE_TEXT}</p>' * 20}</div>",
    ],
)
def test_removes_boilerplate_around_and_inside_article(furniture):
    assert (
        extract_text(f"<body>{furniture}<div>{ARTICLE_HTML}</div>{furniture}")
        == ARTICLE_TEXT
    )
    assert (
        extract_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == ARTICLE_TEXT
    )


def test_selects_among_unnamed_containers_by_content_score():
    page = f"<div><div>Home</div><div>{ARTICLE_HTML * 3}</div><div><p>Printed daily</p></div></div>"
    assert extract_text(page) == "\n\n".join([ARTICLE_TEXT] * 3)


def test_keeps_content_siblings_of_best_container():
    page = f"<h1>Quay</h1><div>{ARTICLE_HTML * 4}</div><div>Menu</div><div>{ARTICLE_HTML}</div><p>{ASIDE_TEXT}</p>"
    assert extract_text(page) == "\n\n".join(["Quay", *[ARTICLE_TEXT] * 5, ASIDE_TEXT])


def test_keeps_short_siblings_with_same_markup_as_main_block():
    assert extract_text(
        f"<div><div>{FIRST_PARAGRAPH * 9}</div><div>No.</div></div>"
    ).endswith("once.\n\nNo.")
    parts = (
        f'<div class="part">{ARTICLE_HTML * 9}</div><div class="part"><p>Yes.</p></div>'
    )
    page = f"<main>{parts}<div><p>Printed daily</p></div></main>"
    assert extract_text(page).endswith("peace.\n\nYes.")


def test_keeps_short_blocks_lists_and_tables_in_document_order():
    page = f"""<article><h1>Quay</h1><section>{ARTICLE_HTML}<p>Yes.</p></section><section>
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table>
        loose<blockquote>said</blockquote></section></article>"""
    assert extract_text(page).split("\n\n") == [
        *(
            "Quay",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            "Yes.",
            "one",
            "two",
            "a",
            "b",
            "loose",
            "said",
        )
    ]


def test_keeps_article_title_and_drops_site_title():
    header = "<header><h1>{}</h1><p>Posted on Monday</p></header>"
    page = f"{header.format('Daily News')}<article>{header.format('Quay')}{ARTICLE_HTML}</article>"
    assert extract_text(page) == f"Quay\n\n{ARTICLE_TEXT}"
    assert (
        extract_text(page.replace("Quay", '<a href="/quay">Quay</a>'))
        == f"Quay\n\n{ARTICLE_TEXT}"
    )
    assert (
        extract_text(f"<article>{ARTICLE_HTML}<aside><h1>More</h1></aside></article>")
        == ARTICLE_TEXT
    )
    assert (
        extract_text(
            f"<aside><article>{header.format('More')}</article></aside>{ARTICLE_HTML}"
        )
        == ARTICLE_TEXT
    )


def test_keeps_main_content_wrappers_regardless_of_tag_class_or_id():
    assert (
        extract_text(
            f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div></form>'
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_text(f'<div id="content-sidebar"><h1>Quay</h1>{ARTICLE_HTML}</div>')
        == f"Quay\n\n{ARTICLE_TEXT}"
    )
    assert (
        extract_text(
            f'<body class="comments"><div class="has-sidebar readable">{ARTICLE_HTML}'
        )
        == ARTICLE_TEXT
    )


def test_drops_trailing_comments_but_keeps_section_about_comments():
    comments_html = (
        f"<h2>Comments</h2><h3>Ann</h3><div>{f'<p>{ASIDE_TEXT}</p>' * 9}</div>"
    )
    assert (
        extract_text(
            f'<article class="post comments-open">{ARTICLE_HTML}{comments_html}</article>'
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_text(f"<div><div>{ARTICLE_HTML}</div>{comments_html}</div>")
        == ARTICLE_TEXT
    )
    manual_page = f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{ASIDE_TEXT}</p><h2>Loops</h2>{ARTICLE_HTML}</article>"
    assert extract_text(manual_page) == "\n\n".join(
        [ARTICLE_TEXT, "Comments", ASIDE_TEXT, "Loops", ARTICLE_TEXT]
    )
    assert extract_text("<h2>Comments</h2><h1>Ann</h1>") == ""


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p><b>Fish &amp;\n  <i>ch</i>ips<br>&#x41;&lt;b&gt;&nbsp;&amp;amp; "
    page += "<p>1 < 2<br> <br><a href=x>go</a> on"
    assert extract_text(page) == "Fish & chips A<b> &amp;\n\n1 < 2\n\ngo on"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_text(f"<article>{ARTICLE_HTML * 10_000}</article>") == "\n\n".join(
        [ARTICLE_TEXT] * 10_000
    )
    assert (
        extract_text("<div><b>" * 20_000 + ARTICLE_HTML + "</i>" * 20_000)
        == ARTICLE_TEXT
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_text("".join(fragments))
    assert text == text.strip()


def test_pages_without_main_content_return_empty_text(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{ASIDE_TEXT}</nav>"),
        (4, "bare text"),
        (None, ARTICLE_HTML),
    ] * 2
    result_df = extract_main_text(
        create_df(spark, "page_id bigint, html string", pages)
    ).drop("html")
    assert_same_rows(
        result_df,
        [(1, ""), (2, ""), (3, ""), (4, "bare text"), (None, ARTICLE_TEXT)] * 2,
    )
