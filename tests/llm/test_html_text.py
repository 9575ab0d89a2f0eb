import html
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of
from tillhouse.llm.html_text import (
    find_cluster_threshold,
    extract_text,
    extract_main_text,
    smooth,
)
from tillhouse.llm.queries import html_extraction

# All pages, including the reader comments, are synthetic.
BLOCKS = [
    "A Title",
    generate_text(1, 60),
    "Short.",
    "A Heading",
    generate_text(2, 90),
    "one",
    "two",
    generate_text(3, 40),
    "The end.",
]
ARTICLE_TEMPLATE = "<h1>{}</h1><p>{}</p><p>{}<h2 id='comments'>{}</h2><p>{}<ul><li>{}<li>{}</ul><p>{}</p><p>{}</p>"
ARTICLE = ARTICLE_TEMPLATE.format(*BLOCKS)
HEADLINE, _, BODY = ARTICLE.partition("<p>")
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a></li>" for n in range(8))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(50, 25)
BYLINE = "<div><img src=a><a href=u>Kim</a> <time>May</time></div>"
COMMENT = f"<div class=c1>{BYLINE}<p>{BOILERPLATE_TEXT}</p><a href=r>Reply</a></div>"
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>{ARTICLE}
        <footer>{BOILERPLATE_TEXT}</footer></article><section id="comments"><article><p>{BOILERPLATE_TEXT * 30}</article></section></main>
        <aside>{BOILERPLATE_TEXT}</aside><form><label>{BOILERPLATE_TEXT}</label><textarea>{BOILERPLATE_TEXT}</textarea></form>""",
    "telling names": f"""<body class="sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div>{ARTICLE}</div><div id="right-sidebar"><p>{BOILERPLATE_TEXT * 20}</div></div><div role="contentinfo">{BOILERPLATE_TEXT}</div>""",
    "meaningless names": f"""<div class=a>{LINKS}</div><div class=b>Buy now and save</div><div class=c>{ARTICLE}</div>
        <div class=d>{LINKS}</div><div class=e>{COMMENT * 9}</div><div class=f>{BOILERPLATE_TEXT}</div>""",
    "no names": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}<p>About us</p></div><div>{BOILERPLATE_TEXT}</div>",
    "comments in the same box": f"<div>{LINKS}</div><div>{ARTICLE}<div>{COMMENT * 60}</div></div>",
    "no wrapper": f"<div>{LINKS}</div>{ARTICLE}<div>{LINKS}</div><div><span>(c)</span> <b>Site</b></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>(c) Site</table>",
    "one form": f"<form id='all'><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "own header": f"<article><header>{HEADLINE}<p>By Kim</p></header><div><p>{BODY}</div></article>",
    "headline outside": f"<div>{LINKS}</div><div>{HEADLINE}<div class=t><p>{BODY}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "teasers": f"<article>{ARTICLE}</article>"
    + f"<article><h2><a href=x>More</a></h2><p>{BOILERPLATE_TEXT}</article>" * 9,
    "inserts": f"""<article>{HEADLINE}<div class="ad">{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}</p><style>p {{}}</style>
        <script>a = "</p><p>"</script><!-- {BOILERPLATE_TEXT} --><ins class="adsbygoogle">{BOILERPLATE_TEXT}</ins>
        <p>{BODY}{LINKS}</article>""",
    "labelled comments": f"<article>{ARTICLE}<section><h2>3 Comments</h2>{COMMENT * 3}</section></article>",
    "comments as articles": f"<article>{ARTICLE}"
    + f"<article>{BYLINE}<p>{BOILERPLATE_TEXT}</article>" * 30,
    "labelled advert": f"<article>{HEADLINE}<div><span>Anzeige</span><p>{BOILERPLATE_TEXT}</div><p>{BODY}</article>",
    "advert on top": f"<body><div><div>Advertisement</div><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE}</div></body>",
    "label of a frame": f"<article>{HEADLINE}<div><div>Advertisement<iframe></iframe></div><p>{BODY}</div></article>",
    "count of comments": f"<article>{HEADLINE}<div><div>3 comments</div><div><p>{BODY}</div></div></article>",
    "headed links": f"<article>{ARTICLE}<div><h3>Further reading</h3>{LINKS}</div></article>",
    "aria names": f"<article>{ARTICLE}<div aria-hidden=true>{BOILERPLATE_TEXT}</div><div aria-label=Advertisement>{BOILERPLATE_TEXT}</div>",
    "custom elements": f"<app-root class=side-layout>{ARTICLE}<app-footer><p>{BOILERPLATE_TEXT}</app-footer></app-root>",
    "unclosed header": f"<header>{LINKS}<article>{ARTICLE}</article>",
    "unclosed advert": f"<span class=ad>{BOILERPLATE_TEXT}<article>{ARTICLE}</article>",
    "unclosed link": f"<body><a href=/><img src=logo><div>{ARTICLE}</div></body>",
    "unclosed link before a menu": f"<a href=/>Home<div>{LINKS}</div><article>{ARTICLE}</article>",
    "linked teasers": f"<article>{ARTICLE}</article>"
    + f"<a href=x><article><div>{BOILERPLATE_TEXT}</div></article></a>" * 30,
    "counted plain comments": f"<article>{ARTICLE}<h3>2 Comments</h3><h4>Kim</h4><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</article>",
    "readers' plain comments": f"<div>{ARTICLE}<h2>Reader comments</h2>{f'<p>{BOILERPLATE_TEXT}' * 30}</div><div>{LINKS}</div>",
    "comments before a section": "<article>"
    + ARTICLE.replace("<h2", f"<h2>Comments (1)</h2><p>{BOILERPLATE_TEXT}<h2"),
    "count of comments as subtitle": f"<article>{HEADLINE}<h4>3 comments</h4><p>{BODY}</article>",
}
# The same article with <h1> demoted to <h2>, so the extractor cannot locate it by its main heading.
UNTITLED_ARTICLE = ARTICLE.replace("h1>", "h2>")
LONG_BOILERPLATE_DIV = f"<div>{f'<p>{BOILERPLATE_TEXT}' * 20}</div>"
LAYOUTS |= {
    "declared by role": f"<div>{LINKS}</div><div role=main>{UNTITLED_ARTICLE}</div>{LONG_BOILERPLATE_DIV}",
    "named as content": f"<div class=post-content>{UNTITLED_ARTICLE}</div>{LONG_BOILERPLATE_DIV}",
    "named by property": f"<div itemprop=articleBody>{UNTITLED_ARTICLE}</div>{LONG_BOILERPLATE_DIV}",
    "misleading wrapper": f"<div class=layout-sidebar><article>{UNTITLED_ARTICLE}</article><aside>{BOILERPLATE_TEXT}</aside></div>",
    "misleading class": f"<article class='post comments-on'>{UNTITLED_ARTICLE}</article>",
    "linked site name": f"<h1><a href=/>Site</a></h1><div>{UNTITLED_ARTICLE}</div><div>{LINKS}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(
        f"<!DOCTYPE html><html><head><title>Site</title></head>{LAYOUTS[layout]}"
    ) == " ".join(BLOCKS)


def test_query_extracts_article_from_every_page(spark, data_dir, on_each_corpus):
    def extract_expected_text(source: str | None) -> str:
        match = re.search("<article>(.*)</article>|^<p>(.*)", source or "", re.DOTALL)
        return (
            " ".join(
                html.unescape(re.sub("<[^>]*>", " ", match[match.lastindex])).split()
            )
            if match
            else ""
        )

    def check(folder):
        pages = [
            (page["page_id"], page["url"], extract_expected_text(page["html"]))
            for page in read_rows(folder, "pages")
        ]
        assert rows_of(html_extraction(spark, str(folder))) == sorted(
            (*page, len(page[2])) for page in pages
        )

    on_each_corpus(check)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t b<b>c</b> <a href=x>d</a>,<br>e &lt;&#233;&eacute;&amp;amp;",
            "a bc d, e <éé&amp;",
        ),
        (
            f"<nav>{BOILERPLATE_TEXT}</nav><div>{BOILERPLATE_TEXT}</div><article><p>Tiny</article>",
            "Tiny",
        ),
        (
            "<article><p>See:</p><p><a href=x>a long link</a></p></article>",
            "See: a long link",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        ("</div></p>plain text", "plain text"),
        ("<a name=top><div>An anchor is no link</div>", "An anchor is no link"),
        ("<p>Sent <relative-time>today</relative-time>, early", "Sent today, early"),
        (
            "<article><h1>C</h1><section><h2>Comments</h2><p>Use slashes.</section>",
            "C Comments Use slashes.",
        ),
        (
            f"<article><p>{BOILERPLATE_TEXT * 3}<h2>12 responses</h2><p>Most agree.",
            f"{BOILERPLATE_TEXT * 3} 12 responses Most agree.",
        ),
        (
            f"<h1><a href=/self>Title</a></h1><div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>",
            f"Title {BOILERPLATE_TEXT} {BOILERPLATE_TEXT}",
        ),
        (
            "<article><h1>Advertisement</h1><p>A history.</article>",
            "Advertisement A history.",
        ),
        (
            f"<article></article><aside><article><h2>More</h2><p>{BOILERPLATE_TEXT}</article></aside>",
            "",
        ),
        (
            f"<template><article>{BOILERPLATE_TEXT}</article></template><span hidden><main>{BOILERPLATE_TEXT}</main></span>",
            "",
        ),
        (f"<p>a&#{'9' * 5000};&#{'0' * 5000}98;", "a�b"),
        (f"<nav>{LINKS}</nav><script>never closed", ""),
    ],
)
def test_extracts_text_from_html_fragments(source, text):
    assert extract_main_text(source) == text


def test_smoothing_and_clustering_isolate_dense_region():
    ratios = np.array([0, 0, 3, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0], float)
    smoothed = smooth(ratios, 1.0)
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_handles_fuzzed_markup():
    fragments = re.findall("<[^>]*>|[^<]{1,20}", "".join(LAYOUTS.values()))
    fragments += ["<", "<!", "<![x", "&#", "<?", "</", "<a '"] * 9
    rng = random.Random(0)
    for _ in range(3000):
        text = extract_main_text("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        assert text == " ".join(text.split())


def test_handles_long_pages_deep_nesting_duplicates_and_conflicting_columns(spark):
    rows = [
        ("<div><b>" * 20_000 + "deep",),
        ("<article>" + "<p>word " * 30_000,),
        ("<p>same",),
        ("<p>same",),
    ]
    extracted_df = extract_text(
        with_conflicting_columns(create_df(spark, rows, "html string"), "text")
    )
    assert rows_of(extracted_df, "text") == [
        ("deep",),
        ("same",),
        ("same",),
        (" ".join(["word"] * 30_000),),
    ]
    assert_columns_preserved(extracted_df)
