import random
import re
import time
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tillroll.llm.html_extraction import extract_main_text, infer_wrappers
from tillroll.llm.main_text import Page
from tillroll.llm.wrappers import Node, generalise

SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "table": "<table><tr><td>{fixed}<tr><td>{links}<td><h2>{title}</h2>{lines}<td>{teaser}<tr><td>{fixed}</table>",
    "bare divs": "<div>{links}</div><div><div><h1>{title}</h1>{divs}</div><div>{boxes}</div></div><div>{teaser}</div>",
    "headline apart": "<div class=a><h1>{title}</h1></div><div class=b>{p}</div><div class=c>{boxes}</div><p>{fixed}",
    "two parts": "<div><h1>{title}</h1><div class=t><p>{first}</div><div>{links}</div><div class=t><p>{rest}",
    "listed remarks": "<div class=a><h1>{title}</h1>{p}</div><ol class=b>{items}</ol><div class=c><p>{teaser}</div>",
    "notice inside": "<h1>Our site</h1><article><h1>{title}</h1>{p}<p>{fixed}</article><section>{boxes}</section>",
    "no container": "<div>{links}</div><h1>{title}</h1>{p}<div>{fixed}</div>",
}
TAG_SOUP = [
    "<div>",
    "</div>",
    "<p>",
    "<li>",
    "<td>",
    "</td>",
    "<div id=a>",
    "<h1>",
    "x",
    "y",
]


def build_wrapper(pages):
    return Node.from_json(
        reduce(generalise, (Page(html).as_evidence() for html in pages)).to_json()
    )


def prune_wrapper(wrapper, max_nodes):
    """Prune the least frequent branches to simulate a wrapper from an earlier crawl that lacks them."""
    page_counts = sorted((node.pages for node in wrapper.walk()), reverse=True)
    if len(page_counts) > max_nodes:
        for node in wrapper.walk():
            node.children = [
                child for child in node.children if child.pages > page_counts[max_nodes]
            ]


def make_non_semantic_page(rng):
    """Return a synthetic page and its article text.

    The page has no semantic tags or class names, so the article can only be identified by comparing pages.
    """
    title = prose(rng, 5)
    paragraphs = [prose(rng, 30) for _ in range(rng.randint(1, 5))]
    links = "".join(f"<a href='/{word}'>{word}</a> " for word in prose(rng, 30).split())
    comments = "".join(
        f"<div class=q4><h5>{prose(rng, 1)}</h5><p>{prose(rng, 40)}</div>"
        for _ in range(rng.randint(0, 6))
    )
    html = (
        f"<div>{links}</div><div class=x1><div class=k><h1>{title}</h1><div>Printed from our site</div>"
        f"<p>{'<p>'.join(paragraphs)}<p>Tell your friends</div><div class=z>{comments}</div></div>"
        f"<div>{'Terms and conditions apply. ' * 200}</div>"
    )
    return html, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    "pages, expression",
    [
        (["<div>a</div>", "<div>b</div>"], "<div>#text</div>"),
        (
            ["<h1>a</h1><div>b</div>", "<div>c</div>"],
            "(<h1>#text</h1>)?<div>#text</div>",
        ),
        (
            ["<h1>a</h1><div>b</div>", "<h1>c</h1><div>d</div><div>e</div>"],
            "<h1>#text</h1>(<div>#text</div>)+",
        ),
        (
            ["<h1>c</h1><div>d</div><div>e</div>", "<h1>a</h1><div>b</div>"],
            "<h1>#text</h1>(<div>#text</div>)+",
        ),
        (["<ul><li>a<li>b</ul>", "<ul><li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            [
                "<div>a</div><section>b</section>",
                "<div>c</div><section>d</section><div>e</div><section>f</section>",
            ],
            "((<div>#text</div>)?(<section>#text</section>)?)+",
        ),
    ],
)
def test_mismatches_generalise_to_text_fields_optionals_and_repetitions(
    pages, expression
):
    assert build_wrapper(pages).expression() == expression


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &amp;amp; 1 < 2 &#x1F600;&eacute;", "plain &amp; 1 < 2 😀é"),
        ("<p>in<b>li</b>ne\n\t text<br>next<P>last", "inline text next last"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p title='a>b'>x</p>",
            "x",
        ),
        (
            "<nav>menu</nav><div class='ad'>buy</div><article><h1>T</h1><p><b>a<br><p>b</article><footer>f",
            "T a b",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a<form>q</form></article>",
            "T a",
        ),
        (
            "<div class='with-sidebar'><main><p>a</main><aside>s</aside><div id=comments><p>long remark</div></div>",
            "a",
        ),
        ("<nav>menu</nav><article></article><footer>f</footer>", ""),
        ("<p>seen<div hidden>unseen</div><script>cut off", "seen"),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=range(9),
)
def test_extracts_main_text_from_single_page(html, text):
    assert (
        Page(html).main_text(None)
        == Page(html).main_text(build_wrapper([html]))
        == text
    )


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", '<p a="x', "<svg ", "<!--", "</p>", "<p>x", "<div>x</div>"],
)
def test_handles_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 50_000).main_text(None)
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP)), min_size=1))
def test_arbitrary_pages_align_and_yield_subset_of_page_words(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    wrapper = build_wrapper(pages)
    for max_nodes in (1000, 4):
        prune_wrapper(wrapper, max_nodes)
        for html in pages:
            assert not Counter(Page(html).main_text(wrapper).split()) - Counter(
                re.sub("<.*?>", " ", html).split()
            )


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_articles_from_synthetic_layouts(layout):
    rng, pages = random.Random(23), []
    for _ in range(25):
        title, paragraphs = prose(rng, 6), [
            prose(rng, rng.randint(3, 90)) for _ in range(rng.randint(2, 9))
        ]
        comments = [(prose(rng, 1), prose(rng, 35)) for _ in range(rng.randint(0, 8))]
        html = layout.format(
            title=title,
            p="".join(f"<p>{text}</p>" for text in paragraphs),
            first=paragraphs[0],
            rest="<p>".join(paragraphs[1:]),
            divs="".join(f"<div>{text}</div>" for text in paragraphs),
            lines="<br><br>".join(paragraphs),
            links=" | ".join(
                f"<a href=/>{prose(rng, 3)}</a>" for _ in range(rng.randint(3, 9))
            ),
            boxes="".join(
                f"<div class=u><div>{name}</div><p>{text}</div>"
                for name, text in comments
            ),
            items="".join(f"<li><b>{name}</b><p>{text}" for name, text in comments),
            teaser=prose(rng, 25),
            fixed=prose(random.Random(0), 120),
        )
        pages.append((html, " ".join([title, *paragraphs])))
    wrapper = build_wrapper(html for html, _ in pages)
    assert [Page(html).main_text(wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [f"<div class=ad>{i}</div><div><p>the same story</div>" for i in range(9)]
    assert Page(pages[0]).main_text(build_wrapper(pages)) == "the same story"


def test_wrapper_extracts_articles_without_semantic_markup(spark, as_if_large):
    rng = random.Random(20)
    pages = [make_non_semantic_page(rng) for _ in range(90)]
    rows = [
        (i, f"https://user@Site{i % 3}.example:80/{i}", html)
        for i, (html, _) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == [
        article for _, article in pages
    ]
    assert all(Page(html).main_text(None) != article for html, article in pages)

    def infer_expressions(df):
        return {
            host: Node.from_json(wrapper).expression()
            for host, wrapper in infer_wrappers(df).collect()
        }

    assert infer_expressions(pages_df.coalesce(1)) == infer_expressions(
        pages_df.repartition(7)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(random.Random(21), 200_000)
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (None, "//h", ""),
        (4, "//h", f"<p>{long_text}"),
        *[(5, "", "b")] * 2,
    ]
    actual = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, (html or "").removeprefix("<p>")) for page_id, url, html in rows
    )
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def make_paragraphs(rng, count, n_words=20):
    return [prose(rng, n_words) for _ in range(count)]


def count_extraction_errors(pages):
    wrapper = build_wrapper(html for html, _ in pages)
    return sum(Page(html).main_text(wrapper) != article for html, article in pages)


@pytest.mark.parametrize(
    "fixed",
    [
        "<p>The story goes on below</p>",
        "".join(f"<p>House rule number {i}</p>" for i in range(12)),
        "<ul>" + "".join(f"<li>House rule number {i}" for i in range(12)) + "</ul>",
    ],
    ids=["notice", "paragraphs", "list"],
)
def test_removes_boilerplate_inside_article(fixed):
    rng, pages = random.Random(24), []
    for count in (1, 2, 4, 9, 300):
        title = prose(rng, 5)
        before = make_paragraphs(rng, count)
        after = make_paragraphs(rng, count)
        html = f"<div><h1>{title}</h1><p>{'<p>'.join(before)}{fixed}<p>{'<p>'.join(after)}</div>"
        pages.append((html, " ".join([title, *before, *after])))
    assert count_extraction_errors(pages) == 0


def test_aligns_long_and_short_articles_consistently():
    rng, pages = random.Random(25), []
    for count, teaser in [
        *[(3, "")] * 4,
        (200, f"<div><h3>{prose(rng, 3)}</h3><p>{prose(rng, 9)}</div>"),
    ]:
        title = prose(rng, 5)
        body = make_paragraphs(rng, count)
        html = f"{teaser}<div><h1>{title}</h1><p>{'<p>'.join(body)}<p>Tell your friends</div>"
        pages.append((html, " ".join([title, *body])))
    assert count_extraction_errors(pages) == 0


def make_class_name(number):
    """Build a class name that encodes the number as letters, because node labels ignore digits."""
    return "x" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.mark.parametrize(
    "templates, boxes",
    [(150, 3), (1, 1_100)],
    ids=["many templates", "one large template"],
)
def test_host_wrapper_retains_all_templates_regardless_of_size(
    spark, as_if_large, templates, boxes
):
    rng, pages = random.Random(26), []
    extras = "".join(f"<div class={make_class_name(i)}>box</div>" for i in range(boxes))
    for template in range(templates):
        for _ in range(4 + template % 3):
            html, article = make_non_semantic_page(rng)
            pages.append(
                (
                    "//large.example",
                    f"<div class={make_class_name(template)}>{html}<hr></div>{extras}",
                    article,
                )
            )
    pages += [("//small.example", *make_non_semantic_page(rng)) for _ in range(9)]
    pages += [("//large.example", None, ""), (None, "<p>a", "a")]
    rows = [(i or None, *page) for i, page in enumerate(pages)]
    rows.append(rows[1])
    pages_df = spark.createDataFrame([row[:3] for row in rows], SCHEMA)
    wrappers = infer_wrappers(pages_df)
    actual = Counter(
        extract_main_text(with_conflicting_columns(pages_df), wrappers).collect()
    )
    missing = (
        Counter((page_id, url, article) for page_id, url, _, article in rows) - actual
    )
    assert (missing.total(), actual.total()) == (0, len(rows))
    assert (
        max(len(list(Node.from_json(row.wrapper).walk())) for row in wrappers.collect())
        > 2_000
    )


@pytest.mark.parametrize("boxes", [10, 600])
def test_preserves_order_of_same_label_nodes_among_many_siblings(boxes):
    rng, pages = random.Random(27), []
    for page_idx in range(boxes // 10 + 3):
        title = prose(rng, 5)
        body = make_paragraphs(rng, 3)
        unique_asides = "".join(
            f"<aside id={make_class_name(page_idx * 20 + i)}>box</aside>"
            for i in range(20)
        )
        menu = f"<div><div><a href=/>{prose(rng, 400)}</a></div></div>"
        article = f"<div><h1>{title}</h1><div>{'<br>'.join(body)}</div></div>"
        pages.append((menu + article + unique_asides, " ".join([title, *body])))
    assert count_extraction_errors(pages) == 0
