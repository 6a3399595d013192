"""Test HTML parsing, sum-product marginals against brute force, and extraction on held-out pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartrhyme.llm.dom import node_features, parse
from chartrhyme.llm.extraction import fit_extractor, label_by_markup
from chartrhyme.llm.tree_field import Forest, TreeField
from tests.llm.corpora import sort_nulls_first, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "html string, main_text string"


def made_up_page(seed, paragraphs=None):
    rng = random.Random(seed)

    def generate_sentences(count):
        return [
            " ".join(generate_text(rng.random(), rng.randint(1, 60)).split())
            for _ in range(count)
        ]

    def render_lines(template, lines):
        return "".join(map(template.format, lines))

    headline, *body = lines = generate_sentences(1 + (paragraphs or rng.randint(1, 6)))
    comments = render_lines(
        "<div><p>{}</p></div>", generate_sentences(rng.randint(0, 12))
    )
    html = (
        f"<title>{headline}</title><ul>{render_lines('<li><a href=/>{}</a>', ['Home', 'News'])}</ul>"
        f"<article><h1>{headline}</h1>{render_lines('<div class=ad>{}</div>', generate_sentences(1))}"
        f"{render_lines('<p>{}', body)}</article><div id=comments>{comments}</div>"
        f"{render_lines('<footer>{}</footer>', generate_sentences(1))}"
    )
    return html, "\n".join(lines)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [*map(made_up_page, range(60)), made_up_page(0), (None, "a"), ("<p>a", None)]
    return fit_extractor(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows)), max_pages=50
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a\n <b>b</b>c &amp; &lt;d&gt;&#33;<br>e<p>f", ["a bc & <d>!", "e", "f"]),
        ("<script>x = '</p>'</script>a<!-- <p>b --><STYLE>p{}</Style>c", ["ac"]),
        ("<div title='a>b'>1 < 2</div></div></span>3", ["1 < 2", "3"]),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span></div>",
            ["a", "c"],
        ),
        ("<select><option>a</select><button><p>b</button>c<svg/>d", ["cd"]),
        (
            "<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in parse(html).nodes if node.text] == blocks


@pytest.mark.parametrize(
    "opening, hint",
    [
        *(
            (f"section id={name}", "")
            for name in ("shareholders", "correspondence", "formation")
        ),
        *(
            (f"section id={name}", "doubtful")
            for name in ("legal-history", "cookie-recipes")
        ),
        *((f"section id={name}", "furniture") for name in ("comments", "comment-list")),
        *(
            (f"div class={name}", "furniture")
            for name in ("sitefooter", "shareBar", "ad-300x250")
        ),
        ("div id=discussion", "doubtful"),
        ("span class=advert", "furniture"),
    ],
)
def test_id_and_class_hints_match_whole_words(opening, hint):
    assert parse(f"<article><{opening}>text").nodes[2].hint == hint


def test_learns_to_classify_ambiguous_ids_from_labelled_pages(spark):
    def make_page(seed, section_id):
        html, text = made_up_page(seed)
        content_section = (
            f"<section id={section_id}><h2>Part {seed}</h2><p>It goes on.</p></section>"
        )
        links_section = (
            f"<section id={section_id}><a href=/>Send</a> <a href=/>Print</a></section>"
        )
        article_end = f"{content_section}<span class=advert>Buy now</span>{links_section}</article>"
        return (
            html.replace("</article>", article_end),
            f"{text}\nPart {seed}\nIt goes on.",
        )

    trained_extractor = fit_extractor(
        create_df(
            spark, LABELLED_SCHEMA, [make_page(i, "share-prices") for i in range(60)]
        )
    )
    cases = [
        make_page(100, "social-policy"),
        make_page(101, "legal-history"),
        make_page(102, "discussion"),
    ]
    extracted_df = trained_extractor.extract(
        create_pages_df(spark, [(i, None, html) for i, (html, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (i, text) for i, (_, text) in enumerate(cases)
    ]


def test_omitted_end_tags_produce_sibling_nodes():
    nodes = parse("<ul><li><p>a<p>b<li>c<ul><li>d</ul></ul>").nodes
    assert [node.depth for node in nodes if node.text] == [4, 4, 3, 5]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / = ' x &# <h1> </h1> <p> <li> <div> </div> <td>".split()
        )
    )
)
def test_malformed_html_parses_to_valid_tree_with_features(fragments):
    page = parse("".join(fragments))
    assert all(node.parent < index < node.end for index, node in enumerate(page.nodes))
    assert len(node_features(page)) == len(page.nodes)


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = [-1, 0, 1, 1, 0, 4]
    field = TreeField(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    node_weights = np.zeros((6, 3))
    pair_weights = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_states = states[parents[1:]], states[1:]
        weight = np.exp(
            field.unary[range(6), states].sum() + field.pairwise[edge_states].sum()
        )
        node_weights[range(6), states] += weight
        np.add.at(pair_weights, edge_states, weight)

    two_trees = np.tile([range(6), parents, [0, 1, 2, 2, 1, 2]], 2)
    marginals = field.marginals(Forest.of(two_trees[:1].T, *two_trees[1:]))
    assert marginals[0] == pytest.approx(
        np.vstack([node_weights, node_weights]) / node_weights[0].sum()
    )
    assert marginals[1] == pytest.approx(2 * pair_weights / node_weights[0].sum())


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, extractor):
    cases = [*map(made_up_page, range(100, 140)), made_up_page(7, paragraphs=5000)]
    cases += [(None, ""), ("", ""), ("<div>" * 5000, ""), ("<script>x", "")]
    rows = [(i, f"u{i}", *case) for i, case in enumerate(cases)] + [
        (None, None, *cases[0])
    ] * 2
    extracted_df = extractor.extract(create_pages_df(spark, [row[:3] for row in rows]))
    assert collect_sorted_rows(extracted_df) == sort_nulls_first(
        (i, url, text, len(text)) for i, url, _, text in rows
    )


def test_label_by_markup_labels_only_single_article_pages(spark):
    html_pages = [
        made_up_page(1)[0],
        "<article>a</article><article>b</article>",
        "<p>c",
        None,
    ]
    labelled_df = label_by_markup(
        create_pages_df(spark, [(1, None, html) for html in html_pages])
    )
    assert collect_sorted_rows(labelled_df) == [made_up_page(1)]


def test_handles_empty_tables(spark, extractor):
    assert extractor.extract(create_pages_df(spark, [])).count() == 0
    untrained_extractor = fit_extractor(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        untrained_extractor.extract(create_pages_df(spark, [(1, "u", "<p>a")]))
    ) == [(1, "u", "", 0)]
