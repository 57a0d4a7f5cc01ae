"""Tests for main text extraction. All pages defined here, including the malformed ones, are synthetic."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from sparkwrangle.llm import jobs
from sparkwrangle.llm.chain_crf import ChainCrf, SequenceBatch
from sparkwrangle.llm.html_blocks import extract_leaf_blocks
from sparkwrangle.llm.main_text import (
    extract_main_text,
    train_extractor,
    untrained_extractor,
)
from tests.llm.corpus import prose, read_table_rows, create_table_df, write_corpus
from tests.support import assert_rows, frame, sample_data_dir

A, B, C = (prose(seed, 40) for seed in range(3))
LAYOUT_CASES = {
    f"""<header><h1>Site</h1></header><div class="cookie-notice"><p>{C}</p></div><main><article><header><h1>Title</h1>
    <p>By someone</p></header><p>{A}</p><div class="ad">{C}</div><ul><li><a href="/x">A source</a><li>Item</ul>
    <div>{B}</div><section id="comments"><article><p>{C}</p></article></section></article></main>
    <aside><p>{C}</p></aside><form><label>Name</label><textarea>{C}</textarea></form><footer>{C}</footer>""": (
        f"Title\n\n{A}\n\nA source\n\nItem\n\n{B}"
    ),
    f"""<div><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></div><div><h1>Title</h1><p>{A}<p>Short.<p>{B}
    </div><div>© Someone</div>""": f"Title\n\n{A}\n\nShort.\n\n{B}",
    f'<form><div class="page has-sidebar"><div id="mainContent"><p>{A}</p><p hidden>{C}</p></div></div></form>': A,
    "<article><p>caf&eacute; &#x41;&lt;b&gt;\n &amp;&nbsp;<i>mo</i>re<br>1 < 2<!-- <p>no -->": "café A<b> & more 1 < 2",
    f"<article><p>&#{'9' * 5000};</p></article>": "\ufffd",
    f'<div class="post"><div class="post-header"><h2>Title</h2></div><p>{A}</p></div><p>{C}</p>': f"Title\n\n{A}",
    f'<div class="content-sidebar-wrap"><main><p>{A}</p><div class="ad">{C}</div></main><div>{C}</div></div>': A,
    f"<div hidden><main><p>{C}</p></main></div><main hidden><p>{C}</p></main><main><p>{A}</p></main>": A,
    f'<article class="post comments-open"><p>{A}</p><div class="comments"><article>{C}</article></div></article>': A,
    f"<article><p>{A}</p><script>var s = '<p>never ends": A,
    "<div>" * 20_000 + f"<article><p>{A}" + "</span></p>" * 20_000: A,
    "<article>" + f"<p>{B}</p>" * 5000: "\n\n".join([B] * 5000),
    "<nav><a href='/'>Only a menu</a></nav>": "",
    "": "",
    None: "",
}
STORY = f"<h1>A title of some words</h1><p>{A}</p><p>{B}</p>"
TOLD = f"A title of some words\n\n{A}\n\n{B}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story {n}</a></li>' for n in range(5))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{prose(10 + n, 30)}</p></div>" for n in range(6)
)
# Class names and IDs that are misleading or unseen in training, each tested with and without a menu and footer.
LAYOUT_EDGE_CASES = {
    f'<div class="layout sidebar-right"><article>{STORY}</article><div class="sidebar"><p>{C}</p></div></div>': TOLD,
    f'<div class="layout sidebar-right"><div>{STORY}</div></div>': TOLD,
    f'<div class="content-sidebar-wrap"><article><p>{A}</p><div class="ad">{C}</div></article></div>': A,
    f'<article class="post share-enabled">{STORY}</article>': TOLD,
    f'<div class="modal-ready menu-collapsed"><div id="bericht">{STORY}</div></div>': TOLD,
    f'<div class="content">Skip</div><div>{STORY}</div>': TOLD,
    f'<article>{STORY}<h2 id="related-work">Related work</h2><p>{C}</p></article>': f"{TOLD}\n\nRelated work\n\n{C}",
    f"<main>{STORY}{LINKS_HTML}</main>": TOLD,
    f"<main>{LINKS_HTML}<article>{STORY}</article></main>": TOLD,
    f'<main>{STORY}<div id="disqus_thread"><p>{C}</p></div></main>': TOLD,
    f'<article>{STORY}<div class="kommentare"><h3>Kommentare</h3>{COMMENTS_HTML}</div></article>': TOLD,
    f'<main><article>{STORY}</article><div class="kommentare"><p>{C}</p></div></main>': TOLD,
    f'<div id="inhalt">{STORY}</div><div id="leser">{COMMENTS_HTML}</div><div id="rand"><h3>Mehr</h3>{LINKS_HTML}</div>': TOLD,
    f"<table><tr><td>{LINKS_HTML}</td><td>{STORY}</td></tr></table>": TOLD,
    f'<article>{STORY}<section id="aims"><h2>Aims</h2><p>{C}</p></section></article>': f"{TOLD}\n\nAims\n\n{C}",
    f'<article><h1>T</h1><div class="x"><p>{A}</p></div><div class="x"><p>{B}</p></div></article>': f"T\n\n{A}\n\n{B}",
    f"<article>{STORY}<table><tr><th>k<td>v</table><pre>x = 1</pre></article>": f"{TOLD}\n\nk\n\nv\n\nx = 1",
    STORY: TOLD,
}
LAYOUT_CASES |= LAYOUT_EDGE_CASES | {
    f"<nav>{LINKS_HTML}</nav>{page}<footer>© Someone</footer>": text
    for page, text in LAYOUT_EDGE_CASES.items()
}


def test_extracts_articles_from_sample_pages_and_varied_layouts(spark, tmp_path):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<b>|<br>", " ", p)).split())
                    for p in parts
                ),
            )
        )

    pages = read_table_rows(
        sample_data_dir("sf0.01"), "pages", "page_id", "url", "html"
    )
    expected = [(page_id, url, extract_article(page)) for page_id, url, page in pages]
    expected += [(None, None, text) for text in LAYOUT_CASES.values()] + expected[:1]
    pages += [(None, None, page) for page in LAYOUT_CASES] + pages[:1]
    assert_rows(
        jobs.page_texts(spark, write_corpus(tmp_path, pages=pages)),
        [(*row, len(row[2])) for row in expected],
    )


def test_trained_extractor_outperforms_untrained_on_held_out_pages(spark):
    def make_labelled_page(seed):
        rng = random.Random(seed)
        content_blocks = [
            prose(100 * seed + i, rng.randint(2, 8)) for i in range(rng.randint(2, 6))
        ]
        boilerplate = "".join(
            f"<blockquote>{prose(-100 * seed - i)}</blockquote>"
            for i in range(1, rng.randint(2, 4))
        )
        return (
            f"<div>{boilerplate}</div><dl>{''.join(f'<dd>{block}' for block in content_blocks)}</dl>",
            "\n\n".join(content_blocks),
        )

    train_rows = [*map(make_labelled_page, range(40)), ("<p>", None)]
    model = train_extractor(frame(spark, "html string, main_text string", train_rows))
    held_out = {seed: make_labelled_page(seed) for seed in range(40, 70)}
    pages = create_table_df(
        spark, "pages", [(seed, None, page) for seed, (page, _) in held_out.items()]
    )

    def count_correct(extractor):
        return sum(
            row.text == held_out[row.page_id][1]
            for row in extract_main_text(pages, extractor).collect()
        )

    assert (count_correct(model), count_correct(untrained_extractor())) == (30, 0)


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 4])
    features = rng.integers(2, size=(14, 5))
    labels = rng.integers(2, size=14)
    model = ChainCrf(rng.normal(size=5), rng.normal(size=(2, 2)))
    best_labels = []
    gradient = np.zeros(9)

    def count_features(start, path):
        transition_counts = [
            list(pairwise(path)).count(transition)
            for transition in product((0, 1), repeat=2)
        ]
        return np.append(path @ features[start : start + len(path)], transition_counts)

    log_likelihood = 0
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = np.array(list(product((0, 1), repeat=end - start)), int)
        feature_counts = np.array([count_features(start, path) for path in paths])
        potentials = np.exp(
            feature_counts @ np.append(model.weights, model.transitions)
        )
        best_labels.extend(paths[potentials.argmax()])
        log_likelihood += np.log(
            potentials[paths.tolist().index(labels[start:end].tolist())]
            / potentials.sum()
        )
        gradient += (
            count_features(start, labels[start:end])
            - potentials @ feature_counts / potentials.sum()
        )
    assert SequenceBatch(features, lengths).viterbi(model).tolist() == best_labels
    assert SequenceBatch(features, lengths).log_likelihood(model, labels) == (
        pytest.approx(log_likelihood),
        pytest.approx(gradient),
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ('<p title="a > b">one</p>two<hr>three', ["one", "two", "three"]),
        ("<TABLE><TR><TD>a<TD>b<TR><TD>c</TABLE>", ["a", "b", "c"]),
        (
            "<div>a<p>b</p>c</div></div><style>p{}</STYLE>d<a href='cut",
            ["a", "b", "c", "d"],
        ),
        (
            '<p>a<span hidden>x<span>y</span>z</span> b <a class="ad">buy</a><ins class=ads>x<p>c',
            ["a b", "c"],
        ),
        (
            '<pre>x <img class="ad"><span class="comment"># stays</span></pre>',
            ["x # stays"],
        ),
        ("<a " * 30_000, []),
    ],
)
def test_extracts_leaf_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts
