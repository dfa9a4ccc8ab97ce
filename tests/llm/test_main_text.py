"""Main text of web pages: labelled pages that the model hasn't seen, and pages written for these tests."""

import itertools
import random

import numpy as np
import pytest

from climgrid.llm.html_tree import parse
from climgrid.llm.labelled_pages import labelled_pages
from climgrid.llm.main_text import BlockModel, Forest, extract_main_text, learned_model, main_text

PAGES = {
    "semantic tags": ("""<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
        <header><a href="/">Site</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
        <div class="cookie-notice"><p>We use cookies to improve your visit.</p><button>Accept</button></div>
        <main><article><h1>Warm   water &amp; wind</h1><p>The first <b>warm</b>
        year<br>began early.<p>Short.<aside><h3>Related</h3><a href="/c">Cold water</a></aside>
        <p>It ended with a storm that nobody had foreseen; &lt;b&gt; is not a tag.</p>
        <form><label>E-mail</label><input><button>Subscribe</button></form></article>
        <section id="comments"><h2>Comments</h2><article class="comment"><p>I liked this article a lot, thank you.</p></article></section>
        </main><footer>&copy; Site, all rights reserved.</footer></body></html>""",
        "Warm water & wind\nThe first warm year began early.\nShort.\nIt ended with a storm that nobody had foreseen; <b> is not a tag."),
    "plain boxes": ("""<body><div id="header"><div class="logo">Site</div></div><div class="navbar"><a href="/">Home</a> <a href="/x">About</a></div>
        <div class="wrapper"><div class="post-content"><h2>Ice on the lake</h2><p>The ice came in November and stayed until the end of March.</p>
        <ul><li>Thickness: 40 cm</li><li>Days: 120</li></ul><div class="ad">Buy skates now</div><p>Fishing was good.</p></div>
        <div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">One</a></li></ul></div></div><div id="footer">Imprint</div>""",
        "Ice on the lake\nThe ice came in November and stayed until the end of March.\nThickness: 40 cm\nDays: 120\nFishing was good."),
    "cut off": ("<nav><a href='x'>Menu</a></nav><article><h1>Été</h1><p>It breaks off in the mid", "Été\nIt breaks off in the mid"),
    "no article": ("<nav><ul><li><a href='x'>Menu</a></li></ul></nav><footer>Imprint</footer>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_written_pages(name):
    page = parse(PAGES[name][0])
    assert main_text(page, learned_model().marginals([page])[0]) == PAGES[name][1]


def all_labellings(model, page):
    """Every labelling of a page's blocks with its score, worked out term by term."""
    for labels in itertools.product((0, 1), repeat=len(page.parents)):
        score = sum(model.weights[model.known[f]] for y, x in zip(labels, page.features) for f in x if y)
        yield labels, score + sum(
            model.pairs[int(t is not None), labels[p], y] for y, p, t in zip(labels, page.parents, page.texts) if p >= 0)


def test_marginals_and_gradients_are_those_of_all_labellings():
    rng = np.random.default_rng(3)
    page = parse("<div><p>a<div class='ad'><p>b c</p><ul><li>d</ul></div></div><p>e")
    model = BlockModel(sorted({f for x in page.features for f in x}))
    model.weights, model.pairs = rng.normal(size=len(model.known)), rng.normal(size=(2, 2, 2))
    scores = dict(all_labellings(model, page))
    total = sum(np.exp(s) * np.array([*labels, 1]) for labels, s in scores.items())
    np.testing.assert_allclose(model.marginals([page])[0], total[:-1] / total[-1])

    truth = rng.integers(0, 2, len(page.parents))

    def likelihood():
        scores = dict(all_labellings(model, page))
        return scores[tuple(truth.tolist())] - np.log(np.exp(list(scores.values())).sum())

    for values, gradient in zip((model.weights, model.pairs), model.gradients(Forest([page], model.known), truth)):
        for at in np.ndindex(values.shape):
            before = likelihood()
            values[at] += 1e-5
            assert abs((likelihood() - before) / 1e-5 - gradient[at]) < 1e-3
            values[at] -= 1e-5


def test_held_out_pages():
    pages = [parse(x) for x in labelled_pages(150, seed=77)]
    right = total = 0
    for page, found in zip(pages, learned_model().marginals(pages)):
        labels = []
        for parent, features, text, p in zip(page.parents, page.features, page.texts, found):
            own = [int(f[-1]) for f in features if f.startswith("data-main=")]
            labels.append(own[0] if own else labels[parent] if parent >= 0 else 0)
            if text is not None:
                right, total = right + (labels[-1] == (p >= 0.5)), total + 1
    assert right / total > 0.97


def test_odd_pages(spark):
    rng = random.Random(2)
    noise = "".join(rng.choice(("<", ">", "</", "<p>", "<td>", "</table>", "<a href='", '"', "&", "x ", "<!--", "<li>")) for _ in range(3000))
    pages = [None, "", "   ", "<", "<!-- never closed", "<script>never closed", "<p", noise, "<div>" * 3000 + "deep",
             "<article>" + "<p>A line of text.</p>" * 20_000 + "</article>", PAGES["cut off"][0], PAGES["cut off"][0]]
    rows = [(i, "u", h, "old", 1) for i, h in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, label int").repartition(3)
    found = extract_main_text(df, learned_model())
    assert found.columns == ["page_id", "url", "label", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert [got[i] for i in range(3)] == ["", "", ""] and len(got) == len(pages)
    assert got[9] == "\n".join(["A line of text."] * 20_000)
    assert got[10] == got[11] == PAGES["cut off"][1]
    assert extract_main_text(df.limit(0), learned_model()).count() == 0
