"""Labelled web pages to learn from: common page layouts with their main text marked.

Every part of a page carries ``data-main``: 1 for main text, 0 for what surrounds it.  The
layouts are put together by rule from the kinds of parts below and the names that sites
usually give them; the words mean nothing, as the model only sees their number.
"""

from __future__ import annotations

import random

#: Usual tags, and words in class names and identifiers, of the article itself; the most usual come first.
ARTICLE = ("article main section div", "article post entry content story main body text page single news blog markdown prose")
#: The same for what surrounds an article.
AROUND = {
    "menu": ("nav ul div", "nav navbar menu navigation breadcrumb breadcrumbs topbar toolbar pagination pager tabs toc links"),
    "header": ("header div", "header masthead banner top logo brand site branding hero"),
    "footer": ("footer div", "footer bottom copyright legal colophon credits imprint"),
    "sidebar": ("aside div section", "sidebar aside rail widget widgets related recommended trending popular more archive tags teaser"),
    "notice": ("div section aside dialog", "notice cookie cookies consent gdpr alert message popup modal overlay paywall warning disclaimer"),
    "advert": ("div aside section ins", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner outbrain taboola"),
    "form": ("form div section", "form search newsletter subscribe signup login register contact poll"),
    "share": ("div ul p", "share sharing social follow buttons like facebook twitter"),
    "comments": ("section div ol", "comments comment discussion replies reply responses disqus respond thread"),
}
INSIDE = ("sidebar", "advert", "form", "share", "comments", "notice", "menu")


def _words(rng: random.Random, least: int, most: int, end: str = "") -> str:
    return " ".join("abcdefgh"[: rng.randint(1, 8)] for _ in range(rng.randint(least, most))) + end


def _open(rng: random.Random, tags: str, names: str, label: int) -> tuple[str, str]:
    tag, first, second = (rng.choices(x, [1 / (i + 1) for i in range(len(x))])[0] for x in map(str.split, (tags, names, names)))
    chosen = first if rng.random() < 0.7 else f"{first}-{second}"
    # semantic tags often have no name; a plain one without any says nothing
    plain = tag in ("div", "section", "ul", "ol", "p")
    name = f' {rng.choice(("class", "class", "id"))}="{chosen}"' if plain or rng.random() < 0.4 else ""
    return f'<{tag}{name} data-main="{label}">', f"</{tag}>"


def _block(rng: random.Random) -> str:
    """A paragraph, heading, list, quotation or table of main text; paragraphs may be of a single word."""
    kind = rng.random()
    if kind < 0.7:
        lead = f'<a href="x">{_words(rng, 1, 4)}</a> ' if rng.random() < 0.2 else ""
        return f"<p>{lead}{_words(rng, 1, rng.choice((3, 20, 120)), rng.choice(('.', '.', '.', '', '?')))}</p>"
    if kind < 0.82:
        return f"<h{(n := rng.randint(1, 4))}>{_words(rng, 1, 9)}</h{n}>"
    if kind < 0.9:
        return "<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>"
    if kind < 0.95:
        return f"<blockquote><p>{_words(rng, 5, 40, '.')}</p></blockquote>"
    if kind < 0.98:
        return f"<figure><figcaption>{_words(rng, 2, 12)}</figcaption></figure>"
    return "<table>" + "".join(f"<tr><td>{_words(rng, 1, 3)}</td><td>{_words(rng, 1, 3)}</td></tr>" for _ in range(3)) + "</table>"


def _around(rng: random.Random, kind: str) -> str:
    start, end = _open(rng, *AROUND[kind], 0)
    link = lambda: f'<a href="x">{_words(rng, 1, 4)}</a>'
    if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
        inner = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    elif kind == "comments":
        tag, name = rng.choice(("div", "article", "li", "section")), rng.choice(("", ' class="comment"', ' class="reply"'))
        inner = f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(
            f"<{tag}{name}><p>{_words(rng, 1, 60, rng.choice(('.', '', '!')))}</p></{tag}>" for _ in range(rng.randint(1, 6)))
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input><button>{_words(rng, 1, 2)}</button>"
    else:
        inner = rng.choice((_words(rng, 1, 25, "."), f"<p>{_words(rng, 2, 40, '.')} {link()}</p>", f"<h3>{_words(rng, 1, 4)}</h3><p>{_words(rng, 2, 30)}</p>"))
    return start + inner + end


def labelled_page(rng: random.Random) -> str:
    """One page: parts around an article, which may hold other parts itself."""
    before = [_around(rng, k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [_around(rng, k) for k in ("advert", "share", "comments", "form", "menu", "sidebar", "notice", "footer") if rng.random() < 0.45]
    blocks = [_block(rng) for _ in range(rng.randint(1, 25))]
    for kind in INSIDE:
        if rng.random() < 0.15:
            blocks.insert(rng.randint(0, len(blocks)), _around(rng, kind))
    if rng.random() < 0.2:
        blocks.insert(0, f"<header><h1>{_words(rng, 1, 9)}</h1></header>")
    start, end = _open(rng, *ARTICLE, 1)
    article = start + "".join(blocks) + end
    if rng.random() < 0.3:  # a frame that also holds what belongs to the article
        start, end = _open(rng, "main div section", "main content page body area", 1)
        article = start + article + "".join(_around(rng, k) for k in ("share", "comments", "sidebar") if rng.random() < 0.6) + end
    page = "".join(before) + article + "".join(after)
    for _ in range(rng.randint(0, 2)):
        page = f'<div class="{rng.choice(("wrapper", "container", "row", "layout", "site", "outer"))}" data-main="0">{page}</div>'
    return f"<html><body>{page}</body></html>"


def labelled_pages(n: int = 350, seed: int = 1) -> list[str]:
    """``n`` different pages, the same ones for the same ``seed``."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
