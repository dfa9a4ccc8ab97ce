"""Web pages as trees of blocks: elements that begin a new line, and the runs of text in them."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field

BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select
summary table tbody td tfoot th thead tr ul""".split())
#: What these hold is not text of the page.
HIDDEN = ("script", "style", "title", "textarea", "noscript", "iframe", "template", "svg")
#: These have no end tag.
EMPTY = frozenset(("hr",))
#: An element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {
    **{h: ({"h1", "h2", "h3", "h4", "h5", "h6"}, BLOCKS) for h in ("h1", "h2", "h3", "h4", "h5", "h6")},
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    **{x: ({"dt", "dd"}, {"dl"}) for x in ("dt", "dd")},
    **{x: ({"td", "th"}, {"tr", "table"}) for x in ("td", "th")},
    "tr": ({"tr"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    **{x: ({"option"}, {"select"}) for x in ("option", "optgroup")},
}
#: End tags inside a table cell don't end what lies around it, unless they belong to the table.
CELLS = {"td", "th", "caption"}
TABLE = {"table", "thead", "tbody", "tfoot", "tr"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|
    <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S | re.X)
HIDDEN_END = {name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in HIDDEN}
NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d")


@dataclass
class Page:
    """Blocks in page order: the number of the block around each (-1: none), what is known of it, and its text.

    ``texts`` has None for elements, and the text as written, character references and all,
    for runs of text.
    """

    parents: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], text: str | None = None) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = ["<" + tag]
    if "=" in attributes:
        for kind, *values in NAMES.findall(attributes):
            value = "".join(values)
            if kind == "data-main":
                found.append(f"{kind}={value}")
            else:
                found += {w.lower() for w in WORD.findall(value)}
    return tuple(found)


def _described(text: str, linked: int) -> tuple[str, ...]:
    """Features of a run of text: how long it is, how much of it is links, and how it ends."""
    size, words = len(text), len(text.split())
    share = "none" if not linked else "some" if 2 * linked < size else "most"
    return ("text", f"words {min(words.bit_length(), 7)}", f"links {share}",
            "sentence" if text.rstrip()[-1:] in ".!?:;…。！？\"”»" else "no sentence")


def parse(html: str) -> Page:
    """The blocks of a page, however broken its markup; tags that are never closed end with what is around them."""
    page, stack, tags = Page(), [-1], [""]
    around: list[tuple[str, ...]] = [()]  # what is known of the open elements also says something of what they hold
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked, link = 0, 0

    def end_text() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            if not text.isspace():
                page.add(stack[-1], _described(text, linked), text)
            parts.clear()
        linked = 0

    def pop(to: int) -> None:
        nonlocal link
        for tag in tags[to:]:
            open_tags[tag] -= 1
        del stack[to:], tags[to:], around[to:]
        if link > to:
            link = 0

    def enclosing(wanted: set[str], between: Collection[str]) -> int:
        """Place of the innermost open element that is wanted, 0 if there is none or another lies between."""
        if any(open_tags.get(x) for x in wanted):
            for at in range(len(tags) - 1, 0, -1):
                if tags[at] in wanted:
                    return at
                if tags[at] in between:
                    break
        return 0

    at = 0
    while match := TAG.search(html, at):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += (match.start() - at) * bool(link)
        at = match.end()
        if not (name := match["name"]):
            continue
        name = name.lower()
        if name in HIDDEN_END and not match["end"]:
            at = HIDDEN_END[name].search(html, at).start()
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            link = 0 if match["end"] else len(stack)
        elif name in BLOCKS:
            end_text()
            if match["end"]:
                if place := enclosing({name}, set() if name in TABLE else CELLS - {name}):
                    pop(place)
                continue
            if tags[-1] == "p":
                pop(len(tags) - 1)
            if name in ENDS and (place := enclosing(*ENDS[name])):
                pop(place)
            names = _names(name, match["attributes"])
            block = page.add(stack[-1], names + around[-1])
            if name not in EMPTY:
                around.append(tuple("in " + x for x in names))
                stack.append(block)
                tags.append(name)
                open_tags[name] = open_tags.get(name, 0) + 1
    if at < len(html):
        parts.append(html[at:])
    end_text()
    return page
