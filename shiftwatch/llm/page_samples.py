"""Labelled pages to train the extractor on.

Pages are put together from parts that sites commonly have, in many arrangements, with
random words.  Each block's label says whether it belongs to the main text.  The words
carry no signal; names of elements, link shares and lengths do, as on real sites.
"""

from __future__ import annotations

import random

#: Parts around the text: element, and class names that sites give such parts.
AROUND = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navbar", "breadcrumb", "main-menu", "toc")),
    "header": (("header", "div"), ("header", "site-header", "masthead", "top-bar", "branding")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "colophon", "bottom")),
    "sidebar": (("aside", "div"), ("sidebar", "widget", "related", "recommended", "popular", "rail")),
    "notice": (("div", "section", "aside"), ("cookie", "consent", "notice", "banner", "alert", "popup", "modal")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo", "promotion", "adsense")),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "search", "login", "signup")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "replies", "disqus", "discussion", "responses")),
    "share": (("div", "ul"), ("share", "social", "tags", "author-box", "meta", "pagination")),
}
TEXT = (("article", "main", "div", "section"), ("", "content", "post", "entry", "article-body", "story", "text", "main"))


def _words(rng: random.Random, n: int) -> str:
    letters = "etaoinshrdlucmfwypvbgk"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 10))) for _ in range(n)]
    mark = rng.choice(["", "", "", ",", ".", "!!", "***", " |"])
    return " ".join(w + (mark if rng.random() < 0.3 else "") for w in words) + rng.choice([".", "", "?"])


def _some(rng: random.Random, most: int) -> int:
    """A count from 1 to ``most``, small ones as likely as large ones."""
    return int(most ** rng.random())


def _block(rng: random.Random, tag: str, inner: str, name: str = "") -> str:
    attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def _around(rng: random.Random, kind: str) -> str:
    tags, names = AROUND[kind]
    tag = rng.choice(tags)
    name = rng.choice(names) if tag in ("div", "ul", "ol", "section") or rng.random() < 0.5 else ""
    if kind == "comments":
        item = "li" if tag == "ol" else rng.choice(["div", "article", "p"])
        parts = [_block(rng, item, _block(rng, "p", _words(rng, _some(rng, 80))), rng.choice(["comment", "reply", ""])) for _ in range(_some(rng, 40))]
    elif kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
        links = [f'<a href="/{i}">{_words(rng, rng.randint(1, 4))}</a>' for i in range(_some(rng, 40))]
        parts = [_block(rng, "li", link) for link in links]
        parts = parts if tag in ("ul", "ol") else [_block(rng, "ul", "".join(parts))] if rng.random() < 0.7 else links
    elif kind == "form":
        parts = [f"<label>{_words(rng, 2)}</label><input>", _block(rng, "p", _words(rng, rng.randint(2, 15)))]
    else:
        text = _words(rng, _some(rng, 60))
        parts = [text if rng.random() < 0.5 else _block(rng, "p", text)]
    return _block(rng, tag, "".join(parts), name)


def _link(rng: random.Random, most: int = 5) -> str:
    return f'<a href="/{rng.randint(1, 99)}">{_words(rng, rng.randint(1, most))}</a>'


def _prose(rng: random.Random, n: int, linked: float) -> str:
    """About ``n`` words; with probability ``linked`` some of them, or all, are links."""
    if rng.random() >= linked:
        return _words(rng, n)
    if rng.random() < 0.2:
        return _link(rng, 15)
    return " ".join(f"{_words(rng, max(1, n // 3))} {_link(rng)}" for _ in range(rng.randint(1, 3)))


def _text(rng: random.Random) -> str:
    """An article: of few or very many paragraphs, long or short ones, with no links or with some in each."""
    linked, longest = rng.choice([0, 0.1, 0.4, 0.9]), rng.choice([2, 10, 120, 120])
    parts = [_block(rng, rng.choice(["h1", "h2"]), _words(rng, rng.randint(1, 10)))]
    for _ in range(_some(rng, 120)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(_block(rng, "p", _prose(rng, _some(rng, longest), linked)))
        elif kind < 0.85:
            all_links = rng.random() < linked
            items = [_link(rng, 8) if all_links else _prose(rng, rng.randint(1, 20), linked) for _ in range(rng.randint(1, 8))]
            parts.append(_block(rng, rng.choice(["ul", "ol"]), "".join(_block(rng, "li", item) for item in items)))
        else:
            tag = rng.choice(["h2", "h3", "blockquote", "pre", "div"])
            parts.append(_block(rng, tag, _prose(rng, rng.randint(1, 30), linked / 2)))
    return "".join(parts)


def labelled_pages(n: int = 500, seed: int = 11) -> list[str]:
    """``n`` pages with their main text in ``<x-main>``, and what is not main text within it in ``<x-not>``."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        tag, name = rng.choice(TEXT[0]), rng.choice(TEXT[1])
        inner = _text(rng)
        if rng.random() < 0.3:
            inner += "<x-not>" + _around(rng, rng.choice(["share", "advert", "comments", "form", "sidebar"])) + "</x-not>"
        if rng.random() < 0.1:
            inner = _text(rng) if rng.random() < 0.5 else _words(rng, rng.randint(1, 80))
        main = f"<x-main>{inner if rng.random() < 0.1 else _block(rng, tag, inner, name)}</x-main>"
        before = [_around(rng, k) for k in rng.sample(["menu", "header", "notice", "advert", "form", "sidebar"], rng.randint(0, 4))]
        after = [_around(rng, k) for k in rng.sample(["footer", "sidebar", "comments", "advert", "share", "notice"], rng.randint(0, 4))]
        page = "".join([*before, main, *after])
        page = _block(rng, "div", page, rng.choice(["", "page", "wrapper", "container"])) if rng.random() < 0.5 else page
        pages.append(f"<html><body>{page}</body></html>")
    return pages
