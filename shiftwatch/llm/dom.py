"""Web pages as trees of text blocks."""

from __future__ import annotations

from html.parser import HTMLParser

#: Elements whose text is never shown as text.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "button", "textarea"}
#: Formulas and their parts.
MATH = {
    "math", "annotation", "annotation-xml", "apply", "bvar", "ci", "cn", "csymbol", "maction", "menclose", "merror", "mfenced",
    "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace",
    "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics",
}
#: Elements that stand within a line; their text belongs to the block around them.
INLINE = MATH | {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening element ends open elements of these names, up to the given boundaries.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Page(HTMLParser):
    """The blocks of a page in order, each with its parent, and the text pieces between them.

    Block 0 is the page itself.  ``pieces`` holds (block, text, whether in a link); a text
    of one blank marks a line break.  Unclosed and stray tags are taken as browsers do:
    a new block ends an open paragraph, a new item ends the one before.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents = ["html"], [""], [-1]
        self.pieces: list[tuple[int, str, bool]] = []
        self.open = [("html", 0)]
        self.links = self.silent = 0
        self.feed(html)
        self.close()

    def parse_bogus_comment(self, i, report=1):
        """Skip a malformed declaration to its end, or to the end of the page."""
        end = self.rawdata.find(">", i + 2)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.pieces.append((self.open[-1][1], " ", False))
        elif tag in SILENT:
            self.silent += 1
            self.open.append((tag, self.open[-1][1]))
        elif tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))
        elif tag not in ("html", "body", "head"):
            names, within = ENDS.get(tag, ({"p"}, {"table", "td", "th"}))
            self.end(names, within)
            values = dict(attrs)
            self.names.append(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
            self.tags.append(tag)
            self.parents.append(self.open[-1][1])
            self.open.append((tag, len(self.tags) - 1))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def end(self, names: set[str], within: set[str]) -> None:
        """Close the innermost open element named in ``names``, unless one of ``within`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in names:
                for closed, _ in self.open[i:]:
                    self.links -= closed == "a"
                    self.silent -= closed in SILENT
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_endtag(self, tag):
        inline = tag in INLINE or tag in SILENT
        self.end({tag}, {t for t, _ in self.open[1:] if t not in INLINE} - {tag} if inline else set())

    def handle_data(self, data):
        if not self.silent:
            self.pieces.append((self.open[-1][1], data, self.links > 0))
