"""Text blocks of saved web pages, in the order of the page."""

from __future__ import annotations

from html.parser import HTMLParser

# Tags that may stand inside a line of text; every other tag ends a block.
INLINE = {"a", "b", "em", "i", "q", "small", "span", "strong", "sub", "sup", "u"}
WITHOUT_TEXT = {"head", "script", "style"}


def one_line(text: str) -> str:
    """Each run of white space as one space, none at the ends."""
    return " ".join(text.split())


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.parts: list[str] = []
        self.hidden: str | None = None
        self.has_article = False

    def end_block(self):
        text = one_line("".join(self.parts))
        self.parts = []
        if text:
            self.blocks.append(text)

    def handle_starttag(self, tag, attrs):
        self.has_article |= tag == "article"
        if tag == "body" and self.hidden == "head":
            self.hidden = None  # a head that was never closed
        if tag not in INLINE:
            self.end_block()
        if tag in WITHOUT_TEXT and self.hidden is None:
            self.hidden = tag

    def handle_startendtag(self, tag, attrs):
        self.has_article |= tag == "article"
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if tag == self.hidden:
            self.hidden = None

    def handle_data(self, data):
        if self.hidden is None:
            self.parts.append(data)


def text_blocks(html: str | None) -> tuple[list[str], bool]:
    """The page's text blocks, and whether it has an article element."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks, parser.has_article
