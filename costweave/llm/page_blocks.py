"""Cut web pages into leaf blocks: runs of text between block-level tags, with what surrounds them."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that start and end a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
#: Elements whose text browsers with scripts don't show as page text: code, and what stands in for scripts and frames.
SILENT_TAGS = frozenset("iframe noframes noscript script style template title".split())
#: Form controls are blocks of their own inside a paragraph; they end where another block starts, even if left open.
CONTROL_TAGS = frozenset("button select textarea".split())
#: An open element of this kind ends where one of its own kind starts, unless one of the containers is in between.
_SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "td": "tr table", "th": "tr table", "tr": "table"}
_NAMING = ("class", "id", "role", "itemprop")
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Block(NamedTuple):
    """``around``: tags and naming attributes of the elements that hold the block; ``linked``: share of link text."""

    text: str
    around: frozenset[str]
    linked: float
    marked: bool


class BlockParser(HTMLParser):
    """Collects the blocks of one page. Broken markup is read as browsers do: unclosed elements stay open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
        self._text: list[str] = []
        self._link_chars = self._links = 0
        self._silent = ""

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, around, marked = self._open[-1]
            self.blocks.append(Block(text, around, min(1.0, self._link_chars / len(text)), marked))
        self._text, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            return
        if tag in SILENT_TAGS:
            self._silent = tag
        elif tag == "a":
            self._links += 1
        elif tag in ("br", "option"):
            self._text.append(" ")
        elif tag in BLOCK_TAGS or tag in CONTROL_TAGS:
            self.end_block()
            self._links = 0
            if self._open[-1][0] in CONTROL_TAGS:
                self._open.pop()
            if self._open[-1][0] == "p" and tag in BLOCK_TAGS:
                self._open.pop()
            if containers := _SIBLINGS.get(tag):
                for i in range(len(self._open) - 1, 0, -1):
                    if self._open[i][0] in containers.split():
                        break
                    if self._open[i][0] == tag:
                        del self._open[i:]
                        break
            if tag != "hr":
                names = {
                    "." + word.lower().rstrip("s")
                    for name, value in attrs
                    if name in _NAMING and value
                    for word in _NAME.findall(value)
                }
                _, around, marked = self._open[-1]
                kept = {name: value for name, value in attrs}.get("data-main")
                self._open.append((tag, around | names | {tag}, marked if kept is None else kept == "1"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT_TAGS:
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag == self._silent:
                self._silent = ""
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in BLOCK_TAGS or tag in CONTROL_TAGS:
            self.end_block()
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._links:
                self._link_chars += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a whole page in page order."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
