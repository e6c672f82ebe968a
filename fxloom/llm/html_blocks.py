"""Cut an HTML page into its leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript svg math iframe object".split())
# An opening tag ends an open element of the same group, up to the given container.
REPEATED = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}


@dataclass
class Block:
    text: str
    path: frozenset[str]  # tags, classes and ids around it
    link_letters: int = 0
    keep: bool = False


@dataclass(frozen=True)
class _Open:
    """An open element with what it takes over from those around it, so that deep nesting costs no more than flat text."""
    tag: str = ""
    path: frozenset[str] = frozenset()
    keep: bool = False
    unseen: bool = False
    link: bool = False


_PAGE = _Open()


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.links = 0

    @property
    def around(self) -> _Open:
        return self.open[-1] if self.open else _PAGE

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.around.path, self.links, self.around.keep))
        self.pieces, self.links = [], 0

    def close_to(self, at: int) -> None:
        if any(x.tag not in INLINE for x in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at].tag
                if name == "p" or (name == tag and tag in REPEATED):
                    self.close_to(at)
                    break
                if name not in INLINE and (tag not in REPEATED or name in REPEATED[tag].split()):
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            given, around = {name: value or "" for name, value in attrs}, self.around
            words = " ".join(given.get(name, "") for name in ("class", "id", "role")).lower()
            names = {tag, *(f".{w}" for w in words.replace("-", " ").replace("_", " ").split())}
            path = around.path if tag in INLINE or names <= around.path else around.path | names
            keep = {"1": True, "0": False}.get(given.get("data-keep"), around.keep)
            self.open.append(_Open(tag, path, keep, around.unseen or tag in UNSEEN, around.link or tag == "a"))

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.close_to(at)
                return

    def handle_data(self, data):
        if not self.around.unseen:
            self.pieces.append(data)
            if self.around.link:
                self.links += len(data)


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space collapsed."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks
