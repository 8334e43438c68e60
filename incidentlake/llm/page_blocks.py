"""Web pages as sequences of text blocks with the elements around them."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    # Formulas are part of the sentence around them.
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("script style noscript template title textarea select svg iframe object canvas "
                   "annotation annotation-xml".split())
#: Elements in which, as in themselves, a closing slash ends the element.
FOREIGN = frozenset(("svg", "math"))
_NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    around: tuple[str, ...]  # "tag" and "tag.name" of the elements around it, outermost first
    linked: int              # characters inside links


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.around: tuple[str, ...] = ()
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(text, self.around, self.linked))
            self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):  # these end one of their own kind
                for depth in range(len(self.open) - 1, -1, -1):
                    if self.open[depth][0] == tag:
                        self.leave(depth)
                        break
                    if self.open[depth][0] not in INLINE and self.open[depth][0] != "p":
                        break
        elif tag in ("br", "mtd"):
            self.parts.append(" ")
        if tag in VOID:
            return
        names = [n for key, value in attrs if key in ("class", "id", "role") and value
                 for n in _NAMES.findall(value.lower())]
        self.open.append((tag, (tag, *[f".{n}" for n in names])))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # A slash does not close an HTML element.
        if tag not in VOID and (tag in FOREIGN or any(around in FOREIGN for around, _ in self.open)):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return  # a stray end tag of a line does not close the blocks around it

    def handle_data(self, data: str) -> None:
        if self.hidden > 0:
            return
        if not self.parts:
            if data.isspace():
                return
            self.around = tuple(name for _, names in self.open for name in names)
        self.parts.append(data)
        if self.links > 0:
            self.linked += len(data.strip())


def blocks_of(html: str | None) -> list[Block]:
    """The page's text blocks in order; null and empty pages have none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
