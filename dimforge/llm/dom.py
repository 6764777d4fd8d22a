"""A small tolerant HTML reader: blocks, their text, and the matching of two block trees."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field
from html import unescape

#: Elements whose text is never page text.
RAW = frozenset(("script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select", "button", "annotation", "annotation-xml"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
))
#: Elements of formulas. Each symbol is a word of its own, so that the parts of a fraction don't run together.
FORMULA = frozenset((
    "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms",
    "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
))
#: An element that opens closes an open one of these names; others end where their parent does.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset(("ul", "ol", "dl", "table", "body", "html", "article", "main", "section", "div", "nav"))

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A block element: its name, the words of its class, id and role, and text runs and blocks in page order.

    ``labels`` holds the words of each of these attributes on its own.
    """

    tag: str
    names: frozenset[str] = frozenset()
    content: list = field(default_factory=list)
    blocks: list = field(default_factory=list)
    linked: int = 0
    labels: dict[str, frozenset[str]] = field(default_factory=dict)

    @property
    def key(self) -> tuple[str, frozenset[str]]:
        return self.tag, self.names


def read(html: str | None) -> Block:
    """The block tree of a page. Unclosed, misnested and cut-off markup is read as browsers do, roughly."""
    html = html or ""
    root = Block("html")
    stack, at, links = [root], 0, 0

    def text(piece: str) -> None:
        if piece:
            stack[-1].content.append(unescape(piece) if "&" in piece else piece)
            if links:
                stack[-1].linked += len(piece)

    for_tag = _MARKUP.search
    while found := for_tag(html, at):
        text(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            stack[-1].content.append("\n")
        elif tag in FORMULA:
            stack[-1].content.append(" ")
        elif tag == "a":
            links = 0 if found[1] else 1
        elif tag in INLINE or tag in VOID or tag in ("html", "body"):
            continue
        elif found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    links = 0
                    break
                if tag not in SCOPES and stack[i].tag in SCOPES:
                    break
        else:
            closing = ("p", *CLOSES.get(tag, ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in closing:
                    del stack[i:]
                    break
                if stack[i].tag in SCOPES:
                    break
            labels = {m[1].lower(): frozenset(w.lower() for w in _PARTS.findall(m[2] or m[3] or m[4] or "")) for m in _NAMES.finditer(found[3])} if found[3] else {}
            block = Block(tag, frozenset().union(*labels.values()), labels=labels)
            stack[-1].content.append(block)
            stack[-1].blocks.append(block)
            stack.append(block)
            links = 0
    text(html[at:])
    return root


def own_text(block: Block) -> str:
    """The text directly in a block, with single spaces."""
    return " ".join(" ".join(x if isinstance(x, str) else " " for x in block.content).split()) if block.content else ""


def _kinds(root: Block, known: dict[tuple, int]) -> list[tuple[Block, int]]:
    """Every block under ``root`` with a number that equal trees share."""
    order, found = [root], {}
    for block in order:
        order += block.blocks
    for block in reversed(order):
        found[id(block)] = known.setdefault((block.key, *[found[id(x)] for x in block.blocks]), len(known))
    return [(block, found[id(block)]) for block in order]


def align(a: Block, b: Block) -> list[tuple[Block, Block]]:
    """Pairs of matching blocks by simple tree matching: as many as possible, in order, under matching parents."""
    sizes: dict[tuple[int, int], int] = {}
    kinds: dict[tuple, int] = {}
    kind = {id(block): n for root in (a, b) for block, n in _kinds(root, kinds)}
    # The calls below nest as deeply as the markup does.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(kind) + 1000))

    def table(x: list[Block], y: list[Block]) -> list[list[int]]:
        best = [[0] * (len(y) + 1)]
        for one in x:
            row, above = [0], best[-1]
            for j, other in enumerate(y):
                row.append(max(above[j + 1], row[j], above[j] + size(one, other)))
            best.append(row)
        return best

    def ends(x: list[Block], y: list[Block]) -> tuple[int, int]:
        """How many blocks equal each other in all that they hold, from the front and from the back; pairing them never costs a better match."""
        def same(p: Block, q: Block) -> bool:
            return kind[id(p)] == kind[id(q)]

        front, least = 0, min(len(x), len(y))
        while front < least and same(x[front], y[front]):
            front += 1
        back = 0
        while back < least - front and same(x[-1 - back], y[-1 - back]):
            back += 1
        return front, back

    weights: dict[int, int] = {}

    def weight(p: Block) -> int:
        """How many blocks there are in and with one."""
        n = kind[id(p)]
        if n not in weights:
            weights[n] = 1 + sum([weight(x) for x in p.blocks])
        return weights[n]

    def size(p: Block, q: Block) -> int:
        if p.key != q.key:
            return 0
        if not p.blocks or not q.blocks:
            return 1
        known = sizes.get((id(p), id(q)))
        if known is None:
            front, back = ends(p.blocks, q.blocks)
            known = 1 + sum(weight(p.blocks[i]) for i in (*range(front), *range(len(p.blocks) - back, len(p.blocks)))) + table(p.blocks[front : len(p.blocks) - back], q.blocks[front : len(q.blocks) - back])[-1][-1]
            sizes[id(p), id(q)] = known
        return known

    pairs, open_pairs = [], [(a, b)]
    while open_pairs:
        p, q = open_pairs.pop()
        pairs.append((p, q))
        x, y = p.blocks, q.blocks
        front, back = ends(x, y)
        open_pairs += [*zip(x[:front], y[:front], strict=True), *zip(x[len(x) - back :], y[len(y) - back :], strict=True)]
        x, y = x[front : len(x) - back], y[front : len(y) - back]
        best = table(x, y)
        i, j = len(x), len(y)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                open_pairs.append((x[i], y[j]))
    return pairs
