"""A small tree of a web page, its repeated parts and its text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>|[^<]++|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BLOCK = PROSE | frozenset("""html body div section article main header footer aside nav ul ol li dl dt dd table thead
    tbody tfoot tr td th caption figure figcaption form fieldset hr address details summary""".split())
#: Start tags that end an open element of these kinds, up to the nearest of the listed containers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}} | {tag: {"p"} for tag in BLOCK - {"li", "dt", "dd", "tr", "td", "th"}}
HOLDERS = frozenset("html body div section article main header footer aside nav ul ol dl table td th form figure".split())

#: Elements that are never part of an article, and words in class, id or role that say the same.
APART = frozenset("head title nav footer aside form button select dialog menu object canvas".split())
APART_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner sponsored promo promotion nav navbar
    navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices notification popup modal
    overlay newsletter subscribe signup login share sharing social related recommended pagination pager toolbar widget
    search complementary contentinfo masthead""".split())
COMMENT_NAMES = frozenset("comment comments respond reply replies discussion disqus".split())


class Node:
    __slots__ = ("tag", "names", "parts", "apart")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.names, self.parts = tag, names, []
        #: Whether it is no part of an article.
        self.apart = tag in APART or not names.isdisjoint(APART_NAMES | COMMENT_NAMES)


def parse(html: str) -> Node:
    """The page's elements; tags left open are closed where a browser would."""
    root = Node("")
    path = [root]
    for match in TOKEN.finditer(html):
        token, tag = match[0], match[3]
        if tag is None:
            if token[0] != "<" or token == "<":
                path[-1].parts.append(unescape(token))
            continue
        tag = tag.lower()
        if match[2]:
            at = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if at:
                del path[at:]
            continue
        ended = ENDS.get(tag, ())
        for i in range(len(path) - 1, 0, -1) if ended else ():
            if path[i].tag in ended:
                del path[i:]
                break
            if path[i].tag in HOLDERS:
                break
        names = frozenset(w for found in NAMES.finditer(match[4]) for w in re.split(r"[^a-z0-9]+", "".join(
            x or "" for x in found.groups()).lower())) if match[4] and "=" in match[4] else frozenset()
        node = Node(tag, names)
        if tag == "header" and not any(x.tag in ("article", "main", "section") or "main" in x.names for x in path):
            node.apart = True  # the site's, not an article's
        path[-1].parts.append(node)
        if tag not in VOID and len(path) < 400:
            path.append(node)
    readmit(root)
    return root


def readmit(root: Node) -> None:
    """Take back elements set apart by a name only, such as ``no-sidebar``, that hold most of the text around them.

    Reader comments may well be longer than the article. An element named for them is taken
    back only if it also holds an article, a main part or a first-level heading.
    """
    sizes: dict[int, int] = {}
    named: list[tuple[Node, Node]] = []

    def weigh(node: Node, around: Node) -> tuple[int, bool]:
        """Length of the text below, without reader comments, and whether it has a title."""
        size, titled = 0, False
        for part in node.parts:
            if not isinstance(part, Node):
                size += len(part.strip())
            elif part.tag not in APART and not (part.tag == "header" and part.apart):
                own, has_title = weigh(part, part if part.tag in ("article", "main") else around)
                if has_title or part.names.isdisjoint(COMMENT_NAMES):
                    size, titled = size + own, titled or has_title or part.tag in ("article", "main", "h1")
                    if part.apart:
                        named.append((part, around))
        sizes[id(node)] = size
        return size, titled

    weigh(root, root)
    for node, around in named:
        if 2 * sizes[id(node)] > sizes[id(around)]:
            node.apart = False


def articles(root: Node) -> list[Node]:
    """The page's article elements (or main parts) in order; without any, the whole page."""
    for wanted in ("article", "main"):
        found, open_ = [], [root]
        while open_:
            node = open_.pop()
            if node.tag == wanted or wanted == "main" and "main" in node.names:
                found.append(node)
            elif not node.apart:
                open_ += [x for x in reversed(node.parts) if isinstance(x, Node)]
        if found:
            return found
    return [root]


def block_hashes(root: Node) -> dict[int, int]:
    """Hash of every block element below ``root`` by its id(), from its tags and words.

    Inline elements have none: a word set in bold is text, however often it recurs. What is
    set apart is passed over, as it is never text, and so are blocks without words.
    """
    hashes: dict[int, int] = {}

    def walk(node: Node) -> bytes:
        state, filled = blake2b(node.tag.encode(), digest_size=8), False
        for part in node.parts:
            if not isinstance(part, Node):
                own = " ".join(part.split()).encode("utf-8", "replace")
            elif part.apart:
                continue
            else:
                own = walk(part)
            filled |= bool(own)
            state.update(own + b"\0")
        if not filled:
            return b""
        if node.tag in BLOCK:
            hashes[id(node)] = int.from_bytes(state.digest(), "little", signed=True)
        return state.digest()

    walk(root)
    return hashes


def drop_blocks(root: Node, template: set[int]) -> None:
    """Replace the blocks with these hashes by empty ones, which still separate what is around them."""
    hashes, open_ = block_hashes(root), [root]
    while open_:
        node = open_.pop()
        node.parts = [Node("div") if isinstance(x, Node) and hashes.get(id(x)) in template else x for x in node.parts]
        open_ += [x for x in node.parts if isinstance(x, Node)]


def blocks(top: Node) -> Iterator[str]:
    """Texts of the blocks below ``top`` in page order, without what is set apart."""
    line: list[str] = []

    def walk(node: Node) -> Iterator[str]:
        for part in node.parts:
            if not isinstance(part, Node):
                line.append(part)
            elif part.tag == "br":
                line.append(" ")
            elif not part.apart:
                if part.tag in BLOCK:
                    yield from flush()
                yield from walk(part)
                if part.tag in BLOCK:
                    yield from flush()

    def flush() -> Iterator[str]:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            yield text

    yield from walk(top)
    yield from flush()


def page_text(root: Node) -> str:
    """The text of the page's articles, one block a line."""
    return "\n".join(line for top in articles(root) for line in blocks(top))
