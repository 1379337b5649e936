"""Parses HTML, including malformed markup, into a tree of containers and a list of text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
        |[!?][^>]*>?
        |(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_BREAK = re.compile(r"[\s_-]|(?<=[a-z])(?=[A-Z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by category.
_CONTAINER_TAGS = set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section table td ul".split()
)
_PARAGRAPH_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button dialog footer menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that commonly mark boilerplate around an article.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related share sidebar social sponsored".split()
)


@dataclass(slots=True, eq=False)
class Node:
    """A container element. ``path`` hashes its DOM position and is stable across a site's pages."""

    path: int
    parent: "Node | None"
    in_article: bool = False
    is_furniture: bool = False
    # Possible boilerplate: a form or a label such as "has-sidebar", which may also wrap the page.
    is_suspect: bool = False
    has_headline: bool = False
    n_characters: int = 0
    n_linked: int = 0
    style: list[str] = field(default_factory=list)
    n_children: dict[str, int] = field(default_factory=dict)


class Outline:
    """A parsed page, with ``nodes`` in pre-order and text ``blocks`` in document order."""

    def __init__(self, site: str, page: str):
        self._node = Node(xxhash.xxh3_64_intdigest(site.encode()), None)
        self.nodes: list[Node] = [self._node]
        self.blocks: list[tuple[Node, str]] = []
        self._text: list[str] = []
        # One entry per open element: (tag, enclosing node, preceding text if it is inline).
        self._stack: list[tuple[str, Node, list[str] | None]] = []
        self._n_open: Counter[str] = Counter()
        in_link = False
        parts = _MARKUP.split(
            _OVERLONG_REFERENCE.sub("\ufffd", page.removeprefix("\ufeff"))
        )
        self._text.append(html.unescape(parts[0]))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                in_link = (
                    not closing
                    if tag == "a"
                    else in_link and tag not in _CONTAINER_TAGS
                )
                self._end(tag) if closing else self._start(tag, attributes)
            if text:
                self._text.append(html.unescape(text))
                self._node.n_linked += len(self._text[-1].strip()) if in_link else 0
        while self._stack:
            self._pop()
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            self._end_block() if tag == "hr" else self._text.append(" " * (tag == "br"))
            return
        label, is_hidden, is_article = _parse_attributes(attributes)
        is_block = tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS
        names = label.lower().split()
        is_site_header = (
            tag == "header" or "header" in names
        ) and not self._node.in_article
        is_boilerplate = (
            is_hidden
            or is_site_header
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(names)
        )
        if is_block:
            if self._n_open["p"]:
                self._end("p")
            while self._stack and self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._end_block()
        elif not is_boilerplate:
            return
        parent, signature = self._node, f"{tag} {label}"
        self._stack.append((tag, parent, None if is_block else self._text))
        self._n_open[tag] += 1
        self._text = []
        parent.style.append(signature)
        if tag in _CONTAINER_TAGS or label or is_boilerplate:
            sibling_idx = parent.n_children[signature] = (
                parent.n_children.get(signature, 0) + 1
            )
            self._node = Node(
                xxhash.xxh3_64_intdigest(
                    f"{signature} {sibling_idx}".encode(), parent.path
                ),
                parent,
                in_article=parent.in_article
                or is_article
                or tag in ("article", "main"),
                is_furniture=is_boilerplate,
                is_suspect=tag == "form"
                or not _BOILERPLATE_KEYWORDS.isdisjoint(_tokenize_label(label)),
            )
            self.nodes.append(self._node)
        self._node.has_headline |= tag in ("h1", "main")

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _pop(self) -> str:
        self._end_block()
        tag, self._node, preceding_text = self._stack.pop()
        self._n_open[tag] -= 1
        self._text = preceding_text or []
        return tag

    def _end_block(self) -> None:
        if self._text:
            text, self._text = " ".join("".join(self._text).split()), []
            if text:
                self.blocks.append((self._node, text))
                self._node.n_characters += len(text)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label, whether it is hidden, and whether its role is article or main.

    The label joins the class, id and role. Digits are stripped because they vary between pages.
    """
    if not attributes:
        return "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    label = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    is_article = values.get("role", "").lower() in ("article", "main")
    return re.sub(r"\d", "", label), is_hidden, is_article


def _tokenize_label(label: str) -> list[str]:
    """Split names such as "comment-list" and "commentList" into lowercase words."""
    return [word.lower() for word in _WORD_BREAK.split(label)]
