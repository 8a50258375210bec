"""Single-pass parsing of an HTML page into text blocks and their containers.

Malformed markup is tolerated: end tags may be missing or unmatched, and the page may be truncated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, an element whose content is not page text, a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBERED_TOKEN_PATTERN = re.compile(r"[^\W_]*\d[^\W_]*")
# Modifier classes such as has-sidebar, tag-social or comments-open don't say what an element is.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\A(?:category|has|no|tag|with)[-_]|[-_](?:closed|enabled|open)\Z"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_CONTAINER_TAGS = frozenset(
    "article body center div dl main ol section table td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote br caption dd details dt figcaption figure hr li p pre "
    "summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer
    header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share side sidebar signup social sponsor sponsored subscribe teaser topbar
    widget
    """.split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}

_PATH_STEPS = 8
_MAX_STEP_CHARS = 100
# Score multipliers for propagation to a parent and for containers inside boilerplate.
_INHERITED, _IN_FURNITURE = 0.7, 0.05
_ARTICLE_BONUS = 2.2
_HEADLINE_BONUS = 1.8
_NAME_BONUS = 1.25
_MAX_LINK_DENSITY = 0.8


@dataclass(eq=False)
class Container:
    """An HTML element that may contain an article.

    ``path`` holds the normalised tags and classes leading to the element, and ``label`` its exact
    ones. ``is_furniture`` flags boilerplate. If ``is_part`` is set, the element belongs to a larger
    text and its prose score propagates to its parent in full. ``listed_chars`` counts the
    characters in link lists, whether the element itself or its descendants.
    """

    parent: Container | None
    path: tuple[str, ...]
    label: str = ""
    is_furniture: bool = False
    is_part: bool = False
    is_link_list: bool = False
    bonus: float = 1.0
    discount: float = 1.0
    prose: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    listed_chars: int = 0

    @property
    def score(self) -> float:
        """Content score based on non-link text, with deeply nested text weighted less.

        A link list may be a menu, so it scores zero unless it is marked as content.
        """
        may_be_menu = self.is_link_list and self.bonus == 1
        return 0 if may_be_menu else self.prose * self.bonus * self.discount

    @property
    def merit(self) -> tuple[float, float]:
        """Ranking key: the score, then the weighted link list length as a tie-breaker."""
        return self.score, self.listed_chars * self.bonus * self.discount

    @property
    def is_whole_page(self) -> bool:
        """Whether this is the body element or the document root."""
        return self.parent is None or self.label.startswith("body")


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's CSS-style label, its class/role/id keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = sorted(
        filterfalse(_MODIFIER_CLASS_PATTERN.search, values.get("class", "").split())
    )
    element_id = values.get("id", "")
    label = ".".join([tag, *classes]) + (element_id and f"#{element_id}")
    descriptors = [*classes, values.get("role", "")]
    # A heading id such as related-work is only a slug of the heading text.
    if tag not in _HEADING_TAGS or element_id.isalpha():
        descriptors.append(element_id)
    keywords = set(map(str.lower, _NAME_PART_PATTERN.findall(" ".join(descriptors))))
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    return label[:_MAX_STEP_CHARS], keywords, is_hidden


class Outline:
    """A page's containers, parents before children, and its text blocks in document order."""

    def __init__(self, html: str):
        self.containers = [Container(None, ())]
        self.blocks: list[tuple[Container, str]] = []
        self._open: list[tuple[str, Container]] = [("", self.containers[0])]
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link = False

        tokens = ["", "", "", "", *_MARKUP_PATTERN.split(html)]
        for is_end_tag, tag, attributes, text in zip(
            *(tokens[i::5] for i in range(1, 5))
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._texts.append(unescape(text))
                if self._in_link:
                    self._open[-1][1].link_chars += len(self._texts[-1].strip())
        self._end_block()
        self._add_up()
        candidates = (
            node
            for node in self.containers
            if not node.is_furniture and any(node.merit)
        )
        self._ranked = sorted(candidates, key=lambda node: node.merit, reverse=True)

    def _start(self, tag: str, attributes: str) -> None:
        container = self._open[-1][1]
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            container.links += self._in_link
            return
        is_container = tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS
        if is_container or tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._end("p")
            if tag in ("li", "td") and self._open[-1][0] == tag:
                self._end(tag)
            container = self._open[-1][1]
        if tag == "h1" and not container.is_whole_page:
            container.bonus = max(container.bonus, _HEADLINE_BONUS)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        if is_container or attributes and tag != "html":
            container = self._child(container, tag, attributes, is_container)
        self._open.append((tag, container))
        self._depths[tag] += 1

    def _furniture_marks(self, tag: str, keywords: set[str]) -> set[str]:
        """Return the tag and keywords that mark an element as boilerplate in the current context."""
        markers = {tag} & _BOILERPLATE_TAGS
        # In a code block, a class such as comment is only used for syntax highlighting.
        if tag != "span" or not (self._depths["pre"] or self._depths["code"]):
            markers |= keywords & _BOILERPLATE_NAMES
        # An article's own header contains its headline, so it is not boilerplate.
        if self._depths["article"] or keywords & _ARTICLE_NAMES:
            markers.discard("header")
        return markers

    def _child(
        self, parent: Container, tag: str, attributes: str, is_container: bool
    ) -> Container:
        """Create a child for a container tag or any boilerplate element; otherwise return ``parent``."""
        label, keywords, is_hidden = (
            _describe_element(tag, attributes) if attributes else (tag, set(), False)
        )
        markers = self._furniture_marks(tag, keywords)
        is_boilerplate = is_hidden or bool(markers) and tag not in ("body", "main")
        if not (is_container or is_boilerplate):
            return parent
        # Replace numbered tokens with a wildcard so that post-17 and post-18 share a path step.
        path = (*parent.path, _NUMBERED_TOKEN_PATTERN.sub("*", label))[-_PATH_STEPS:]
        is_plain_section = (
            tag == "section" and "." not in label and not parent.is_whole_page
        )
        is_part = self._depths["article"] > 0 or is_plain_section
        child = Container(parent, path, label, is_boilerplate, is_part)
        # A boilerplate class or a form may wrap the whole page. The other markers are conclusive,
        # unless a nested article indicates a missing end tag.
        is_conclusive = is_hidden or tag in markers and tag != "form"
        element_discount = (
            0 if is_conclusive else _IN_FURNITURE if is_boilerplate else 1
        )
        child.discount = parent.discount * element_discount
        if tag in ("article", "main"):
            child.discount = child.discount or _IN_FURNITURE**2
        if tag == "article":
            child.bonus = _ARTICLE_BONUS
        elif tag == "main" or keywords & _CONTENT_NAMES:
            child.bonus = _NAME_BONUS
        self._end_block()
        self.containers.append(child)
        return child

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._depths.get(tag) and closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
                self._in_link = False
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                container = self._open[-1][1]
                container.chars += len(text)
                self.blocks.append((container, text))
            self._texts.clear()

    def _add_up(self) -> None:
        """Propagate scores bottom-up. Link lists do not contribute to their ancestors' scores."""
        for container in self.containers:
            container.prose = max(
                container.chars - container.link_chars, container.chars / 100
            )
        for container in reversed(self.containers[1:]):
            if container.is_furniture:
                continue
            parent = container.parent
            if (
                container.links > 1
                and container.link_chars > _MAX_LINK_DENSITY * container.chars
            ):
                container.is_link_list = True
                container.listed_chars += container.chars
            else:
                parent.prose += container.prose * (
                    1 if container.is_part else _INHERITED
                )
                parent.chars += container.chars
                parent.link_chars += container.link_chars
                parent.links += container.links
            parent.listed_chars += container.listed_chars

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if none scores above zero."""
        return (
            ">".join(self._ranked[0].path)
            if self._ranked and self._ranked[0].score
            else None
        )

    def text_at(self, paths: Sequence[str | None]) -> str:
        """Return the non-boilerplate text at the first of ``paths`` that has any.

        If several containers match, the top-ranked one is used, along with any that share its
        class-based label. Link lists are kept. If no path has text, falls back to the page's
        top-ranked container.
        """
        matches = [
            node
            for path in paths
            for node in self._ranked
            if ">".join(node.path) == path
        ]
        matches = matches or self._ranked
        if not matches:
            return ""
        best = matches[0]
        same_label = {
            node
            for node in matches
            if (node.path, node.label) == (best.path, best.label)
        }
        selected = same_label if "." in best.label else {best}
        for node in self.containers:
            if node.parent in selected and not node.is_furniture:
                selected.add(node)
        return " ".join(
            text for container, text in self.blocks if container in selected
        )
