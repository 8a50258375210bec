"""Selecting elements and text from HTML with built-in expressions.

``mark_tags`` reads a page once and settles what is a tag. The other functions work on its
result, called markup, where a ``>`` in an attribute or a ``<p>`` in a script can't mislead them.
An element is the markup from its opening tag up to, but not including, its closing tag.

    page = html.mark_tags("html")
    title = html.text(html.first(page, Selector("h2", classes=("headline",)), Selector("a")))
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from textwarden.functions.entities import decode_entities
from textwarden.functions.evaluation import bind

# In markup, the control characters 1 and 2 replace the angle brackets of real tags.
_START, _END = "\x01", "\x02"
_TAG_PATTERN = r"\x01[^\x02]*\x02"
_NAME_END_PATTERN = r"(?=[\s/\x02])"

_TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?+)*+"""
_HTML_TOKEN_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"  # a comment
    rf"|(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}>.*?(?:</\1\s*>|\z)"  # a script or style, whole
    rf"|(/?[a-z]{_TAG_BODY_PATTERN})>"  # a tag: the only token whose inside is kept
    r"|[!?][^>]*+>?"  # a doctype or processing instruction
    r"|/?[a-z].*+)"  # a tag that the end of the page cuts off
)
_ATTRIBUTE_PATTERN = (
    r"""[\s/]*+[^\s=/\x02]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s\x02]*+))?+"""
)

# HTML elements that have no closing tag.
_VOID_TAG_PATTERN = (
    "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
)
_SELF_CLOSING_PATTERN = r"""(?:[^\x02]*[\s"']|[\w:-]+)/\x02"""
_PAIRED_TAG_PATTERN = rf"\x01(?!\x02|/?(?i:{_VOID_TAG_PATTERN}){_NAME_END_PATTERN}|{_SELF_CLOSING_PATTERN})"

# HTML elements that can't hold one of their own kind, so that the next closing tag ends them.
_NON_NESTING_TAGS = {
    "a",
    "footer",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "header",
    "p",
    "title",
}
# More than twice any position in an array.
_DEPTH_MULTIPLIER = 2**32


def _skip_to_attribute_pattern(name: str) -> str:
    wanted = rf"[\s/]*+(?i:{re.escape(name)})(?=[\s=/\x02])"
    return rf"(?:(?!{wanted}){_ATTRIBUTE_PATTERN})*+{wanted}"


@dataclass(frozen=True)
class Selector:
    """Elements by tag name, classes and exact attribute values, as CSS understands them."""

    tag: str
    classes: tuple[str, ...] = ()
    attributes: Mapping[str, str] = field(default_factory=dict)

    @property
    def opening_tag(self) -> str:
        """A regular expression for the opening tags of these elements in markup."""
        conditions = [
            (
                "class",
                rf""""(?:[^"]*\s)?{name}[\s"]|'(?:[^']*\s)?{name}[\s']|{name}[\s\x02]""",
            )
            for name in map(re.escape, self.classes)
        ]
        for name, value in self.attributes.items():
            literal = re.escape(value)
            unquoted = "" if " " in value else rf"|{literal}[\s\x02]"
            conditions.append((name, f""""{literal}"|'{literal}'{unquoted}"""))
        checks = "".join(
            rf"(?={_skip_to_attribute_pattern(name)}\s*=\s*(?:{values}))"
            for name, values in conditions
        )
        return rf"\x01(?i:{self.tag}){_NAME_END_PATTERN}{checks}[^\x02]*\x02"


def mark_tags(page: Column | str) -> Column:
    """The markup of a page. Comments, scripts and styles become nameless, empty tags."""
    page = escaped = F.col(page) if isinstance(page, str) else page
    for marker in (_START, _END):
        escaped = F.replace(escaped, F.lit(marker), F.lit(f"&#{ord(marker)};"))
    # Looking for the markers is several times cheaper than replacing none.
    plain = F.when(page.contains(_START) | page.contains(_END), escaped).otherwise(page)
    return F.regexp_replace(plain, _HTML_TOKEN_PATTERN, f"{_START}$2{_END}")


def unmark_tags(markup: Column) -> Column:
    """Markup as HTML again, without the comments, scripts and styles that it has lost."""
    for marker, bracket in {_START + _END: "", _START: "<", _END: ">"}.items():
        markup = F.replace(markup, F.lit(marker), F.lit(bracket))
    return markup


def _skip_to_tag_pattern(tag: str) -> str:
    return rf"(?:[^\x01]+|(?!{tag})\x01)*+"


def _split_before_tag(markup: Column, tag: str) -> Column:
    """The markup from its first tag on, cut before each tag that fits the expression ``tag``."""
    # Unlike ``split``, this compiles its expression once per task, not once per row.
    return F.regexp_extract_all(markup, F.lit(rf"\x01{_skip_to_tag_pattern(tag)}"), 0)


def _find_indices(pieces: Column, test: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(pieces, lambda piece, index: F.when(test(piece), index))
    )


def _is_closing_tag(piece: Column) -> Column:
    return piece.startswith(f"{_START}/")


def _concat_range(pieces: Column, start: Column, end: Column) -> Column:
    """The pieces from ``start`` up to ``end``. ``slice`` would copy all of them on every call."""
    between = F.transform(F.sequence(start, end - 1), lambda at: F.get(pieces, at))
    return F.when(start < end, F.array_join(between, "")).otherwise("")


def _sort_by_depth(pieces: Column) -> Column:
    """Each piece as ``level * _LEVEL + position``, sorted: a closing tag follows its opening one.

    How many tags of its own kind precede a tag tells how many of the other kind do.
    """
    opening = _find_indices(pieces, lambda piece: ~_is_closing_tag(piece))
    closing = _find_indices(pieces, _is_closing_tag)
    return F.sort_array(
        F.concat(
            F.transform(
                opening, lambda at, nth: (2 * nth - at) * _DEPTH_MULTIPLIER + at
            ),
            F.transform(
                closing, lambda at, nth: (at - 2 * nth - 1) * _DEPTH_MULTIPLIER + at
            ),
        )
    )


def _inner_markup(element: Column) -> Column:
    return F.substr(element, F.instr(element, _END) + 1)


def elements(markup: Column, selector: Selector) -> Column:
    """All selected elements, in page order.

    An unclosed paragraph or link runs on to the next closing tag of its kind, so no text appears
    twice; with no such tag left it gives nothing.
    """
    name = rf"(?i:{selector.tag}){_NAME_END_PATTERN}"
    opening = selector.opening_tag
    if selector.tag in _NON_NESTING_TAGS:
        up_to_closing = _skip_to_tag_pattern(rf"\x01/{name}")
        # Cutting off what follows the last closing tag keeps the search linear.
        closed = F.regexp_extract(markup, rf"(?s)\A.*\x01/{name}.", 0)
        return F.regexp_extract_all(closed, F.lit(opening + up_to_closing), 0)

    def selected(pieces: Column) -> Column:
        def element(key: Column, following: Column) -> Column:
            start = F.pmod(key, _DEPTH_MULTIPLIER).cast("int")
            # An unclosed element is followed by another level or by nothing, and runs to the end.
            end = F.least(start + following - key, F.size(pieces)).cast("int")
            found = F.struct(
                start.alias("start"), _concat_range(pieces, start, end).alias("markup")
            )
            return F.when(F.get(pieces, start).rlike(rf"\A{opening}"), found)

        found = bind(
            _sort_by_depth(pieces),
            lambda keys: F.transform(
                keys, lambda key, nth: element(key, F.get(keys, nth + 1))
            ),
        )
        return F.sort_array(F.array_compact(found))["markup"]

    return bind(_split_before_tag(markup, rf"\x01/?{name}"), selected)


def first(markup: Column, *path: Selector) -> Column:
    """The first element of the last selector that lies inside those before it; null if none."""
    for ancestor in path[:-1]:
        markup = F.array_join(
            F.transform(elements(markup, ancestor), _inner_markup), ""
        )
    return F.get(elements(markup, path[-1]), 0)


def find_first_tag(markup: Column, selector: Selector) -> Column:
    """Only the opening tag of the first selected element, which is cheaper; null if none."""
    return F.regexp_substr(markup, F.lit(selector.opening_tag))


def attribute(element: Column, name: str) -> Column:
    """The decoded value of an element's attribute; null if it has none of that name."""
    value = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s\x02]*))?"""
    pattern = rf"\A\x01[^\s/\x02]++{_skip_to_attribute_pattern(name)}{value}"
    found = F.get(F.regexp_extract_all(element, F.lit(pattern), 1), 0)
    return decode_entities(found, bare_names=False)


def text(markup: Column) -> Column:
    """The characters of markup without its tags, entities decoded and white space kept."""
    return decode_entities(F.regexp_replace(markup, _TAG_PATTERN, ""))


def find_paragraphs(markup: Column) -> Column:
    """All ``p`` elements."""
    return elements(markup, Selector("p"))


def join_text_lines(selected: Column) -> Column:
    """The text of each of a list of elements, followed by a newline."""
    return text(F.array_join(F.array_append(selected, ""), "\n"))


def join_child_text_lines(element: Column) -> Column:
    """The text of each child node of an element, bare text included, followed by a newline."""

    def end_nodes(pieces: Column, outermost: Column) -> Column:
        def up_to_next(start: Column, end: Column) -> Column:
            ended = F.regexp_replace(
                F.get(pieces, start), rf"{_TAG_PATTERN}|[^\x01]+", "$0\n"
            )
            return F.concat(ended, _concat_range(pieces, start + 1, end))

        starts = F.array_prepend(outermost, 0)
        ends = F.array_append(outermost, F.size(pieces))
        return F.zip_with(starts, ends, up_to_next)

    def with_newlines(pieces: Column) -> Column:
        # A closing tag ends a child if exactly half of the inner tags up to it are closing ones.
        outermost = F.filter(
            _find_indices(pieces, _is_closing_tag), lambda at, nth: at == nth * 2 + 2
        )
        return F.array_join(bind(outermost, lambda it: end_nodes(pieces, it)), "")

    with_own_tag = text(
        bind(_split_before_tag(element, _PAIRED_TAG_PATTERN), with_newlines)
    )
    return F.substr(with_own_tag, F.lit(2))
