"""Parse HTML to find elements and extract their text. Runs on executors, one page at a time."""

import html
import re
from collections.abc import Iterator

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches a comment, script, style, or tag with its attributes. A text-only element is a single token.
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|script\b.*?(?:</script\s*>|\Z)|style\b.*?(?:</style\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?(?:([^<]*+)</\1>)?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Elements with optional end tags: tag -> (open siblings it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Element:
    """An HTML element whose children are elements and raw text nodes."""

    def __init__(self, tag: str, attributes: str, children: list["Element | str"]):
        self.tag = tag
        self.attributes = attributes
        self.children = children

    def attribute(self, name: str) -> str:
        """Return the value of an attribute, or '' if it is missing."""
        for attr_name, *value_groups in _ATTRIBUTE.findall(self.attributes):
            if attr_name.lower() == name:
                return "".join(value_groups)
        return ""

    def find_all(
        self, *tags: str, element_id: str = "", css_class: str = ""
    ) -> Iterator["Element"]:
        """Yield the outermost matching descendants in document order."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if (
                (not tags or node.tag in tags)
                and (
                    not element_id
                    or element_id in node.attributes
                    and node.attribute("id") == element_id
                )
                and (
                    not css_class
                    or css_class in node.attributes
                    and css_class in node.attribute("class").split()
                )
            ):
                yield node
            else:
                stack += node.children[::-1]

    def text(self) -> str:
        """Return the text content with tags removed, entities decoded and surrounding whitespace trimmed."""
        fragments, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(_unescape_html(node))
            else:
                stack += node.children[::-1]
        return "".join(fragments).strip()


def parse(page: str) -> Element:
    """Parse a page into an element tree, ignoring comments, scripts, styles and unmatched end tags."""
    leading_text, *tokens = _TOKEN.split(page)
    open_elements = [Element("", "", [leading_text])]
    for tag, attributes, inner_text, tail_text in zip(
        tokens[::4], tokens[1::4], tokens[2::4], tokens[3::4]
    ):
        tag = tag and tag.lower()
        if tag and tag[0] == "/":
            _close_elements(open_elements, (tag[1:],), ())
        elif tag:
            if tag in _IMPLIED_END_TAGS:
                _close_elements(open_elements, *_IMPLIED_END_TAGS[tag])
            element = Element(tag, attributes, [])
            open_elements[-1].children.append(element)
            if inner_text is not None:
                element.children.append(inner_text)
            elif tag not in _VOID_TAGS:
                open_elements.append(element)
        if tail_text:
            open_elements[-1].children.append(tail_text)
    return open_elements[0]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer string conversion limit.
        return text


def _close_elements(open_elements: list[Element], tags, boundary_tags) -> None:
    for depth in range(len(open_elements) - 1, 0, -1):
        tag = open_elements[depth].tag
        if tag in tags:
            del open_elements[depth:]
        if tag in tags or tag in boundary_tags:
            return
