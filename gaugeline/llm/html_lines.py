"""Extract the visible lines of a web page and classify each from its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by behaviour.
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_VOID_TAGS = _name_set("area base br col embed hr img input link meta source track wbr")
_PROSE_TAGS = _name_set("article blockquote h1 h2 h3 h4 h5 h6 p pre")
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form header menu nav select svg template"
)
_OPTIONAL_END_TAGS = _name_set("dd dt li option td th tr")
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "address aside body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hr li main menu nav ol section summary table td th tr ul"
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsored subscribe"
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
# Modifier classes such as has-sidebar describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")


class Line(NamedTuple):
    """The text of a block, with whitespace collapsed and character references decoded.

    ``furniture`` is true if the markup identifies the line as boilerplate, and ``prose`` if it
    identifies it as a paragraph or heading of the article. Many lines have neither flag set.
    """

    text: str
    furniture: bool
    prose: bool


class _Element(NamedTuple):
    name: str
    furniture: bool = False
    in_article: bool = False
    prose: bool = False

    def child(self, tag: str, attribute_text: str) -> "_Element":
        is_boilerplate = self.furniture and tag != "main"
        is_boilerplate |= tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self.in_article
        )
        is_article = tag in ("article", "main")
        if attribute_text and tag not in ("html", "body", "main"):
            pairs = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
            attributes = {key: value.strip("\"'") for key, value in pairs}
            identifiers = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            )
            words = (
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers))
                if identifiers
                else ()
            )
            is_boilerplate |= (
                "hidden" in attributes or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            )
            is_boilerplate |= "display:none" in attributes.get("style", "").replace(
                " ", ""
            )
            is_article |= attributes.get("role") in ("article", "main")
        is_prose = tag in _PROSE_TAGS if tag in _BLOCK_TAGS else self.prose
        return _Element(tag, is_boilerplate, self.in_article or is_article, is_prose)


def extract_lines(html: str) -> list[Line]:
    """Return the page's lines in order, tolerating unclosed and unmatched tags as browsers do.

    If the page marks up its article, every line outside it is flagged as boilerplate.
    """
    stack, depth = [_Element("")], Counter()
    blocks: list[tuple[_Element, list[str]]] = []
    pos, at_block_start = 0, True

    def close_tag(tag: str) -> None:
        target_depth = depth[tag] - 1
        while depth[tag] > target_depth >= 0:
            depth[stack.pop().name] -= 1

    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        text, current = html[pos : markup.start() if markup else None], stack[-1]
        if at_block_start and text.strip():
            blocks.append((current, []))
            at_block_start = False
        if text and not at_block_start:
            if blocks[-1][0].furniture and not current.furniture:
                blocks.append((current, []))
            if blocks[-1][0].furniture == current.furniture:
                blocks[-1][1].append(unescape(text))
        if not markup:
            break
        pos, tag = markup.end(), (markup[2] or "").lower()
        at_block_start |= tag in _BLOCK_TAGS
        if tag == "br" and not at_block_start:
            blocks[-1][1].append(" ")
        elif markup[1]:
            close_tag(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and markup[3].endswith("/"))
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _OPTIONAL_END_TAGS and stack[-1].name == tag:
                close_tag(tag)
            stack.append(stack[-1].child(tag, markup[3]))
            depth[tag] += 1

    texts = [
        (element, text)
        for element, parts in blocks
        if (text := " ".join("".join(parts).split()))
    ]
    has_article = any(
        element.in_article and not element.furniture for element, _ in texts
    )
    return [
        Line(
            text,
            furniture=element.furniture or (has_article and not element.in_article),
            prose=element.in_article and element.prose,
        )
        for element, text in texts
    ]
