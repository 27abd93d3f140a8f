"""Split a web page into text blocks, each with its root-to-leaf tag path."""

import re
from html import unescape
from itertools import count
from typing import NamedTuple

# Elements nested deeper than this share their ancestor's path, similar to a browser's depth limit.
MAX_DEPTH = 128

# Markup hints for a path: boilerplate, no hint, text below a main heading, or article content.
FURNITURE, UNMARKED, HEADED, ARTICLE = -1, 0, 1, 2

# Inline elements, void elements, and elements whose content is skipped because it is not page text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"

# Elements that contain prose, as opposed to layout elements.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union(
    "p ul ol li dl dt dd pre blockquote figure figcaption".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags, and keywords in class, id and role attributes, that usually indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead "
    "footer contentinfo copyright sidebar complementary widget related share social "
    "notice cookie cookies consent alert popup modal newsletter subscribe hidden "
    "comment comments reply replies".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | ({_SKIPPED_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
    | [!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Path(NamedTuple):
    """A block's location in the DOM as three tag paths, plus the ``hint`` derived from the markup.

    ``container`` is the nearest layout element. ``scope`` is the enclosing ``article`` element,
    or the container if there is none.
    """

    path: str
    container: str
    scope: str
    hint: int


class Block(NamedTuple):
    """The text between two block-level tags, with ``link_chars`` characters of link text.

    Blocks with the same ``box`` belong to the same layout element instance.
    """

    place: Path
    box: int
    text: str
    link_chars: int


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _ParserState()
    parts = _MARKUP_PATTERN.split(html)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Track the stack of open elements and the text buffered since the last block-level tag."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._names = [""]
        self._places = [Path("/", "/", "/", UNMARKED)]
        self._boxes = [0]
        self._box_numbers = count(1)
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        text = unescape(text)
        self._texts.append(text)
        if self._in_link:
            self._link_chars += len(text)

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            box = self._boxes[-2:][0]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._places[-1], box, text, link_chars))
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            self._texts.append(" ")
        else:
            self.end_block()
            while self._names[-1] == "p" or self._names[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                del self._names[-1], self._places[-1], self._boxes[-1]
            if tag == "h1" and self._places[-1].hint == UNMARKED:
                self._places[-1] = self._places[-1]._replace(hint=HEADED)
            if len(self._names) <= MAX_DEPTH:
                self._places.append(self._descend(tag, attributes))
                self._boxes.append(
                    self._boxes[-1] if tag in _PROSE_TAGS else next(self._box_numbers)
                )
                self._names.append(tag)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if tag in self._names:
                depth = len(self._names) - 1 - self._names[::-1].index(tag)
                del self._names[depth:], self._places[depth:], self._boxes[depth:]
                self._in_link = False

    def _descend(self, tag: str, attributes: str) -> Path:
        parent = self._places[-1]
        keywords = _extract_attribute_keywords(attributes) if attributes else []
        path = f"{parent.path}{'.'.join([tag[:20], *keywords[:3]])}/"
        hint = parent.hint
        if tag in _HEADING_TAGS and self._names[-2:] == ["article", "header"]:
            hint = self._places[-2].hint
        elif tag == "main":
            hint = ARTICLE
        elif tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
            hint = FURNITURE
        elif tag == "article" and hint != FURNITURE:
            hint = ARTICLE
        container = parent.container if tag in _PROSE_TAGS else path
        return Path(
            path,
            container,
            parent.scope if "article" in self._names else container,
            hint,
        )


def _extract_attribute_keywords(attributes: str) -> list[str]:
    """Return the keywords in an element's class, id and role, plus "hidden" if it is hidden."""
    keywords = []
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role"):
            tokens = re.findall(
                "[A-Z]?[a-z]{1,20}|[A-Z]{2,20}", _LAYOUT_MODIFIER_PATTERN.sub("", value)
            )
            keywords += map(str.lower, tokens)
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            keywords.append("hidden")
    return keywords
