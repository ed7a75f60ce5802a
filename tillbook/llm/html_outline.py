"""Parse a web page into a balanced token sequence of block elements and the text between them.

A token's key is the hash of its path from the root, including each element's name, class and id,
so the same tag or text gets different keys in different contexts. Inline markup is merged into the
surrounding text.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q ruby s "
    "samp select small span strike strong sub sup svg time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer header dialog button select label svg".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role attribute that suggest boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""(?sx) <!-- .*? (?: --> | \Z ) | <[!?] [^>]*+ >?
      | < (/?) ([a-zA-Z][^\s/>]*+) ( (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?"""
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class TokenKind(IntEnum):
    """Token types. Kinds before ``END`` open an element, and ``FURNITURE`` is boilerplate text."""

    BOX = 0
    MAIN = 1
    ARTICLE = 2
    PARAGRAPH = 3
    TITLE = 4
    END = 5
    TEXT = 6
    FURNITURE = 7


class Token(NamedTuple):
    """An outline token. ``prose`` is the number of text characters outside links."""

    key: int
    kind: int
    prose: int = 0
    text: str = ""


ROOT_KEY = 0


def parse_outline(html: str) -> list[Token]:
    """Return the page's tokens wrapped in a root element, or an empty list if it has no text."""
    builder, position = _OutlineBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if name in ("br", "hr"):
            builder.add_text(" ")
        elif is_end_tag:
            builder.end(name)
        elif (
            name in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            continue
        elif name in RAW_TEXT_TAGS:
            end_match = re.compile(rf"(?i)</{name}[\s/>]").search(html, position)
            position = end_match.start() if end_match else len(html)
        else:
            builder.start(name, attributes)
    builder.add_text(html[position:])
    return builder.finish()


@dataclass(slots=True)
class _Region:
    """The content of a suspected boilerplate element.

    ``doubtful`` is true if the only evidence is a weak hint, such as a class, id or role label.
    """

    outer: "_Region | None" = None
    doubtful: bool = False
    has_landmark: bool = False
    prose: int = 0


class _OpenElement(NamedTuple):
    name: str
    key: int
    is_block: bool
    in_link: bool
    in_article: bool
    muted: bool
    region: _Region


class _OutlineBuilder:
    """Build the token sequence from a stack of open elements, auto-closing any unclosed tags."""

    def __init__(self):
        self._content = _Region()
        self._stack = [
            _OpenElement("", ROOT_KEY, True, False, False, False, self._content)
        ]
        self._blocks = self._stack.copy()
        self._n_open: Counter[str] = Counter()
        self._tokens = [Token(ROOT_KEY, TokenKind.BOX)]
        self._regions: dict[int, _Region] = {}
        self._pieces: list[str] = []
        self._prose = 0

    def add_text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if not current.muted:
            self._pieces.append(text := unescape(raw_text))
            self._prose += 0 if current.in_link else len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        is_block = name not in INLINE_TAGS and not self._in_control()
        if is_block:
            while (
                open_tag := self._blocks[-1].name
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(name, ()):
                self.end(open_tag)
        parent = self._stack[-1]
        signature, kind, is_boilerplate, has_boilerplate_hint = _classify_element(
            name, attributes, parent.in_article
        )
        in_link = parent.in_link or name == "a" and "href" in attributes.lower()
        self._n_open[name] += 1
        if not is_block:
            in_code = self._n_open["pre"] or self._n_open["code"]
            skip_text = (
                parent.muted or is_boilerplate or has_boilerplate_hint and not in_code
            )
            self._stack.append(
                _OpenElement(
                    name,
                    parent.key,
                    False,
                    in_link,
                    parent.in_article,
                    skip_text,
                    parent.region,
                )
            )
            return
        self._flush()
        region = (
            _Region(parent.region, doubtful=not is_boilerplate)
            if is_boilerplate or has_boilerplate_hint
            else parent.region
        )
        region.has_landmark |= kind in (TokenKind.TITLE, TokenKind.MAIN)
        key = xxh3_64_intdigest(signature, parent.key) >> 1
        in_article = parent.in_article or kind in (TokenKind.MAIN, TokenKind.ARTICLE)
        self._stack.append(
            _OpenElement(name, key, True, in_link, in_article, parent.muted, region)
        )
        self._blocks.append(self._stack[-1])
        self._tokens.append(Token(key, kind))

    def end(self, name: str) -> None:
        while self._n_open[name] and not (
            name in INLINE_TAGS and self._stack[-1].is_block
        ):
            if self._pop() == name:
                break

    def finish(self) -> list[Token]:
        """Close all open elements, mark boilerplate text and return the tokens.

        A hint such as ``with-sidebar`` is ignored if its element contains the title or the main
        element and has more prose than the unlabelled part of the page.
        """
        while self._stack:
            self._pop()
        for index, region in self._regions.items():
            is_wrapper = region.has_landmark and region.prose > self._content.prose
            while is_wrapper and region.doubtful:
                region = region.outer
            if region is not self._content:
                self._tokens[index] = Token(
                    self._tokens[index].key, TokenKind.FURNITURE
                )
        return self._tokens if self._regions else []

    def _in_control(self) -> bool:
        return self._stack[-1].muted and bool(
            self._n_open["svg"] or self._n_open["select"]
        )

    def _pop(self) -> str:
        element = self._stack.pop()
        self._n_open[element.name] -= 1
        if element.is_block:
            self._flush()
            self._blocks.pop()
            self._tokens.append(Token(~element.key, TokenKind.END))
        return element.name

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._blocks[-1]
            block.region.prose += 0 if block.name in HEADING_TAGS else self._prose
            self._regions[len(self._tokens)] = block.region
            key = xxh3_64_intdigest(text.encode(), ~block.key % 2**64) >> 1
            self._tokens.append(
                Token(key, TokenKind.TEXT, min(self._prose, len(text)), text)
            )
        self._pieces, self._prose = [], 0


@lru_cache(maxsize=1024)
def _classify_element(
    name: str, attributes: str, in_article: bool
) -> tuple[bytes, TokenKind, bool, bool]:
    """Return an element's signature, its kind, and flags for definite and hinted boilerplate."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in HEADING_TAGS:
        attrs.pop("id", None)  # A heading's id just repeats its text.
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = sorted({word.lower() for word in _LABEL_WORD_PATTERN.findall(labels)})
    kind = (
        TokenKind.TITLE
        if name == "h1"
        else TokenKind.PARAGRAPH if name in PARAGRAPH_TAGS else TokenKind.BOX
    )
    if "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articleBody":
        kind = TokenKind.ARTICLE
    elif "main" in (name, attrs.get("role")):
        kind = TokenKind.MAIN
    # A header inside an article contains its title, so it is not boilerplate.
    allowed = {"header"} if in_article else set()
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = is_hidden or name in BOILERPLATE_TAGS and name not in allowed
    has_boilerplate_hint = name == "form" or bool(
        BOILERPLATE_WORDS.intersection(words) - allowed
    )
    return " ".join([name, *words]).encode(), kind, is_boilerplate, has_boilerplate_hint
