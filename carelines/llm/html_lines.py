"""Extract lines of text from HTML and classify each as content or boilerplate based on its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>
             .*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WHITESPACE_RE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")

# Block-level elements, which start a new line: prose, site boilerplate and generic containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html main ol section summary table tbody "
    "tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that suggest boilerplate, unless the name is just a modifier such as "has-sidebar".
# A hint is high-confidence only if all its other words are layout terms: "ad-slot", but not "search-algorithms".
_AD_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _AD_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies search "
    "share sidebar social subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container content inner item left links list main page panel posts reader right "
    "section site slot top user widget wrap wrapper".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Inline void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)

# Outside article prose, a line whose link density exceeds this threshold is treated as navigation.
_MAX_LINK_DENSITY = 0.7


class Role(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Line(NamedTuple):
    """A classified line of text. `slot` names its page layout region if the markup suggests it is boilerplate."""

    text: str
    role: Role
    slot: str | None


@dataclass(eq=False)
class _BoilerplateCandidate:
    """An element whose name suggests boilerplate. `sure` marks a high-confidence hint."""

    name: str
    sure: bool


class _Element(NamedTuple):
    """A block element with the context it inherits from its ancestors.

    `furniture` is the tag that marks it as boilerplate; `suspect` is the innermost element whose class, id or role
    suggests boilerplate.
    """

    name: str
    furniture: str | None = None
    suspect: _BoilerplateCandidate | None = None
    in_main: bool = False
    in_article: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the text of each block in a page, with character references decoded and whitespace collapsed.

    A line is FURNITURE (boilerplate) if its markup is unambiguous, if it is mostly links, or if it is outside the main
    element or outside articles that contain most of the page's text. Prose in such articles is ARTICLE. All other
    lines are UNMARKED, including those under a low-confidence hint. Hidden inline elements and inline ads are dropped.
    Malformed markup never raises: unmatched end tags are ignored and unclosed elements are closed with their parent.
    """
    parser = _BlockParser()
    position = 0
    for tag in _MARKUP_RE.finditer(html):
        parser.text(html[position : tag.start()])
        position = tag.end()
        if tag["slash"]:
            parser.end(tag["name"].lower())
        elif tag["name"]:
            parser.start(tag["name"].lower(), tag["attributes"])
    parser.text(html[position:])
    parser.break_line()

    wrapper = _find_content_wrapper(parser.lines)

    def get_boilerplate_candidate(element: _Element) -> _BoilerplateCandidate | None:
        return None if element.suspect is wrapper else element.suspect

    def may_be_content(element: _Element) -> bool:
        return not element.furniture and not (
            get_boilerplate_candidate(element) and element.suspect.sure
        )

    content_lines = [line for line in parser.lines if may_be_content(line[1])]
    has_main = any(element.in_main for _, element, _ in content_lines)
    char_counts: Counter = Counter()
    for text, element, mostly_links in content_lines:
        if element.in_article or (
            element.in_main == has_main
            and not mostly_links
            and not get_boilerplate_candidate(element)
        ):
            char_counts[element.in_article] += len(text)
    has_article = char_counts[True] >= max(char_counts[False], 1)

    def classify_line(text: str, element: _Element, mostly_links: bool) -> Line:
        candidate = get_boilerplate_candidate(element)
        slot = element.furniture or (candidate and candidate.name)
        in_content = element.in_article or (
            not has_article and element.in_main == has_main
        )
        is_prose = has_article and (
            element.name in _PROSE_TAGS or element.name == "article"
        )
        if (
            not may_be_content(element)
            or not in_content
            or (mostly_links and not is_prose)
        ):
            return Line(text, Role.FURNITURE, slot or element.name or "body")
        return Line(
            text, Role.ARTICLE if is_prose and not candidate else Role.UNMARKED, slot
        )

    return [classify_line(*line) for line in parser.lines]


def _find_content_wrapper(
    lines: list[tuple[str, _Element, bool]],
) -> _BoilerplateCandidate | None:
    """Return the boilerplate candidate, if any, that contains most of the page's text and is therefore content.

    A high-confidence candidate must also contain an `h1`.
    """
    char_counts: Counter = Counter()
    for text, element, _ in lines:
        char_counts[element.suspect] += 0 if element.furniture else len(text)
    with_h1 = {element.suspect for _, element, _ in lines if element.name == "h1"}
    half = char_counts.total() / 2
    return next(
        (
            c
            for c in char_counts
            if c and char_counts[c] > half and (c in with_h1 or not c.sure)
        ),
        None,
    )


class _BlockParser:
    """Tracks the stack of open block elements and collects the text between their tags."""

    def __init__(self):
        self.lines: list[tuple[str, _Element, bool]] = []
        self._open = [_Element("")]
        self._open_count = dict.fromkeys(_BLOCK_TAGS, 0)
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._muted: list[str] = []

    def text(self, raw: str) -> None:
        if raw and not self._muted:
            self._parts.append(unescape(raw))
            if self._in_link:
                self._link_chars += len(self._parts[-1].strip())

    def start(self, name: str, attributes: str) -> None:
        if name not in _BLOCK_TAGS and (
            name in self._muted[:1]
            or (not self._muted and _should_skip_inline(name, attributes))
        ):
            self._muted.append(name)
        if name == "a":
            self._in_link = "href" in attributes.lower()
        elif name == "br":
            self._parts.append(" ")
        elif name in _BLOCK_TAGS:
            self.break_line()
            while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
                self._close()
            if name != "hr":
                self._open.append(
                    _create_child_element(self._open[-1], name, attributes)
                )
                self._open_count[name] += 1

    def end(self, name: str) -> None:
        if name in self._muted[:1]:
            self._muted.pop()
        if name == "a":
            self._in_link = False
        elif self._open_count.get(name):
            self.break_line()
            self._in_link = False
            while self._close() != name:
                pass

    def break_line(self) -> None:
        self._muted.clear()
        if self._parts:
            text = _WHITESPACE_RE.sub(" ", "".join(self._parts)).strip(" ")
            if text and not text.isspace():
                self.lines.append(
                    (
                        text,
                        self._open[-1],
                        self._link_chars > _MAX_LINK_DENSITY * len(text),
                    )
                )
            self._parts, self._link_chars = [], 0

    def _close(self) -> str:
        name = self._open.pop().name
        self._open_count[name] -= 1
        return name


def _create_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    """Create an element that inherits its context from `parent`.

    The main element and articles count as content even inside a form, as does an article's own header. Within an
    article, a section or paragraph id is an anchor derived from its topic, so it is never a high-confidence hint.
    """
    if name in ("html", "body"):
        return parent._replace(name=name)
    attrs = _parse_attributes(attributes)
    if name == "main" or attrs.get("role") == "main":
        return _Element(name, in_main=True, in_article=parent.in_article)
    allowed = {"header"} if parent.in_article else set()
    candidate = (
        None
        if name == "article" and parent.suspect and parent.suspect.name == "form"
        else parent.suspect
    )
    for key, words in _iter_attribute_hints(attrs):
        is_anchor = (
            key == "id"
            and parent.in_article
            and (name == "section" or name in _PROSE_TAGS)
        )
        is_confident = not is_anchor and words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
        if words & _BOILERPLATE_WORDS - allowed and (is_confident or candidate is None):
            candidate = _BoilerplateCandidate("-".join(sorted(words)), is_confident)
    if name == "form":
        candidate = _BoilerplateCandidate(name, True)
    is_boilerplate = _is_hidden(attrs) or (
        name in _BOILERPLATE_TAGS and name not in {"form", *allowed}
    )
    boilerplate_tag = parent.furniture or (name if is_boilerplate else None)
    return _Element(
        name,
        boilerplate_tag,
        candidate,
        parent.in_main,
        parent.in_article or name == "article",
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }


def _iter_attribute_hints(attrs: dict[str, str]) -> Iterator[tuple[str, set[str]]]:
    """Yield (attribute name, words) for each class, id and role value that does not start with a modifier word."""
    for key in ("class", "id", "role"):
        for label in attrs.get(key, "").split():
            words = re.findall(r"[^-_\d]+", label)
            if words and words[0] not in _MODIFIER_WORDS:
                yield key, set(words)


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )


def _should_skip_inline(name: str, attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad. Its text is skipped until its end tag or the line's end."""
    if not attributes or name in _VOID_TAGS:
        return False
    attrs = _parse_attributes(attributes)
    non_layout_words = (
        words - _LAYOUT_WORDS for _, words in _iter_attribute_hints(attrs)
    )
    return _is_hidden(attrs) or any(
        words and words <= _AD_WORDS for words in non_layout_words
    )
