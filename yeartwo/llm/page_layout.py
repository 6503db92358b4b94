"""Parse a web page into nested containers and text blocks, and score each container for content extraction.

Parsing never fails and runs in linear time: unmatched end tags are ignored, and unclosed elements are
closed with their parents.

Elements with a non-content tag, such as ``<nav>``, are boilerplate (``is_furniture``) and are never extracted.
A class, id or role such as ``sidebar`` only marks suspected boilerplate (``is_suspect``): the element is excluded
from the surrounding text and its score is penalized, but it can still be selected as the best container.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import xxhash

from yeartwo.llm.markup import INLINE_TAGS, HIDDEN_TAGS

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags treated as part of the text rather than as content containers.
_TEXT_TAGS = _HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object video".split()
)
# Never boilerplate if they contain a title and most of the page's text, regardless of class, id or role.
_WRAPPER_TAGS = frozenset("article div form section".split())
# Non-semantic tags. Without a class, they are identified by id, falling back to position.
_GENERIC_TAGS = frozenset(["div", "td"])
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
}

# Keywords in a class, id or role that indicate boilerplate and main content, respectively.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget
    """.split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Keywords that describe an element's position or presentation rather than its purpose.
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset("""
    area articles bar block bottom box button buttons container icons inner item left link links list outer page panel
    posts right section site slot top wrap wrapper
    """.split())
# A name such as has-sidebar or tag-social describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_TAG_BONUS = {"article": 1.8, "main": 1.2}
_NAME_BONUS = 1.2
_SUSPECT_FACTOR = 0.1
# The prose score is halved at each ancestor container, but propagates in full up to an enclosing <article>.
_PARENT_SCORE_SHARE = 0.5
_BODY_SHARE_OF_ARTICLE = 0.75
_MENU_LINK_SHARE = 0.7
_MENU_ITEM_CHARS = 20

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in HIDDEN_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_PART = re.compile(r"(?<![a-z0-9])[a-z]*[0-9][a-z0-9]*")
_EXTERNAL_LINK = re.compile(r"""href\s*=\s*["']?(?:[a-z]+:)?//""", re.IGNORECASE)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``path`` hashes the ``step`` of every element from the body down to this one."""

    tag: str
    step: str
    parent: "Element | None"
    path: int
    bonus: float = 1.0
    is_furniture: bool = False
    is_suspect: bool = False
    suspects_around: int = 0
    in_article: bool = False
    in_main: bool = False
    holds_main: bool = False
    holds_heading: bool = False
    holds_title: bool = False
    is_text: bool = False
    n_unnamed: int = 0
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    n_outside_links: int = 0
    prose: float = 0.0

    @property
    def score(self) -> float:
        return self.prose * self.bonus * _SUSPECT_FACTOR**self.suspects_around

    @property
    def is_menu(self) -> bool:
        """Whether link density indicates a navigation menu.

        A link list in an article or text element may be citations, so there only short internal links count as a menu.
        """
        if (
            self.n_links < 2
            or self.link_chars <= _MENU_LINK_SHARE * self.chars
            or self.tag in ("p", "article")
        ):
            return False
        has_short_internal_links = (
            self.link_chars <= _MENU_ITEM_CHARS * self.n_links
            and not self.n_outside_links
        )
        return not (self.in_article or self.tag in _TEXT_TAGS) or (
            self.n_links > 2 and has_short_internal_links
        )


class Page:
    def __init__(self, html: str):
        parser = _PageParser()
        for kind, tag, content in _tokenize_html(html):
            parser.take(kind, tag, content)
        parser.end_block()
        self._elements = parser.elements
        self._blocks = parser.blocks
        self._weigh()

    def best_container(self) -> Element | None:
        """Return the highest-scoring non-boilerplate container, breaking ties by document order.

        If an ancestor adds the title and little other text, return that ancestor instead.
        """
        containers = self._containers()
        best = ancestor = max(
            containers, key=lambda element: element.score, default=None
        )
        while ancestor and not ancestor.holds_title:
            ancestor = None if ancestor.is_suspect else ancestor.parent
        return (
            ancestor
            if ancestor in containers
            and best.chars >= _BODY_SHARE_OF_ARTICLE * ancestor.chars
            else best
        )

    def main_text(self, paths: Sequence[int]) -> tuple[str, str | None, bool]:
        """Extract the text under the first of ``paths`` that contains prose, falling back to the page's best path.

        Returns the text, the human-readable path and whether it came from ``paths``. Unless it matches ``paths``,
        a suspected boilerplate container is used only if it has a heading or is marked up as main content.
        """
        by_path = {
            element.path: element
            for element in sorted(self._containers(), key=lambda element: element.score)
        }
        matched = next((by_path[path] for path in paths if path in by_path), None)
        selected = matched or self.best_container()
        if selected is None or (
            selected.suspects_around
            and not (matched or selected.holds_heading or selected.in_main)
        ):
            return "", None, False
        included = set()
        for element in self._elements:
            in_subtree = element.path == selected.path or element.parent in included
            if (
                in_subtree
                and not element.is_furniture
                and element.suspects_around <= selected.suspects_around
            ):
                included.add(element)
        text = "\n\n".join(block for owner, block in self._blocks if owner in included)
        return text, _element_path(selected), matched is not None

    def _containers(self) -> list[Element]:
        """Return containers with prose. If the page marks up its main content, skip suspected boilerplate outside it."""
        candidates = [
            element
            for element in self._elements
            if not element.is_furniture and element.tag not in _TEXT_TAGS
        ]
        if any(
            element.in_main and not element.suspects_around for element in candidates
        ):
            candidates = [
                element
                for element in candidates
                if element.in_main or not element.suspects_around
            ]
        return [element for element in candidates if element.prose]

    def _weigh(self) -> None:
        """Aggregate text statistics and classify boilerplate bottom-up, then propagate the classification top-down."""
        non_link_chars = sum(
            element.chars - element.link_chars for element in self._elements
        )
        for element in reversed(self._elements[1:]):
            parent = element.parent
            has_most_text = 2 * (element.chars - element.link_chars) > non_link_chars
            if element.holds_main or (
                element.holds_title and has_most_text and element.tag in _WRAPPER_TAGS
            ):
                element.is_furniture = element.is_suspect = False
            elif element.is_menu and not (element.holds_title or has_most_text):
                element.is_furniture = True
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
            if not (element.is_furniture or element.is_suspect):
                parent.holds_heading |= element.holds_heading
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.n_links += element.n_links
                parent.n_outside_links += element.n_outside_links
                parent.prose += element.prose * (
                    1 if element.is_text or parent.in_article else _PARENT_SCORE_SHARE
                )
        for element in self._elements[1:]:
            element.is_furniture |= element.parent.is_furniture
            element.suspects_around = (
                element.parent.suspects_around + element.is_suspect
            )


def _element_path(element: Element | None) -> str:
    steps = []
    while element:
        steps.append(element.step)
        element = element.parent
    return " > ".join(reversed(steps))


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, content)`` for each text node, start tag and end tag, skipping ``HIDDEN_TAGS`` elements."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "text", "", html[pos : match.start()]
        pos = match.end()
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag not in HIDDEN_TAGS:
            if tag:
                yield "end" if is_end else "start", tag, attributes
        elif not is_end and not attributes.endswith("/"):
            pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
    yield "text", "", html[pos:]


def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[str, list[set[str]], bool, bool]:
    """Return an element's path step, the words in each class, id and role name, and its hidden and main flags.

    The step is the tag plus its sorted classes. Name parts with digits are stripped because they vary across pages.
    The ids of headings and inline elements are ignored because they are anchors generated from the text.
    """
    if not attributes:
        return tag, [], False, tag == "main"
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = set(map(_strip_numbered_parts, values.get("class", "").split()))
    names = []
    name_attributes = (
        ("class", "role")
        if tag in _HEADINGS or tag in INLINE_TAGS
        else ("class", "id", "role")
    )
    for name in " ".join(
        values.get(attribute, "") for attribute in name_attributes
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _MODIFIER_WORDS:
            classes.discard(_strip_numbered_parts(name))
        elif words:
            names.append(words)
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    step = ".".join([tag, *sorted(classes - {""})])
    if step in _GENERIC_TAGS and (
        element_id := _strip_numbered_parts(values.get("id", ""))
    ):
        step = f"{tag}#{element_id}"
    return step, names, is_hidden, not is_hidden and "main" in (tag, values.get("role"))


def _has_boilerplate_name(
    tag: str, names: list[set[str]], exempt_words: set[str]
) -> bool:
    """Return whether any name unambiguously indicates boilerplate, e.g. ``share-buttons`` but not ``share-price``.

    For a generic tag with no name that indicates content, any boilerplate keyword is enough.
    """
    flagged_names = [
        name for name in names if (name & _BOILERPLATE_WORDS) - exempt_words
    ]
    is_generic = tag in _GENERIC_TAGS and not any(
        name <= _CONTENT_WORDS for name in names
    )
    return any(
        is_generic or name - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
        for name in flagged_names
    )


def _strip_numbered_parts(name: str) -> str:
    return _NUMBERED_PART.sub("", name.lower()).strip("-_")


class _PageParser:
    """Builds the element list (parents before children) and the text blocks in document order."""

    def __init__(self):
        self.elements = [Element("body", "body", None, 0)]
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        self._has_plain_text = False
        # The elements enclosing the open link and the open hidden or boilerplate inline tag, respectively. Inline text
        # that is only suspected boilerplate is kept alongside other text, but never forms a block on its own.
        self._link_in = self._muted_in = None
        self._muted_tag = ""
        self._muted_depth = 0
        self._only_suspect = False

    def take(self, kind: str, tag: str, content: str) -> None:
        if kind == "text":
            self._text(content)
        elif tag == "br":
            self._line_break()
        elif tag in INLINE_TAGS:
            self._inline(tag, content, is_start=kind == "start")
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr":
                self.end_block()
        elif kind == "start":
            self._start(tag, content)
        elif self._open[tag]:
            self.end_block()
            while self._close() != tag:
                pass

    def end_block(self) -> None:
        block = " ".join("".join(self._parts).split())
        if block and self._has_plain_text:
            link_chars = min(self._link_chars, len(block))
            self.blocks.append((self._current, block))
            self._current.chars += len(block)
            self._current.link_chars += link_chars
            self._current.prose += len(block) - link_chars
        self._parts, self._link_chars, self._after_break, self._has_plain_text = (
            [],
            0,
            False,
            False,
        )

    def _text(self, raw: str) -> None:
        if self._muted_in is None or self._only_suspect:
            self._parts.append(unescape(raw))
            self._has_plain_text |= self._muted_in is None and bool(
                self._parts[-1].strip()
            )
            self._link_chars += len(raw) if self._link_in else 0
            self._after_break &= raw.isspace()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _inline(self, tag: str, attributes: str, is_start: bool) -> None:
        if tag == "a":
            self._link_in = (
                self._current if is_start and "href" in attributes.lower() else None
            )
            self._current.n_links += self._link_in is not None
            self._current.n_outside_links += bool(_EXTERNAL_LINK.search(attributes))
        if self._muted_in:
            self._muted_depth += (tag == self._muted_tag) * (1 if is_start else -1)
            self._muted_in = self._muted_in if self._muted_depth else None
        elif is_start and tag not in _VOID_TAGS and not self._open["pre"]:
            _, names, is_hidden, _ = _parse_element_attributes(tag, attributes)
            self._only_suspect = not (is_hidden or tag in _BOILERPLATE_TAGS)
            if not self._only_suspect or _has_boilerplate_name(tag, names, set()):
                self._muted_in, self._muted_tag, self._muted_depth = (
                    self._current,
                    tag,
                    1,
                )

    def _start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._current
        step, names, is_hidden, is_main = _parse_element_attributes(tag, attributes)
        # Treat a div without attributes as a paragraph until a block-level child is found.
        is_text = tag in _TEXT_TAGS or (tag == "div" and not attributes)
        parent.is_text = parent.tag in _TEXT_TAGS
        if step in _GENERIC_TAGS:
            parent.n_unnamed += 1
            step = f"{tag}:{parent.n_unnamed}"
        # A header inside an article is exempt because it contains the title. A nested article is treated as a comment.
        exempt_words = {"header"} if parent.in_article else set()
        self._current = Element(
            tag,
            step,
            parent,
            path=xxhash.xxh64_intdigest(step.encode(), parent.path) >> 1,
            bonus=_TAG_BONUS.get(
                tag,
                _NAME_BONUS if any(name & _CONTENT_WORDS for name in names) else 1.0,
            ),
            is_furniture=is_hidden
            or (tag in _BOILERPLATE_TAGS and tag not in exempt_words),
            is_suspect=_has_boilerplate_name(tag, names, exempt_words)
            or (tag == "article" and parent.in_article),
            in_article=parent.in_article or tag == "article",
            in_main=parent.in_main or is_main or tag == "article",
            holds_main=is_main,
            holds_heading=tag in _HEADINGS,
            holds_title=tag == "h1",
            is_text=is_text,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._link_in = None if self._link_in is closed else self._link_in
        self._muted_in = None if self._muted_in is closed else self._muted_in
        return closed.tag
