"""Parse an HTML page into a sequence of tag and text tokens, annotated with hints from the markup.

The parser accepts any input and runs in linear time, however malformed or deeply nested it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags by function: delimiting text blocks, grouping blocks, headings, and void elements.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open blocks implicitly closed by the start of an item, cell or row, as their end tags are optional.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "th": {"th", "td"},
    "td": {"th", "td"},
    "tr": {"th", "td", "tr"},
}

# Tags, roles, and class or id keywords that indicate boilerplate around an article. The English
# keywords are followed by German, French and Spanish ones.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav object select
    svg template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    anzeige kommentar kommentare seitenleiste werbung
    commentaire commentaires partager publicite
    anuncio comentario comentarios compartir publicidad""".split()
)

# Boilerplate hints that also appear on full-page layout wrappers.
LAYOUT_WORDS = frozenset("ads footer form header menu nav sidebar widget".split())

# Class or id keywords under which a header belongs to the article rather than the site.
ARTICLE_WORDS = frozenset("article entry post story".split())

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s>])
        (?![^<>]*+(?<=/)>).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as 'has-sidebar' or 'tag-social' describe the content, and 'x7ad3' is meaningless. The
# Elementor page builder labels every paragraph as a widget.
IGNORED_NAME_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_]|elementor-widget|.*\d[a-zA-Z]"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes that mark screen-reader-only text.
HIDDEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")

MAIN, ARTICLE = 1, 2

# Templates repeat their start tags, so each task caches up to this many short ones.
TAG_CACHE_SIZE = 4096
MAX_CACHED_TAG_LENGTH = 256


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `mark` is `ARTICLE` or `MAIN` if the markup declares it as content.

    `within` is the highest such mark on the path from the root. `container` and `block` are the
    nearest ancestors of each kind. `is_closed` is true if the element has an explicit end tag.
    """

    name: str
    parent: Element | None
    container: Element | None = None
    block: Element | None = None
    mark: int = 0
    hints: frozenset[str] = frozenset()
    within: int = 0
    is_body_part: bool = False
    is_closed: bool = False
    is_link: bool = False
    in_link: bool = False
    in_code: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    holds_mark: bool = False
    own_words: int = 0
    words: int = 0

    def holder(self) -> Element:
        """Return the nearest container enclosing this element's text."""
        return self if self.name in CONTAINER_TAGS else self.container or self

    def nearest_block(self) -> Element:
        """Return the nearest block enclosing this element's text."""
        return self if self.name in BLOCK_TAGS else self.block


class TagTraits(NamedTuple):
    """Properties of a start tag that don't depend on its position in the page."""

    mark: int
    hints: frozenset[str]
    names_article: bool
    is_article_body: bool
    is_link: bool
    is_hidden: bool


# (text, enclosing element) for a text node, or (None, element) for a start or end tag.
type Token = tuple[str | None, Element]


class Page:
    """HTML parsed into `tokens` and `elements`, excluding scripts, styles and comments."""

    def __init__(self, html: str) -> None:
        self.tokens: list[Token] = []
        self.elements = [Element("html", None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._article_has_begun = False
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._add_text(html[position:])
        self._find_links()
        self._find_furniture()

    def declared_content(self) -> frozenset[Element]:
        """Return the non-empty element declared as content, or all parts of a split article body."""
        word_counts = self._words_outside(
            {el for el in self.elements if el.is_furniture}
        )
        candidates = [
            element
            for element in self.elements
            if element.mark and word_counts[element]
        ]
        articles = frozenset(
            element for element in candidates if element.mark == ARTICLE
        )
        if len(articles) > 1 and all(element.is_body_part for element in candidates):
            return articles
        if len(articles) > 1:
            # Teasers for other pages are also marked as articles, but are short and lack the title.
            total_words = word_counts[self.elements[0]]
            candidates = [
                el
                for el in candidates
                if el.holds_title or 3 * word_counts[el] > total_words
            ]
        if not candidates:
            return frozenset()
        return frozenset(
            {max(candidates, key=lambda el: (el.holds_title, el.mark, word_counts[el]))}
        )

    def wordiest_container(self) -> Element | None:
        """Return the container with the most body text in it or its direct child containers.

        A container that holds the title is weighted higher.
        """
        scores, title_containers = Counter(), set()
        for text, element in self.tokens:
            if text and not (element.is_furniture or element.in_link or text.isspace()):
                container = element.holder()
                scores[container] += len(text)
                if container.container:
                    scores[container.container] += 0.6 * len(text)
                if element.name == "h1" and container.name not in ("html", "body"):
                    title_containers.add(container)
        return max(
            scores,
            key=lambda el: scores[el] * (1 + 2 * (el in title_containers)),
            default=None,
        )

    def subtree(self, roots: Collection[Element | None]) -> set[Element]:
        """Return the given elements and all their descendants."""
        nodes = set()
        for element in self.elements:
            if element in roots or element.parent in nodes:
                nodes.add(element)
        return nodes

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        if text:
            self.tokens.append((text, self._current))
            word_count = len(text.split())
            self._current.own_words += word_count
            if word_count and self._current.nearest_block().name not in HEADING_TAGS:
                self._article_has_begun = True

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and self._open["p"]:
            self._end("p")
        if name == self._current.name == "a":
            self._end(name)
        while (
            name in IMPLICIT_CLOSE_RULES
            and (block := self._current.nearest_block().name)
            in IMPLICIT_CLOSE_RULES[name]
        ):
            self._end(block)
        element = _build_element(name, attributes, self._current)
        if element.mark == ARTICLE and self._current.within != ARTICLE:
            self._article_has_begun = False
        elif name == "article" and self._article_has_begun:
            element.hints |= {"comment"}
        self.elements.append(element)
        self.tokens.append((None, element))
        if name not in VOID_TAGS and (
            name in BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._current = element
            self._open[name] += 1

    def _end(self, name: str) -> None:
        if name in ("p", "br") and not self._open[name]:
            self._start(name, "")
        remaining = self._open[name] - 1
        while self._open[name] > remaining >= 0:
            self.tokens.append((None, self._current))
            self._open[self._current.name] -= 1
            self._current.is_closed = self._current.name == name
            self._current = self._current.parent

    def _find_links(self) -> None:
        """Set `in_link` on each element. An unclosed link doesn't extend into subsequent blocks."""
        in_closed_link = self.subtree(
            {el for el in self.elements if el.is_link and el.is_closed}
        )
        for element in self.elements[1:]:
            inherits_link = element.parent.in_link and element.name not in BLOCK_TAGS
            element.in_link = (
                element.is_link or inherits_link or element in in_closed_link
            )

    def _find_furniture(self) -> None:
        root, *descendants = self.elements
        root.words = root.own_words
        for element in reversed(descendants):
            element.words += element.own_words
            element.parent.words += element.words
            element.parent.holds_title |= element.holds_title
            element.parent.holds_mark |= element.holds_mark or bool(element.mark)
        hinted = {el for el in descendants if el.hints and not _wraps_page(el, root)}
        hidden = {el for el in descendants if el.is_furniture}
        nested_content = self._buried_content(hinted, hidden)
        for element in descendants:
            if element is not nested_content and (
                element in hinted or element.parent.is_furniture
            ):
                element.is_furniture = True

    def _buried_content(
        self, hinted: set[Element], hidden: set[Element]
    ) -> Element | None:
        """Find declared content nested in boilerplate only due to a layout wrapper or missing end tag.

        It must have more words than all the text outside boilerplate, and must contain a title if
        that text does.
        """
        possible_wrappers = {
            el for el in hinted if el.holds_mark and _may_be_layout(el)
        }
        if not possible_wrappers:
            return None
        boilerplate = self.subtree(hinted | hidden)
        non_boilerplate = [el for el in self.elements if el not in boilerplate]
        word_counts = self._words_outside(
            self.subtree(hinted - possible_wrappers | hidden)
        )
        candidates = (el for el in self.elements if el.mark and el in boilerplate)
        content = max(candidates, key=word_counts.get)
        lacks_title = not content.holds_title and any(
            el.name == "h1" for el in non_boilerplate
        )
        is_longest = word_counts[content] > sum(el.own_words for el in non_boilerplate)
        return content if is_longest and not lacks_title else None

    def _words_outside(self, excluded: set[Element]) -> dict[Element, int]:
        """Count the words in each element's subtree, skipping those directly in `excluded` elements."""
        word_counts = {
            el: 0 if el in excluded else el.own_words for el in self.elements
        }
        for element in self.elements[:0:-1]:
            word_counts[element.parent] += word_counts[element]
        return word_counts


def _may_be_layout(element: Element) -> bool:
    return element.hints <= LAYOUT_WORDS and (
        element.name in CONTAINER_TAGS or not element.is_closed
    )


def _wraps_page(element: Element, root: Element) -> bool:
    """Check whether an element wraps the whole page, as a form or 'content-and-sidebar' class may."""
    is_layout = element.name in CONTAINER_TAGS and element.hints <= LAYOUT_WORDS
    has_content = element.holds_mark or element.words == root.words
    return 2 * element.words > root.words and (
        element.holds_title or is_layout and has_content
    )


def _build_element(name: str, attributes: str, parent: Element) -> Element:
    parse = (
        _parse_tag_traits_cached
        if len(name) + len(attributes) <= MAX_CACHED_TAG_LENGTH
        else _parse_tag_traits
    )
    traits = parse(name, attributes, parent.in_code)
    effective_mark = max(
        traits.mark, parent.within, MAIN if traits.names_article else 0
    )
    return Element(
        name,
        parent,
        parent.holder(),
        parent.nearest_block(),
        traits.mark,
        traits.hints - {"header"} if effective_mark else traits.hints,
        effective_mark,
        is_body_part=traits.is_article_body and parent.within != ARTICLE,
        is_link=traits.is_link,
        in_code=parent.in_code or name in ("code", "pre"),
        is_furniture=traits.is_hidden,
        holds_title=name == "h1",
    )


def _parse_tag_traits(name: str, attributes: str, in_code: bool) -> TagTraits:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", name)
    # A heading's id repeats its text, and classes inside code are for syntax highlighting.
    keys = ("class",) if name in HEADING_TAGS else ("role", "id", "class", "itemprop")
    names = [] if in_code else " ".join(attrs.get(key, "") for key in keys).split()
    relevant_names = " ".join(
        token for token in names if not IGNORED_NAME_PATTERN.match(token)
    )
    keywords = set(map(str.lower, NAME_WORD_PATTERN.findall(relevant_names)))
    if name in CONTAINER_TAGS:
        # Match the label only as a whole, because a longer one may be the article's title.
        keywords.add(attrs.get("aria-label", "").lower())
    if "data-ad-slot" in attrs or "data-ad-unit" in attrs:
        keywords.add("ad")
    hints = BOILERPLATE_WORDS & keywords | BOILERPLATE_TAGS & {name}
    is_article = "article" in (name, role)
    is_body = attrs.get("itemprop") == "articleBody"
    has_hidden_marker = "hidden" in attrs or not HIDDEN_CLASSES.isdisjoint(names)
    return TagTraits(
        mark=ARTICLE if is_article or is_body else MAIN if role == "main" else 0,
        hints=frozenset() if name in ("html", "body", "main") else hints,
        names_article=bool(ARTICLE_WORDS & keywords),
        is_article_body=is_body and not is_article,
        is_link=name == "a" and "href" in attrs,
        is_hidden=has_hidden_marker
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


_parse_tag_traits_cached = lru_cache(TAG_CACHE_SIZE)(_parse_tag_traits)
