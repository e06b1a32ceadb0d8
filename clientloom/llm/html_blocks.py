"""Parse an HTML page into text blocks and scored containers: the per-row step of extraction."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import groupby

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1(?=[\s>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the maximum code point, and Python won't parse thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML element categories. All other elements are inline and don't break a text block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_CONTAINER_TAGS = set("body article main section div td form center".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_HEADING_TAGS} | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
# Open elements implicitly closed by each start tag, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"tr", "td", "th"}, "a": {"a"}}

# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "main", "content", "post", "entry", "story"}

_NESTING_DECAY = 0.7
_ARTICLE_BONUS = _HEADLINE_BONUS = 2.0
_HEADLINE_SHARE = 0.25
_MENU_LINKS = 3
_MAX_PATH_STEPS = 6


@dataclass(eq=False)
class Element:
    """An HTML element with text statistics aggregated over its subtree."""

    tag: str
    parent: "Element | None" = None
    label: str = ""
    is_furniture: bool = False
    is_header: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    holds_headline: bool = False
    dropped: bool = False
    links: int = 0
    all_chars: int = 0
    kept_chars: int = 0
    prose: float = 0.0
    bonus: float = 1.0

    @property
    def score(self) -> float:
        return self.prose * self.bonus

    @property
    def is_menu(self) -> bool:
        """Whether this is a list or container of links with little other text besides separators."""
        is_list_or_container = self.tag in ("ul", "ol") or self.tag in _CONTAINER_TAGS
        return (
            is_list_or_container
            and self.links >= _MENU_LINKS
            and self.all_chars < 2 * self.links
        )

    @property
    def path(self) -> str:
        """The DOM path through the nearest ancestors: tags and first classes, with digits masked."""
        steps, element = [], self
        while element and len(steps) < _MAX_PATH_STEPS:
            names = re.sub(r"\d+", "#", element.label).split()[:1]
            steps.append(".".join([element.tag, *names]))
            element = element.parent
        return ">".join(reversed(steps))

    def lies_in(self, ancestor: "Element") -> bool:
        element = self
        while element and element is not ancestor:
            element = element.parent
        return element is ancestor


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extract_role_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract class, id and role keywords, skipping heading ids that are likely just text slugs."""
    is_slug = (
        tag in _HEADING_TAGS
        and attributes.get("id", "").lower() not in _BOILERPLATE_WORDS
    )
    role_attributes = ("class", "role") if is_slug else ("class", "id", "role")
    role_text = " ".join(attributes.get(name, "") for name in role_attributes)
    return {
        word.lower() for word in _NAME_WORD.findall(f"{role_text} {role_text.lower()}")
    }


def _create_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    # In code blocks, classes such as "comment" are for syntax highlighting, not boilerplate.
    role_words = (
        _extract_role_words(tag, attributes)
        if attributes and not parent.in_code
        else set()
    )
    boilerplate_markers = role_words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    style = attributes.get("style", "").lower().replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    is_article = not boilerplate_markers and not _ARTICLE_WORDS.isdisjoint(
        {tag, *role_words}
    )
    return Element(
        tag,
        parent,
        label=(attributes.get("class") or attributes.get("id", "")).lower(),
        is_furniture=bool(boilerplate_markers) or is_hidden,
        is_header=boilerplate_markers == {"header"},
        in_link=parent.in_link or tag == "a",
        in_code=parent.in_code or tag in ("pre", "code"),
        in_article=parent.in_article or is_article,
        holds_headline=tag in ("h1", "main"),
        links=int(tag == "a"),
        bonus=_ARTICLE_BONUS if is_article else 1.0,
    )


class Page:
    """A parsed page: elements in document order and text runs by block. Accepts any string."""

    def __init__(self, html: str):
        self._elements = [Element("body")]
        self._runs: list[tuple[int, Element, str]] = []
        self._read(html.removeprefix("\ufeff"))
        self._drop_furniture()
        self._score()
        self._containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS and e.kept_chars
        ]

    def _read(self, html: str) -> None:
        current, open_tags, block_index, position = self._elements[0], Counter(), 0, 0

        def close_element() -> str:
            nonlocal current
            tag, current = current.tag, current.parent
            open_tags[tag] -= 1
            return tag

        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._runs.append(
                    (block_index, current, html[position : markup.start()])
                )
            position = markup.end()
            _, is_end_tag, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            block_index += tag in _BLOCK_TAGS
            if not tag or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
                continue
            if is_end_tag or tag in _BLOCK_TAGS:
                tag_to_close = tag if is_end_tag else "p"
                while open_tags[tag_to_close] and close_element() != tag_to_close:
                    pass
            if not is_end_tag:
                while current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_element()
                if (
                    not raw_attributes.endswith(('"/', "'/", " /"))
                    and raw_attributes != "/"
                ):
                    current = _create_element(tag, raw_attributes, current)
                    self._elements.append(current)
                    open_tags[tag] += 1
        self._runs.append((block_index, current, html[position:]))

    def _drop_furniture(self) -> None:
        """Remove boilerplate, except article headers and wrappers of the headline and most text."""
        for _, element, text in self._runs:
            element.all_chars += 0 if element.in_link else len(text.strip())
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.all_chars += element.all_chars
            element.parent.links += 0 if element.is_menu else element.links
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            is_wrapper = (
                element.tag in _CONTAINER_TAGS
                and 2 * element.all_chars > root.all_chars
            )
            is_exempt = element.in_article if element.is_header else is_wrapper
            is_boilerplate = element.is_furniture and not (
                element.holds_headline and is_exempt
            )
            element.dropped = (
                element.parent.dropped or is_boilerplate or element.is_menu
            )
        self._runs = [run for run in self._runs if not run[1].dropped]

    def _score(self) -> None:
        """Score elements by non-link text length, decayed for each level of container nesting."""
        for _, element, text in self._runs:
            element.kept_chars += (num_chars := len(text.strip()))
            element.prose += 0 if element.in_link else num_chars
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.kept_chars += element.kept_chars
            decay = _NESTING_DECAY if element.tag in _CONTAINER_TAGS else 1
            element.parent.prose += decay * element.prose
        headline_container = next(
            (e for e in descendants if e.tag == "h1" and e.kept_chars), None
        )
        min_chars = _HEADLINE_SHARE * root.kept_chars
        while headline_container and (
            headline_container.tag not in _CONTAINER_TAGS
            or headline_container.kept_chars < min_chars
        ):
            headline_container = headline_container.parent
        if headline_container:
            headline_container.bonus *= _HEADLINE_BONUS

    def best_container(self) -> Element | None:
        """Return the top-scoring container (outermost on ties), or None if there is no text."""
        return max(self._containers, key=lambda element: element.score, default=None)

    def containers_at(self, path: str) -> list[Element]:
        """Return the top-scoring container at ``path`` and any others there with the same label."""
        matches = [element for element in self._containers if element.path == path]
        best = max(matches, key=lambda element: element.score, default=None)
        return [e for e in matches if e is best or (e.label and e.label == best.label)]

    def text(self, containers: Sequence[Element]) -> str:
        """Return the text inside the containers, one block per line."""
        selected = set(containers)
        for element in self._elements:
            if element.parent in selected:
                selected.add(element)
        blocks = groupby(
            (run for run in self._runs if run[1] in selected), key=lambda run: run[0]
        )
        lines = (
            "".join(_decode_entities(text) for *_, text in runs).split()
            for _, runs in blocks
        )
        return "\n".join(" ".join(words) for words in lines if words)
