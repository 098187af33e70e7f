"""Lenient HTML parser that splits a page into containers and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import xxhash


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements that can contain a page's main content.
_CONTAINERS = _name_set("article center div form main section td")
# Elements that delimit a text block, including containers.
_BLOCKS = _CONTAINERS | _name_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table th tr ul"
)
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = _name_set("a dd dt li option td th tr")
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer form label menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget widgets"
)
# Class or id keywords that indicate main content, and keywords that identify state modifiers.
_CONTENT_WORDS = _name_set("article articlebody content entry main post story")
_STATE_WORDS = _name_set("category has no tag with without")
_STATE_NAMES = _name_set("comments-closed comments-open")
# Page-level wrapper classes, and accompanying classes that only set the sidebar position.
_LAYOUT_NAMES = _name_set("layout page site")
_SIDEBAR_POSITION_NAMES = _name_set(
    "left-sidebar right-sidebar sidebar-left sidebar-right"
)
# Headings that identify a generic container as comments, related links or ads.
_BOILERPLATE_HEADING = re.compile(
    r"""(?:(?:\d+\ |reader\ |user\ )?comments | 1\ comment | \d+\ replies
         | leave\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | advertisement
        )(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)

_PATH_DEPTH = 64
_WRAPPER_SHARE, _IN_CLUTTER = 0.8, 0.5
_MENU_LINK_DENSITY = 0.8
# Length threshold that separates prose from labels or fine print in containers with no class.
_SENTENCE_CHARACTERS = 80
_ARTICLE_BONUS, _HINT_BONUS = 1.5, 1.15
_TITLE_BONUS, _TITLED_ARTICLE_BONUS = 1.3, 4.0

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?![\w:-]){_ATTRIBUTES}
        (?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_OVERLONG_CHARREF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _Container:
    path: int
    parent: _Container | None
    depth: int
    first_block: int
    # Boilerplate nesting depth, including the container itself.
    clutter: int
    bonus: float
    # Whether an article can continue in the next sibling with the same path.
    is_part: bool = False
    # Whether it is marked as main content and any enclosing boilerplate is just a plain form.
    is_in_page_form: bool = False
    full_class: frozenset[str] = frozenset()
    end_block: int = 0
    has_title: bool = False
    has_clutter_heading: bool = False
    worth: float = 0.0

    def score(self) -> float:
        title_bonus = (
            _TITLED_ARTICLE_BONUS if self.bonus == _ARTICLE_BONUS else _TITLE_BONUS
        )
        score = self.worth * self.bonus * (title_bonus if self.has_title else 1)
        # An article can be nested in a form or mislabelled wrapper, but needs extra evidence there.
        is_content = (
            self.has_title or self.is_in_page_form
        ) and self.end_block - self.first_block > 1
        return score * _IN_CLUTTER * is_content if self.clutter else score


@dataclass(frozen=True, slots=True)
class _ElementInfo:
    step: str
    is_clutter: bool
    is_header: bool
    is_part: bool
    is_plain_form: bool
    bonus: float
    # Raw class names, including digits. Overridden by itemprop="articleBody".
    full_class: frozenset[str]


class Page:
    """A parsed HTML page. Parsing takes linear time, even with unclosed or misnested tags.

    A container's path is a hash of the tags and classes from the root to that container. It
    excludes positions, digits and state modifier classes, so it is stable across pages that
    share a template.
    """

    def __init__(self, markup: str):
        self._blocks: list[tuple[str, int]] = []
        self._current = _Container(0, None, 0, 0, 0, 1.0)
        self._containers = [self._current]
        self._open: list[tuple[str, _ElementInfo]] = []
        # Open element counts, keyed by tag and by a few broader categories.
        self._inside: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_characters = self._clutter = self._headers = 0
        self._after_break = False
        self._read(markup)

    def best_path(self) -> int | None:
        """Return the path of the highest-scoring container, or ``None`` if none contains prose."""
        best = max(self._containers, key=_Container.score)
        return best.path if best.score() else None

    def main_text(self, paths: Sequence[int] = ()) -> str:
        """Extract the text at the first of ``paths`` that contains prose.

        Falls back to the highest-scoring container if the page has none of the paths. An article
        split across sections, or across sibling containers of the same class, is returned in full.
        """
        path_matches = [
            [node for node in self._containers if node.path == path] for path in paths
        ]
        candidates = [
            max(nodes, key=_Container.score) for nodes in path_matches if nodes
        ]
        if candidates:
            best = next(filter(_Container.score, candidates), candidates[0])
        else:
            best = max(self._containers, key=_Container.score)
        if not best.score():
            return ""
        parts = self._parts_with(best)
        blocks = self._blocks[parts[0].first_block : parts[-1].end_block]
        return "\n\n".join(
            text
            for text, boilerplate_depth in blocks
            if boilerplate_depth == best.clutter
        )

    def _parts_with(self, best: _Container) -> list[_Container]:
        def is_article_part(node: _Container) -> bool:
            if node is best or (best.is_part and node.score()):
                return True
            has_prose = node.worth > (0 if node.full_class else _SENTENCE_CHARACTERS)
            return has_prose and (node.full_class, node.clutter) == (
                best.full_class,
                best.clutter,
            )

        siblings = (node for node in self._containers if node.parent is best.parent)
        return [
            node
            for node in siblings
            if node.path == best.path and is_article_part(node)
        ]

    def _read(self, markup: str) -> None:
        offset = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > offset:
                self._text(markup[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._text(markup[offset:])
        self._flush()
        while self._open:
            self._pop()
        self._current.end_block = len(self._blocks)

    def _text(self, raw_text: str) -> None:
        # Skip inline boilerplate, such as a button, without splitting the surrounding block.
        if self._inside["inline clutter"]:
            return
        text = (
            html.unescape(_OVERLONG_CHARREF.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pending.append(text)
        self._after_break &= text.isspace()
        if self._inside["a"]:
            self._link_characters += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS or (tag == "br" and self._after_break):
            self._flush()
        if tag == "br":
            self._pending.append(" ")
            self._after_break = True
        if tag in _BLOCKS and self._inside["p"]:
            self._end("p")
        if tag in _VOID or (
            attributes.endswith("/") and tag not in _BLOCKS and tag != "a"
        ):
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open and self._open[-1][0] == tag:
            self._pop()
        # Syntax highlighting classes, such as "comment", describe code rather than page structure.
        is_code = tag == "span" and (self._inside["pre"] or self._inside["code"])
        element = _classify_element(tag, "" if is_code else attributes)
        self._open.append((tag, element))
        self._count(tag, element, 1)
        if tag in _CONTAINERS:
            parent = self._current
            path = parent.path
            if parent.depth < _PATH_DEPTH:
                path = xxhash.xxh3_64_intdigest(element.step.encode(), path) >> 1
            position = (
                path,
                parent,
                parent.depth + 1,
                len(self._blocks),
                self._clutter,
            )
            is_in_page_form = (
                element.bonus > 1 and self._clutter == self._inside["plain form"]
            )
            self._current = _Container(
                *position,
                element.bonus,
                element.is_part,
                is_in_page_form,
                element.full_class,
            )
            self._containers.append(self._current)

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._flush()
        if self._inside[tag]:
            while self._pop() != tag:
                continue

    def _pop(self) -> str:
        if self._open[-1][0] in _BLOCKS:
            self._flush()
        tag, element = self._open.pop()
        self._count(tag, element, -1)
        if tag in _CONTAINERS:
            child, self._current = self._current, self._current.parent
            child.end_block = len(self._blocks)
            self._clutter -= child.has_clutter_heading
            # A wrapper outscores its best child only if it has substantial additional prose.
            if child.clutter == self._current.clutter:
                self._current.worth += _WRAPPER_SHARE * child.worth
                is_single_block = child.end_block - child.first_block == 1
                self._current.has_title |= child.has_title and is_single_block
                # When article candidates are nested, prefer the one that contains the title.
                if (
                    child.has_title
                    and child.bonus == _ARTICLE_BONUS
                    and not is_single_block
                ):
                    self._current.bonus = 1.0
        return tag

    def _count(self, tag: str, element: _ElementInfo, delta: int) -> None:
        self._inside[tag] += delta
        self._headers += delta * element.is_header
        if tag in _HEADINGS:
            self._inside["any heading"] += delta
        if element.bonus > 1:
            self._inside["any article"] += delta
        if element.is_plain_form:
            self._inside["plain form"] += delta
        if element.is_clutter and tag in _BLOCKS:
            self._clutter += delta
        elif element.is_clutter:
            self._inside["inline clutter"] += delta

    def _flush(self) -> None:
        if not self._pending:
            return
        text = " ".join("".join(self._pending).split())
        link_chars = self._link_characters
        self._pending, self._link_characters, self._after_break = [], 0, False
        if not text:
            return
        open_tags, container = self._inside, self._current
        is_generic_container = container.parent and container.bonus == 1
        starts_generic_container = (
            is_generic_container and container.first_block == len(self._blocks)
        )
        is_subheading = open_tags["any heading"] and not open_tags["h1"]
        if (
            starts_generic_container
            and is_subheading
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            container.has_clutter_heading = True
            self._clutter += 1
        # Treat header text as boilerplate unless it is an article's own heading.
        is_banner = self._headers and not (
            open_tags["any heading"] and open_tags["any article"]
        )
        is_body_text = (
            open_tags["p"] or open_tags["any heading"] or open_tags["article"]
        )
        is_menu = link_chars >= _MENU_LINK_DENSITY * len(text) and not is_body_text
        boilerplate_depth = self._clutter + bool(is_banner or is_menu)
        self._blocks.append((text, boilerplate_depth))
        if boilerplate_depth == container.clutter:
            container.worth += max(len(text) - 2 * link_chars, 1)
            container.has_title |= bool(open_tags["h1"])


@lru_cache(maxsize=2**14)
def _classify_element(tag: str, source: str) -> _ElementInfo:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    classes, ids = (
        _normalize_attribute_names(attributes.get(name, "")) for name in ("class", "id")
    )
    if classes & _LAYOUT_NAMES:
        classes -= _SIDEBAR_POSITION_NAMES
    if tag in _HEADINGS:
        # Heading ids are usually slugs of the heading text, so keep only exact boilerplate matches.
        ids &= _BOILERPLATE_WORDS
    words = {word for name in classes | ids for word in name.split("-")}
    role = attributes.get("role", "").lower()
    is_article_body = attributes.get("itemprop") == "articleBody"
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
    has_boilerplate_name = tag != "main" and not words.isdisjoint(_BOILERPLATE_WORDS)
    has_boilerplate_attrs = (
        is_hidden or role in _BOILERPLATE_ROLES or has_boilerplate_name
    )
    is_boilerplate = has_boilerplate_attrs or tag in _BOILERPLATE_TAGS
    if is_boilerplate or tag not in _CONTAINERS or "header" in words:
        bonus = 1.0
    elif {tag, role} & {"article", "main"} or is_article_body:
        bonus = _ARTICLE_BONUS
    else:
        bonus = _HINT_BONUS if words & _CONTENT_WORDS else 1.0
    is_header = tag == "header" or (tag in _CONTAINERS and "header" in words)
    return _ElementInfo(
        step=".".join([tag, *sorted(classes or ids)]),
        is_clutter=is_boilerplate,
        is_header=is_header,
        is_part=tag == "section" or bonus == _HINT_BONUS,
        is_plain_form=tag == "form" and not has_boilerplate_attrs,
        bonus=bonus,
        full_class=_name_set(
            "articleBody" if is_article_body else attributes.get("class", "")
        ),
    )


def _normalize_attribute_names(value: str) -> set[str]:
    """Normalize class or id names to kebab-case, dropping digits and state modifiers."""
    names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in value.split()
    )
    normalized = {
        "-".join(words) for words in names if words and _STATE_WORDS.isdisjoint(words)
    }
    return normalized - _STATE_NAMES
