"""Parses an HTML page into a node table: the body, block elements, visible text runs and their named inline spans."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from typing import NamedTuple

from pagetide.llm.element_names import ElementNames

# Node kinds, determined by tag. CONTAINER covers block elements with no more specific kind.
CONTAINER, CELL, PARAGRAPH, TITLE, HEADING, LIST, TEXT, INLINE = range(8)
_KIND_BY_TAG = {
    **dict.fromkeys("table tbody td tfoot th thead tr".split(), CELL),
    **dict.fromkeys("blockquote caption figcaption figure p pre".split(), PARAGRAPH),
    "h1": TITLE,
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("dd dl dt li ol ul".split(), LIST),
    **dict.fromkeys(
        "address article aside center details dialog div fieldset footer form header hgroup legend main menu nav "
        "search section summary".split(),
        CONTAINER,
    ),
}
_LANDMARK_TAGS = ("article", "main")
# Elements with no end tag, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Attributes that identify a block's purpose on sites with generated class names.
_CLASS_LIKE_ATTRIBUTES = (
    "itemprop",
    "data-component",
    "data-module",
    "data-role",
    "data-testid",
)
# A longer `aria-label` describes the content of a block rather than naming it.
_MAX_LABEL_WORDS = 2
# Only this many of the innermost named inline elements around a text fragment can cause it to be dropped.
_MAX_INLINE_DEPTH = 4
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """One row of a page's node table. Nodes are in document order and reference each other by row index."""

    parent: int
    depth: int
    kind: int
    # ID shared by nodes with the same tag and class, or 0 if that combination is uninformative.
    style: int = 0
    # Index of the element's names in `PageParser.names`.
    names: int = 0
    # Whether the element's own tag or role is `article` or `main`.
    landmark: bool = False
    # 1 to 6 for a heading.
    level: int = 0
    # Character, link character and punctuation counts. Only set on text and inline nodes, for their own text.
    characters: int = 0
    link_characters: int = 0
    stops: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool
    link: bool
    # Open named inline elements, as (sequence number, names index) pairs.
    inlines: tuple[tuple[int, int], ...] = ()


class PageParser(HTMLParser):
    """Parses one page into `nodes`, with `texts` and `inline_texts` keyed by row index.

    Unclosed and unmatched tags are tolerated. A line break counts as whitespace, but a blank line ends a text run.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node(parent=0, depth=0, kind=CONTAINER)]
        self.texts: dict[int, str] = {}
        self.inline_texts: dict[int, str] = {}
        # Maps each distinct `ElementNames` on the page, as a plain tuple, to its index.
        self.names: dict[tuple[str, ...], int] = {ElementNames(): 0}
        self._open = [_OpenElement("", 0, unseen=False, link=False)]
        self._open_tags: Counter[str] = Counter()
        self._block_tags = {0: ""}
        self._styles: dict[tuple[str, str | None], int] = {
            ("div", None): 0,
            ("td", None): 0,
        }
        self._inline_count = 0
        self._run: list[tuple[str, _OpenElement]] = []
        # For each text node with inline spans, its fragments and the inline nodes enclosing each fragment.
        self._pieces: dict[int, list[tuple[str, list[int]]]] = {}
        self._line_is_blank = True
        # HTMLParser may raise on `<![` and overlong character references, which browsers treat as a comment and U+FFFD.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<!-[")))
        self.close()
        self._end_run()

    def text_with(self, node: int, is_kept: Callable[[int], bool]) -> str:
        """Return a node's text, excluding the inline spans rejected by `is_kept`."""
        if node not in self._pieces:
            return self.texts[node]
        return _normalize_whitespace(
            fragment
            for fragment, inlines in self._pieces[node]
            if all(map(is_kept, inlines))
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._line_is_blank:
                self._end_run()
            elif tag == "br":
                self._run.append((" ", self._open[-1]))
                self._line_is_blank = True
            return
        if tag in ("html", "body"):
            return
        if tag in _KIND_BY_TAG:
            self._end_implied(tag)
        parent, attributes = self._open[-1], dict(attrs)
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"] or "")
        )
        is_invisible = parent.unseen or tag in _INVISIBLE_TAGS or bool(hidden)
        names = (
            tag,
            attributes.get("role") or "",
            attributes.get("class") or "",
            attributes.get("id") or "",
        )
        block = parent.block
        in_link = parent.link
        inlines = parent.inlines

        # Treat a custom element as a block unless it appears in running text.
        is_custom = "-" in tag
        is_custom_block = (
            is_custom and self.nodes[block].kind == CONTAINER and self._line_is_blank
        )
        if (tag in _KIND_BY_TAG or is_custom_block) and not is_invisible:
            self._end_run()
            style = self._styles.setdefault(
                (tag, attributes.get("class")), len(self._styles)
            )
            is_landmark = (
                tag in _LANDMARK_TAGS or attributes.get("role") in _LANDMARK_TAGS
            )
            depth = self.nodes[block].depth + 1
            kind = _KIND_BY_TAG.get(tag, CONTAINER)
            level = int(tag[1]) if kind in (TITLE, HEADING) else 0
            names_index = self._place_of(
                _add_attribute_names(names, attributes) if attributes else names
            )
            self.nodes.append(
                Node(block, depth, kind, style, names_index, is_landmark, level)
            )
            block = len(self.nodes) - 1
            self._block_tags[block] = tag
        else:
            in_link = in_link or "href" in attributes or tag == "label"
            # Ignore names inside `pre` and `code`, where they are used for syntax highlighting.
            if (is_custom or any(names[1:])) and not self._open_tags[
                "pre"
            ] + self._open_tags["code"]:
                self._inline_count += 1
                inlines = (
                    *inlines[1 - _MAX_INLINE_DEPTH :],
                    (self._inline_count, self._place_of(names)),
                )
        self._open.append(_OpenElement(tag, block, is_invisible, in_link, inlines))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags.get(tag):
            return
        while True:
            if self._open[-1].block != self._open[-2].block:
                self._end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._run.append((data, element))
            self._line_is_blank = self._line_is_blank and data.isspace()

    def _place_of(self, names: tuple[str, ...]) -> int:
        return self.names.setdefault(names, len(self.names))

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while True:
            element = self._open[-1]
            current_tag = (
                element.tag if element.unseen else self._block_tags[element.block]
            )
            if current_tag != "p" and current_tag not in tags_to_close:
                return
            self.handle_endtag(current_tag)

    def _end_run(self) -> None:
        run, self._run, self._line_is_blank = self._run, [], True
        if not run or not (
            text := _normalize_whitespace(fragment for fragment, _ in run)
        ):
            return
        node = self._add_leaf(self._open[-1].block, TEXT, text, run)
        self.texts[node] = text

        spans: dict[tuple[int, int], list[tuple[str, _OpenElement]]] = {}
        for fragment, element in run:
            for inline in element.inlines:
                spans.setdefault(inline, []).append((fragment, element))
        inline_nodes = {}
        for inline, span in spans.items():
            self.inline_texts[len(self.nodes)] = span_text = _normalize_whitespace(
                fragment for fragment, _ in span
            )
            inline_nodes[inline] = self._add_leaf(
                node, INLINE, span_text, span, names=inline[1]
            )
        if spans:
            self._pieces[node] = [
                (fragment, [inline_nodes[inline] for inline in element.inlines])
                for fragment, element in run
            ]

    def _add_leaf(
        self,
        parent: int,
        kind: int,
        text: str,
        run: list[tuple[str, _OpenElement]],
        names: int = 0,
    ) -> int:
        link_chars = min(
            sum(len(fragment) for fragment, element in run if element.link), len(text)
        )
        punct_chars = text.count(".") + text.count(",") + text.count("。")
        depth = self.nodes[parent].depth + 1
        self.nodes.append(
            Node(
                parent,
                depth,
                kind,
                0,
                names,
                characters=len(text),
                link_characters=link_chars,
                stops=punct_chars,
            )
        )
        return len(self.nodes) - 1


def _add_attribute_names(
    names: tuple[str, ...], attributes: dict[str, str | None]
) -> tuple[str, ...]:
    """Add class-like attributes to a block's names. A short `aria-label` counts as an ID, as both can name a topic."""
    tag, role, classes, ids = names
    label_words = (attributes.get("aria-label") or "").split()
    if 0 < len(label_words) <= _MAX_LABEL_WORDS:
        ids = f"{ids} {'-'.join(label_words)}"
    return (
        tag,
        role,
        " ".join([classes, *filter(None, map(attributes.get, _CLASS_LIKE_ATTRIBUTES))]),
        ids,
    )


def _normalize_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())
