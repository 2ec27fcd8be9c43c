"""Extract titles, scripts, links and text from stored HTML.

Every pattern consumes comments and scripts as whole units, so markup inside them is ignored. All
quantifiers are possessive and unclosed elements extend to the end of the page. Matching therefore
takes linear time and avoids deep recursion, even on large or malformed pages.
"""

from __future__ import annotations

import sys
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from pagetide.functions.text import extract_first_match

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_END = r"(?:>|\z)"


def _opening_tag_pattern(tag: str) -> str:
    return f"<{tag}{_TAG_NAME_END}{_ATTRIBUTES}{_TAG_END}"


def _closing_tag_pattern(tag: str) -> str:
    return rf"(?:</{tag}{_TAG_NAME_END}[^>]*+{_TAG_END}|\z)"


def _raw_text_pattern(tag: str) -> str:
    return f"(?:[^<]++|<(?!/{tag}{_TAG_NAME_END}))*+"


def _raw_element_pattern(tag: str) -> str:
    return (
        _opening_tag_pattern(tag) + _raw_text_pattern(tag) + _closing_tag_pattern(tag)
    )


_COMMENT = r"<!--(?:[^-]++|-(?!->))*+(?:-->|\z)"
_COMMENT_OR_SCRIPT = f"{_COMMENT}|{_raw_element_pattern('script')}"


def _until_tags_pattern(*tags: str) -> str:
    return f"(?:[^<]++|{_COMMENT_OR_SCRIPT}|<(?!(?:{'|'.join(tags)}){_TAG_NAME_END}))*+"


_TITLE = (
    rf"(?i)\A{_until_tags_pattern('title', '/head', 'body')}{_opening_tag_pattern('title')}"
    rf"({_until_tags_pattern('/title', '/head', 'body')})</title{_TAG_NAME_END}"
)
_SCRIPT_TEXT = f"(?i)(?=<)(?:{_COMMENT}|{_opening_tag_pattern('script')}({_raw_text_pattern('script')}){_closing_tag_pattern('script')})"
_ANCHOR_ATTRIBUTES = (
    f"(?i)(?=<)(?:{_COMMENT_OR_SCRIPT}|<a{_TAG_NAME_END}({_ATTRIBUTES}){_TAG_END})"
)
_OTHER_ATTRIBUTE = (
    r"""(?!href[\s=])[^\s/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+"""
)
_QUOTED_HREF = rf"""(?is)\A(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+(["'])(.*?)\1"""
_HEAD = rf"(?i)\A{_until_tags_pattern('/head', 'body')}(?=<)"
_INVISIBLE = f"(?i)(?=<)(?:{_COMMENT_OR_SCRIPT}|{_raw_element_pattern('style')}|{_raw_element_pattern('title')}|<[/!?a-z]{_ATTRIBUTES}{_TAG_END})"

_ENTITY_OR_TEXT = r"&#?[A-Za-z0-9]++;|&|[^&]++"
_NAMED_ENTITIES = {**name2codepoint, "apos": ord("'")}
_SURROGATES = (0xD800, 0xDFFF)
_UTF32_BYTE_ORDER_MARK = "0000FEFF"


def decode_entities(text: Column) -> Column:
    """Decode decimal, hexadecimal and HTML 4 named entities, plus `&apos;`, in one pass. Leave others unchanged."""
    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    decoded = zip_with(
        tokens,
        transform(tokens, _parse_entity_code_point),
        lambda token, code_point: coalesce(_code_point_to_char(code_point), token),
    )
    return when(text.contains("&"), array_join(decoded, "")).otherwise(text)


def _parse_entity_code_point(piece: Column) -> Column:
    """Return the code point of an HTML entity, or null if `piece` is not an entity."""
    entity_map = str_to_map(
        lit(
            ",".join(
                f"&{name};:{code_point}" for name, code_point in _NAMED_ENTITIES.items()
            )
        )
    )
    decimal = extract_first_match(piece, r"\A&#0*+([0-9]{1,7});")
    hexadecimal = conv(
        extract_first_match(piece, r"\A&#[xX]0*+([0-9a-fA-F]{1,6});"), 16, 10
    )
    return when(
        piece.startswith("&"),
        coalesce(decimal, hexadecimal, try_element_at(entity_map, piece)),
    ).cast("int")


def _code_point_to_char(code_point: Column) -> Column:
    """Return the character for a code point, or null if the code point is invalid."""
    encoded = unhex(
        concat(lit(_UTF32_BYTE_ORDER_MARK), lpad(F.hex(code_point), 8, "0"))
    )
    return when(
        code_point.between(1, sys.maxunicode) & ~code_point.between(*_SURROGATES),
        decode(encoded, "UTF-32"),
    )


def head_title(html: Column) -> Column:
    """Extract the undecoded text of the first `<title>` in the head, or null if there is none."""
    return extract_first_match(html, _TITLE)


def script_texts(html: Column) -> Column:
    """Extract the raw text of each non-empty script, in document order."""
    return array_remove(regexp_extract_all(html, lit(_SCRIPT_TEXT), 1), "")


def link_hrefs(html: Column) -> Column:
    """Extract the quoted, non-empty `href` values of the page's links without decoding them."""
    anchors = regexp_extract_all(html, lit(_ANCHOR_ATTRIBUTES), 1)
    return array_remove(
        transform(
            anchors, lambda attributes: regexp_extract(attributes, _QUOTED_HREF, 2)
        ),
        "",
    )


def body_text(html: Column) -> Column:
    """Extract the undecoded visible text by stripping the head, markup, scripts, styles and titles."""
    return regexp_replace(regexp_replace(html, _HEAD, ""), _INVISIBLE, " ")
