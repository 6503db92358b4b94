"""The visible lines of a web page, by built-in functions alone."""

from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from yeartwo.llm.expressions import collection_literal, let, null_to_empty

# Elements that do not end a line of text.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture
    q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
    """.split())

# Elements whose content is not part of the page's text.
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

_HIDDEN_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|({'|'.join(sorted(HIDDEN_TAGS))})(?:\s[^<>]*+)?(?<!/)>.*?(?:</\1\s*>|\z)"
    rf"|/?(?:{'|'.join(sorted(INLINE_TAGS))})(?:[\s/][^<>]*+)?>)"
)
_TAG_PATTERN = r"<[/!?a-zA-Z][^<>]*+>\s*+"
# Browsers take the oldest names, and numbers, without their semicolon too.
_BARE_ENTITY_NAMES = [name for name in html5 if not name.endswith(";")]
_ENTITY_NAMES = [
    f"{name};" for name in [*name2codepoint, "apos", *_BARE_ENTITY_NAMES]
] + _BARE_ENTITY_NAMES
_ENTITY_PATTERN = (
    r"^(#[0-9]{1,7}(?![0-9]);?|#[xX][0-9a-fA-F]{1,6}(?![0-9a-fA-F]);?|[a-zA-Z0-9]{2,8};"
    rf"|{'|'.join(_BARE_ENTITY_NAMES)})"
)
_MAX_ENTITY_LENGTH = 9


def extract_visible_text(html: Column | str) -> Column:
    """All text of a page, menus and footers included, with a line break wherever a block starts or ends.

    Null gives an empty text. Numbered characters and the named ones of HTML 4 are decoded, as a browser does it.
    """
    broken = regexp_replace(
        regexp_replace(null_to_empty(html), _HIDDEN_PATTERN, ""),
        f"{_TAG_PATTERN}(?:{_TAG_PATTERN})*+",
        "\n",
    )
    parts = split(btrim(broken, lit("\n")), "&")
    return array_join(
        transform(
            parts, lambda part, at: when(at == 0, part).otherwise(_decode_entity(part))
        ),
        "",
    )


def _decode_entity(after_ampersand: Column) -> Column:
    named = collection_literal(
        {name: html5[name] for name in _ENTITY_NAMES}, "map<string,string>"
    )

    def replace(name: Column) -> Column:
        numbered = _decode_numeric_entity(btrim(name, lit(";")))
        character = when(name.startswith("#"), numbered).otherwise(
            try_element_at(named, name)
        )
        rest = substr(after_ampersand, length(name) + 1)
        return coalesce(concat(character, rest), concat(lit("&"), after_ampersand))

    return let(
        regexp_extract(
            substring(after_ampersand, 1, _MAX_ENTITY_LENGTH), _ENTITY_PATTERN, 1
        ),
        replace,
    )


def _decode_numeric_entity(name: Column) -> Column:
    """The character that ``#233`` or ``#xE9`` stands for; null if the number is no character."""
    is_hex = lower(name).startswith("#x")
    code = (
        when(is_hex, conv(substr(name, lit(3)), 16, 10))
        .otherwise(substr(name, lit(2)))
        .cast("long")
    )
    is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    # In a page, the numbers from 128 to 159 mean the quotes and dashes of Windows-1252, not control characters.
    western = collection_literal(
        [unescape(f"&#{number};") for number in range(128, 160)], "array<string>"
    )
    return when(code.between(128, 159), western[(code - 128).cast("int")]).when(
        is_character, character
    )
