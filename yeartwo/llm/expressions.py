"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, passing it to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(value)), data_type)
