"""Regular-expression access to the few HTML elements the status pages carry.

The pages are small and regular, so a DOM is not needed; the patterns accept any attribute
order, extra classes, single or double quotes, nested inline tags and a body cut short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_tag(tag: str, cls: str) -> str:
    """Pattern of an opening tag whose class list contains the token ``cls``."""
    return (rf"<{tag}\b[^>]*?\bclass\s*=\s*[\"'](?:[^\"']*\s)?{cls}(?:\s[^\"']*)?[\"'][^>]*>")


def id_tag(tag: str, ident: str) -> str:
    """Pattern of an opening tag with ``id="ident"``."""
    return rf"<{tag}\b[^>]*?\bid\s*=\s*[\"']{ident}[\"'][^>]*>"


def any_tag(tag: str) -> str:
    return rf"<{tag}\b[^>]*>"


def first_inner(html: Column, open_pattern: str, tag: str) -> Column:
    """Inner markup of the first matching element, up to its closing tag or the end of the
    text when the body was cut short; NULL when there is no such element."""
    pattern = rf"(?s){open_pattern}(.*?)(?:</{tag}\s*>|$)"
    return F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)


def first_open_tag(html: Column, open_pattern: str) -> Column:
    """The first matching opening tag itself, or NULL."""
    return F.get(F.regexp_extract_all(html, F.lit(f"(?s)({open_pattern})"), 1), 0)


def attribute(tag_text: Column, attr: str) -> Column:
    """Value of an attribute in an opening tag (entities decoded), or NULL."""
    value = F.get(F.regexp_extract_all(tag_text, F.lit(rf"\b{attr}\s*=\s*[\"']([^\"']*)[\"']"), 1), 0)
    return decode_entities(value)


def decode_entities(text: Column) -> Column:
    """Decode the named character references that occur in status pages; '&amp;' last so that
    an escaped reference is not decoded twice."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&apos;", "'"), ("&nbsp;", " ")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def element_text(inner: Column) -> Column:
    """Text content of an element: nested tags removed, entities decoded."""
    return decode_entities(F.regexp_replace(inner, r"<[^>]*>", ""))


def rstrip_ws(text: Column) -> Column:
    """Remove trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\s+$", "")


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
