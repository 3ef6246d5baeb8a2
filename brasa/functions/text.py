"""Text cleaning for dispatch posts, built from JVM-side string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.rules import ASCII_SPACE_CLASS, WORD_CHAR_CLASS

# Every character Python's str.strip() removes: the Unicode white space set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A lower-case http or https link, up to the next white space.
URL_PATTERN = r"https?://[^ \t\n\x0B\f\r]+"

# En dash, em dash and minus sign, each replaced by '-'.
DASHES = "–—−"

# Characters a Java '.' does not match (line terminators).
_LINE_TERMINATORS = r"\n\r\x{85}\x{2028}\x{2029}"

# A leading "SALE/SALEN <units> A " clause ("leaves for"), up to the first standalone A.
# Word boundaries are spelled out so the result does not depend on the JDK's \b.
DISPATCH_PREFIX_PATTERN = (
    rf"(?i)^{ASCII_SPACE_CLASS}*SALEN?(?!{WORD_CHAR_CLASS})[^{_LINE_TERMINATORS}]*?"
    rf"(?<!{WORD_CHAR_CLASS})A{ASCII_SPACE_CLASS}+"
)


def single_line(text: Column) -> Column:
    """NULL becomes '', each line feed a space; Unicode white space is stripped at both ends."""
    flat = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    return F.btrim(flat, F.lit(UNICODE_WHITESPACE))


def strip_urls(text: Column) -> Column:
    """Deletes lower-case http(s) links."""
    return F.regexp_replace(text, URL_PATTERN, "")


def normalize_dashes(text: Column) -> Column:
    """En dash, em dash and minus sign become '-'."""
    return F.translate(text, DASHES, "---")


def squeeze(text: Column) -> Column:
    """Collapses runs of ASCII white space (not NBSP) to one space and trims spaces."""
    return F.btrim(F.regexp_replace(text, ASCII_SPACE_CLASS + "+", " "), F.lit(" "))


def clean_text(text: Column) -> Column:
    """text_clean: links removed, dashes unified, white space squeezed."""
    return squeeze(normalize_dashes(strip_urls(text)))


def strip_dispatch_prefix(text: Column) -> Column:
    """text_core: the cleaned text without its leading SALE/SALEN ... A clause."""
    return F.regexp_replace(text, DISPATCH_PREFIX_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Upper-cases and splits on single spaces; punctuation stays on its token."""
    return F.split(F.upper(text), " ")
