"""Account handles as typed by operators and as they appear in post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.functions.text import UNICODE_WHITESPACE

# The handle after '@' at the very start of a reply or repost.
_REPOST_PATTERN = r"^RT @([A-Za-z0-9_]+):"
_REPLY_PATTERN = r"^@([A-Za-z0-9_]+)"


def handle_form(handle: Column) -> Column:
    """Canonical account form: surrounding white space trimmed, one leading '@' removed, lower-cased."""
    trimmed = F.btrim(handle, F.lit(UNICODE_WHITESPACE))
    return F.lower(F.regexp_replace(trimmed, r"^@", ""))


def mention_handle(text: Column) -> Column:
    """Lower-cased handle a post reposts ('RT @h:') or replies to ('@h'); NULL otherwise."""
    rt = F.regexp_extract(text, _REPOST_PATTERN, 1)
    rp = F.regexp_extract(text, _REPLY_PATTERN, 1)
    return F.lower(F.when(rt != "", rt).when(rp != "", rp))


def is_repost(text: Column) -> Column:
    """True for text starting 'RT @handle:'."""
    return F.coalesce(text.rlike(_REPOST_PATTERN), F.lit(False))
