"""Location text: the incident text minus radio codes, a lone unit code and incident words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.functions.text import squeeze
from brasa.rules import DEFAULT_RULES, Rules


def strip_radio_codes(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Radio codes such as 10-0-1 become a space (no word boundaries: 1050 also goes)."""
    return F.regexp_replace(text, rules.radio_code_pattern, " ")


def strip_unit_code(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Blanks the text only when all of it is one unit code."""
    return F.regexp_replace(text, rules.unit_pattern, " ")


def strip_words(text: Column, words: tuple[str, ...] = DEFAULT_RULES.noise_words) -> Column:
    """Each listed word becomes a space, in any ASCII case, also inside longer words."""
    pattern = "(?i)" + "|".join(re.escape(w) for w in words)
    return F.regexp_replace(text, pattern, " ")


def location_text(text_core: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The location words of the incident text, before the suffix ('' when none)."""
    return squeeze(strip_words(strip_unit_code(strip_radio_codes(text_core, rules), rules), rules.noise_words))


def location(text_core: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """ubicacion: cleaned location with the suffix appended; NULL when nothing is left."""
    raw = location_text(text_core, rules)
    return F.when(F.length(raw) > 0, F.concat(raw, F.lit(rules.location_suffix)))
