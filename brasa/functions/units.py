"""Responding-unit codes: extraction, canonical form, prefixes and descriptions.

Codes are read from the upper-cased text as whole space-separated tokens, so a
code with punctuation attached ("B-7,") is not a unit. Extraction uses
``regexp_extract_all`` rather than higher-order functions so the projection
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.rules import DEFAULT_RULES, Rules

# Token edges: preceded and followed by a space or the end of the string.
_TOKEN_START = r"(?<![^ ])"
_TOKEN_END = r"(?![^ ])"


def _hyphen_insert_pattern(rules: Rules) -> str:
    return rf"{_TOKEN_START}({rules.prefix_alternation})([0-9]{{1,3}}){_TOKEN_END}"


def _unit_token_pattern(rules: Rules, hyphen: str = "-?") -> str:
    return rf"{_TOKEN_START}(({rules.prefix_alternation}){hyphen}[0-9]{{1,3}}){_TOKEN_END}"


def canonical_units(upper_text: Column, rules: Rules = DEFAULT_RULES, legacy: bool = False) -> Column:
    """Inserts the missing hyphen in unit tokens (B12 -> B-12) of upper-cased text.

    ``legacy=True`` reproduces the historical behaviour in which every unhyphenated
    code came out as the literal ``1-2``.
    """
    replacement = "1-2" if legacy else "$1-$2"
    return F.regexp_replace(upper_text, _hyphen_insert_pattern(rules), replacement)


def unit_codes(text_core: Column, rules: Rules = DEFAULT_RULES, upper: bool = False) -> Column:
    """Unit codes of a text in order, repeats kept, hyphenated (ARRAY<STRING>).

    ``upper=True`` says the text is already upper-cased.
    """
    upper = text_core if upper else F.upper(text_core)
    if rules.hyphenate_units:
        upper = canonical_units(upper, rules)
    return F.regexp_extract_all(upper, F.lit(_unit_token_pattern(rules)), 1)


def unit_prefixes(text_core: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Leading letters of each unit code, aligned with ``unit_codes``."""
    upper = F.upper(text_core)
    return F.regexp_extract_all(upper, F.lit(_unit_token_pattern(rules)), 2)


def unit_prefix(code: Column) -> Column:
    """Leading letters of one code; '' when it has none."""
    return F.regexp_extract(code, r"^([A-Z]+)", 1)


def describe_unit(prefix: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Dictionary description of a unit prefix; NULL when unknown."""
    mapping = F.create_map(*[F.lit(x) for kv in rules.units.items() for x in kv])
    return F.try_element_at(mapping, prefix)


def join_units(codes: Column) -> Column:
    """Codes joined by ', '; an empty or NULL list gives ''."""
    return F.coalesce(F.concat_ws(", ", codes), F.lit(""))


def split_units(unidades: Column) -> Column:
    """The codes of a stored ``unidades`` string; '' and NULL give an empty list."""
    return F.when((unidades.isNull()) | (unidades == ""), F.array().cast("array<string>")).otherwise(
        F.split(unidades, ", ")
    )
