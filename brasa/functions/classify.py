"""Ordered keyword classification of incident text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.rules import DEFAULT_RULES, Rules


def classify(text_core: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The first rule whose keyword occurs in the upper-cased text; the default label otherwise.

    Keywords are plain substrings (accent-sensitive), so ``CASABLANCA`` matches ``CASA``.
    NULL text gets the default label.
    """
    return classify_upper(F.upper(text_core), rules)


def classify_upper(upper: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """``classify`` for text that is already upper-cased."""
    expr = None
    for label, keywords in rules.incident_rules:
        cond = None
        for kw in keywords:
            hit = upper.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(rules.default_label)
    return expr.otherwise(F.lit(rules.default_label))
