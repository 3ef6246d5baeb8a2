"""Column -> Column functions: text cleaning, dates, units, classification, location."""

from brasa.functions.classify import classify
from brasa.functions.dates import local_date, local_hour, local_timestamp, parse_instant, utc_wall_time
from brasa.functions.format import format_dates, stringify
from brasa.functions.handles import handle_form, mention_handle
from brasa.functions.location import location, strip_radio_codes, strip_unit_code, strip_words
from brasa.functions.text import (
    clean_text,
    normalize_dashes,
    single_line,
    squeeze,
    strip_dispatch_prefix,
    strip_urls,
    tokenize,
)
from brasa.functions.units import (
    canonical_units,
    describe_unit,
    join_units,
    split_units,
    unit_codes,
    unit_prefix,
    unit_prefixes,
)

__all__ = [
    "canonical_units",
    "classify",
    "clean_text",
    "describe_unit",
    "format_dates",
    "handle_form",
    "join_units",
    "local_date",
    "local_hour",
    "local_timestamp",
    "location",
    "mention_handle",
    "normalize_dashes",
    "parse_instant",
    "single_line",
    "split_units",
    "squeeze",
    "stringify",
    "strip_dispatch_prefix",
    "strip_radio_codes",
    "strip_unit_code",
    "strip_urls",
    "strip_words",
    "tokenize",
    "unit_codes",
    "unit_prefix",
    "unit_prefixes",
    "utc_wall_time",
]
