"""JSON texts that end too early: what is still open where they end, and how they could go on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'
_CUT_STRING = r'(?s)".*'
_CUT_ESCAPE = r"(?s)^(?:[^\\]++|\\[^u]|\\u[0-9a-fA-F]{4})*+(\\(?:u[0-9a-fA-F]{0,3})?)$"
_CUT_NUMBER = r"(?:-|[0-9][.eE]|[eE][+-])$"


def _open_brackets(text: Column) -> Column:
    """The brackets that ``text``, without strings, leaves open, innermost first."""
    brackets = F.regexp_extract_all(text, F.lit(r"[\[\]{}]"), F.lit(0))
    step = lambda held, b: F.when(b.isin("[", "{"), F.concat(b, held)).otherwise(F.substr(held, F.lit(2)))
    return F.aggregate(brackets, F.lit(""), step)


def _rest_of_word(text: Column) -> Column:
    """What a true, false or null cut through at the end of ``text`` lacks; NULL if there is none."""
    begun = F.regexp_extract(text, "[a-z]+$", 0)
    rest = [F.when(F.startswith(F.lit(w), begun), F.substr(F.lit(w), F.length(begun) + 1)) for w in ("true", "false", "null")]
    return F.when(begun != "", F.coalesce(*rest))


def complete_json(df: DataFrame, column: str) -> DataFrame:
    """Adds to each row the shortest way in which the JSON text ``column`` could go on to its end.

    ``completed`` is the text with all that it leaves open closed; it is valid JSON exactly if ``column`` is the beginning
    of some. ``still_open`` has the brackets that were open, innermost first, and ``is_between`` tells whether the text
    ends between values, so that nothing but the open brackets was cut through.
    """
    text = F.regexp_replace(column, _STRING, "S")
    df = df.withColumn("_text", text).withColumn("_cut", F.regexp_extract("_text", _CUT_STRING, 0))
    before = F.substr(F.col("_text"), F.lit(1), F.length("_text") - F.length("_cut"))
    df = df.withColumn("_text", F.when(F.col("_cut") != "", F.concat(before, F.lit("S"))).otherwise(F.col("_text")))
    df = df.withColumn("still_open", _open_brackets(F.col("_text")))

    escape = F.length(F.regexp_extract("_cut", _CUT_ESCAPE, 1))
    escape = F.when(escape == 0, "").when(escape == 1, "\\").otherwise(F.substr(F.lit("0000"), escape - 1))
    # The mark keeps a key cut through from repeating an earlier one.
    token = F.when(F.col("_cut") != "", F.concat(escape, F.lit('~"')))
    token = F.coalesce(token, _rest_of_word(F.col("_text")), F.when(F.col("_text").rlike(_CUT_NUMBER), "0"), F.lit(""))
    in_object = F.startswith("still_open", F.lit("{"))
    value = (
        F.when(F.col("_text").rlike(r":\s*$"), "null")
        .when(F.col("_text").rlike(r",\s*$"), F.when(in_object, '"~":null').otherwise("null"))
        .when(in_object & F.col("_text").rlike(r"[{,]\s*S\s*$"), ":null")
        .otherwise("")
    )
    df = df.withColumn("_rest", F.concat(token, value))
    completed = F.concat(F.col(column), F.col("_rest"), F.translate("still_open", "[{", "]}"))
    return df.withColumn("completed", completed).withColumn("is_between", F.col("_rest") == "").drop("_text", "_cut", "_rest")
