"""Scanning texts for secrets with one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.text import read_corpus

LOWER = frozenset(b"abcdefghijklmnopqrstuvwxyz")
UPPER = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = frozenset(b"0123456789")
ALNUM = LOWER | UPPER | DIGITS
VALUE = ALNUM | frozenset(b"+/_.=-")
HEX = DIGITS | frozenset(b"abcdef")
QUOTE = frozenset(b"\"'")


class Step(NamedTuple):
    """A byte class that matches once, or optionally, or any number of times."""

    bytes: frozenset[int]
    optional: bool = False
    repeats: bool = False


class Rule(NamedTuple):
    """A secret: one of several heads, then a run of at least ``least`` bytes of ``tail``.

    The match goes to the end of the run. It counts if the run has ``length``
    bytes, or with ``total`` if the whole match has. The automaton counts to
    ``least`` only: counting to the length of each rule would multiply its states.
    """

    kind: str
    heads: tuple[tuple[Step, ...], ...]
    tail: frozenset[int]
    least: int
    length: int
    total: bool = False


def _word(word: str, any_case: bool = False) -> tuple[Step, ...]:
    return tuple(Step(frozenset((c.lower() + c.upper() if any_case else c).encode())) for c in word)


_ASSIGNS = (
    Step(QUOTE, optional=True), Step(frozenset(b" "), True, True), Step(frozenset(b":=")),
    Step(frozenset(b" "), True, True), Step(QUOTE, optional=True),
)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Assigned values, cloud access keys and long hexadecimal strings, then keys with a prefix of their issuer.
RULES = (
    Rule("assign", tuple(_word(w, any_case=True) + _ASSIGNS for w in _KEYWORDS), VALUE, 1, 12),
    Rule("access", (_word("AKIA"),), UPPER | DIGITS, 1, 18, total=True),
    Rule("hex", ((),), HEX, 16, 16),
    Rule("github", tuple(_word(w) for w in ("ghp_", "gho_", "ghs_", "ghu_", "ghr_")), ALNUM, 1, 36),
    Rule("slack", tuple(_word(w) for w in ("xoxb-", "xoxp-", "xoxa-", "xoxr-")), ALNUM | {ord("-")}, 1, 20),
    Rule("google", (_word("AIza"),), ALNUM | frozenset(b"_-"), 1, 35),
)


class Automaton(NamedTuple):
    """``table[state][byte]`` is the next state; ``found[state]`` has the rules that match there."""

    table: list[list[int]]
    found: list[tuple[int, ...]]


def compile_rules(sequences: list[tuple[int, tuple[Step, ...]]], anywhere: bool) -> Automaton:
    """One minimal deterministic automaton for all ``sequences`` of (rule, steps).

    With ``anywhere`` a match may start at any byte. Subset construction turns sets
    of positions into states; states that no continuation can tell apart are then
    merged, by refining a partition until each part has the same moves.
    """

    def reach(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        out, todo = set(), list(places)
        while todo:
            place = seq, at = todo.pop()
            if place not in out:
                out.add(place)
                steps = sequences[seq][1]
                if at < len(steps) and steps[at].optional:
                    todo.append((seq, at + 1))
        return frozenset(out)

    start = {(i, 0) for i in range(len(sequences))}
    first = reach(start)
    states, table, todo = {first: 0}, [], [first]
    for state in todo:
        row = []
        for byte in range(256):
            after = set(start) if anywhere else set()
            for seq, at in state:
                steps = sequences[seq][1]
                if at < len(steps) and byte in steps[at].bytes:
                    after.add((seq, at if steps[at].repeats else at + 1))
            target = reach(after)
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
        table.append(row)
    found = [tuple(sorted({sequences[s][0] for s, at in state if at == len(sequences[s][1])})) for state in todo]

    part = {f: i for i, f in enumerate(dict.fromkeys(found))}
    block = [part[f] for f in found]
    while True:
        moves: dict[tuple[int, ...], int] = {}
        finer = [moves.setdefault((block[s], *(block[t] for t in table[s])), len(moves)) for s in range(len(table))]
        if len(moves) == len(set(block)):
            break
        block = finer
    of = {b: s for s, b in reversed(list(enumerate(block)))}
    order = sorted(of, key=of.get)
    name = {b: i for i, b in enumerate(order)}
    return Automaton([[name[block[t]] for t in table[of[b]]] for b in order], [found[of[b]] for b in order])


def _sequences(rule: Rule) -> list[tuple[Step, ...]]:
    return [head + (Step(rule.tail),) * rule.least for head in rule.heads]


@cache
def _scanners() -> tuple[Automaton, list[Automaton]]:
    """The automaton over all rules, and one for each rule that reads a match backwards."""
    forward = compile_rules([(i, s) for i, rule in enumerate(RULES) for s in _sequences(rule)], anywhere=True)
    return forward, [compile_rules([(0, s[::-1]) for s in _sequences(rule)], anywhere=False) for rule in RULES]


def _first_start(back: Automaton, data: bytes, end: int, least: int) -> int:
    """The leftmost start, not before ``least``, of a match of ``back``'s rule that ends at ``end``; -1 if none."""
    state, best, at = 0, -1, end
    dead = [all(t == s for t in row) and not f for s, (row, f) in enumerate(zip(back.table, back.found, strict=True))]
    while at > least and not dead[state]:
        at -= 1
        state = back.table[state][data[at]]
        if back.found[state]:
            best = at
    return best


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in ``text`` in characters, by start and then by rule.

    For each rule, matches are the leftmost ones that don't overlap; those that are
    too short are dropped, but what they cover is not searched again.
    """
    data = text.encode("utf-8", "replace")
    forward, backward = _scanners()
    table, hit = forward.table, [bool(f) for f in forward.found]
    state, ends, spans = 0, [0] * len(RULES), []
    row = table[0]
    for at, byte in enumerate(data):
        state = row[byte]
        row = table[state]
        if hit[state]:
            for i in forward.found[state]:
                if at < ends[i]:
                    continue
                rule = RULES[i]
                start = _first_start(backward[i], data, at + 1, ends[i])
                if start < 0:
                    continue
                run = at + 1 - rule.least
                end = at + 1
                while end < len(data) and data[end] in rule.tail:
                    end += 1
                ends[i] = end
                if end - (start if rule.total else run) >= rule.length:
                    spans.append((start, i, end))
    spans.sort()
    out, chars, seen = [], 0, 0
    for start, i, end in spans:
        chars += len(data[seen:start].decode())
        seen = start
        out.append((chars, chars + end - start, RULES[i].kind))  # a match has only one-byte characters
    return out


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in a struct ``doc`` with ``secrets``, an array of (start, end, kind).

    Positions are characters, the end exclusive. NULL and empty texts have none;
    repeated rows are scanned as rows of their own; any other column may have any
    name or value. Each text is read once, byte by byte, by one automaton that
    knows all rules, in the task that read it, without a shuffle.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_secrets(t) if t else [] for t in texts])

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), scan(docs[text]).alias("secrets"))


def _listed(spans):
    """``spans`` as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of the three general kinds counted and digested, and all spans."""
    found = scan_secrets(read_corpus(spark, folder, "documents"))
    general = ("assign", "access", "hex")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in general]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, general, strict=True)]
    base = F.filter("secrets", lambda s: s["kind"].isin(*general))
    return found.select(
        "doc.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
