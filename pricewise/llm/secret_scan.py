"""Credentials left in texts: passwords, access keys and tokens, found by all rules in one pass."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like, and how long it, or the given group of it, must be.

    A match that is too short is dropped, and the search goes on behind it.
    """

    kind: str
    pattern: str
    at_least: int = 1
    group: int = 0
    any_case: bool = False


#: Secrets of any service.
GENERAL = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\ *[:=]\ *["']?([A-Za-z0-9+/_.=\-]+)""", 6, group=2, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{6,}", 24),  # counting to 24 in the automaton would take many more states
]
#: Tokens with a published prefix, key files and addresses that hold a password.
SERVICES = [
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9\-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("login", r"://[A-Za-z0-9._%+\-]+:[A-Za-z0-9._%+~!$&*=\-]+@"),
]


def _either_case(pattern: str) -> str:
    """The pattern with each letter outside of sets in both cases."""
    return re.sub(r"\[[^]]*\]|\\.|[A-Za-z]", lambda m: f"[{m[0].upper()}{m[0].lower()}]" if m[0].isalpha() else m[0], pattern)


class Scanner:
    """Finds the secrets of several rules in one pass over a text."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.automaton = Automaton([_either_case(r.pattern) if r.any_case else r.pattern for r in rules])
        self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def spans(self, text: bytes | None) -> list[tuple[str, int, int]]:
        """``kind, start, end`` of the secrets in a UTF-8 text by start, then rule, in code points, ``end`` exclusive."""
        found = []
        for i, start, end in self.automaton.matches(text or b""):
            rule = self.rules[i]
            if len(self.exact[i].fullmatch(text, start, end)[rule.group]) >= rule.at_least:
                found.append((start, i, end))
        if found and not text.isascii():
            # Matches are ASCII; bytes that continue a character before them do not count.
            places = np.cumsum(np.frombuffer(text, "u1") & 0xC0 != 0x80)
            found = [(int(places[start]) - 1, i, int(places[end - 1])) for start, i, end in found]
        return [(self.rules[i].kind, start, end) for start, i, end in sorted(found)]


def secret_spans(text: Column, rules: list[Rule] | None = None) -> Column:
    """All secrets in a text as an array of ``kind, start, end``, by start and then in the order of the rules.

    Null and empty texts have none.  The automaton is built once, before any
    task starts, and sent to all of them.
    """
    scanner = Scanner(rules or GENERAL + SERVICES)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(t)] for t in texts], dtype=object)

    return of_texts(text.cast("binary"))
