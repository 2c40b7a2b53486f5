"""One deterministic automaton for many search patterns.

Each pattern becomes an automaton that finds its leftmost, longest matches and
starts anew after each.  Subset construction turns their combination into one
table of transitions, and minimisation merges states that behave alike.  A text
is then read once, byte by byte, for all patterns.

Patterns are plain characters, ``\\`` escapes, ``[...]`` sets of ASCII
characters, groups, ``|`` and the repeats ``?``, ``*``, ``+``, ``{m}``, ``{m,}``
and ``{m,n}``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

#: Ends every text; no pattern may match it.
STOP = 10


class Part(NamedTuple):
    """A piece of a pattern: whether it can be empty, and the places at which it can begin and end."""

    empty: bool
    first: frozenset[int]
    last: frozenset[int]


class Pattern:
    """The places of a pattern, each with the bytes it takes and the places that can follow."""

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self.bytes: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        whole = self._choice()
        if self.at < len(text) or whole.empty or any(STOP in b for b in self.bytes):
            raise ValueError(f"not a search pattern: {text!r}")
        self.first, self.last = whole.first, whole.last
        self.before = [{p for p, after in enumerate(self.after) if q in after} for q in range(len(self.after))]

    def _next(self, *wanted: str) -> bool:
        found = self.text[self.at : self.at + 1] in wanted and self.at < len(self.text)
        self.at += found
        return found

    def _choice(self) -> Part:
        part = self._sequence()
        while self._next("|"):
            other = self._sequence()
            part = Part(part.empty or other.empty, part.first | other.first, part.last | other.last)
        return part

    def _sequence(self) -> Part:
        part = Part(True, frozenset(), frozenset())
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            part = self._joined(part, self._repeated())
        return part

    def _joined(self, a: Part, b: Part) -> Part:
        for place in a.last:
            self.after[place] |= b.first
        return Part(a.empty and b.empty, a.first | b.first if a.empty else a.first, a.last | b.last if b.empty else b.last)

    def _repeated(self) -> Part:
        start = self.at
        part = self._single()
        least, most = 1, 1
        if self._next("?"):
            least = 0
        elif self._next("*"):
            least, most = 0, None
        elif self._next("+"):
            most = None
        elif self._next("{"):
            bounds, _, rest = self.text[self.at :].partition("}")
            low, comma, high = bounds.partition(",")
            least, most = int(low), int(high) if high else None if comma else int(low)
            self.at = len(self.text) - len(rest)
        resume, whole = self.at, None
        for nth in range(max(least, most or 1)):
            if nth:  # one more copy of the piece
                self.at = start
                part = self._single()
            if most is None and nth + 1 >= least:
                self._joined(part, part)
            piece = Part(part.empty or nth >= least, part.first, part.last)
            whole = piece if whole is None else self._joined(whole, piece)
        self.at = resume
        return whole

    def _single(self) -> Part:
        if self._next("("):
            part = self._choice()
            if not self._next(")"):
                raise ValueError(f"missing ) in {self.text!r}")
            return part
        taken = self._set() if self._next("[") else {self._character()}
        self.bytes.append(frozenset(taken))
        self.after.append(set())
        return Part(False, frozenset([len(self.bytes) - 1]), frozenset([len(self.bytes) - 1]))

    def _character(self) -> int:
        self._next("\\")
        self.at += 1
        return ord(self.text[self.at - 1])

    def _set(self) -> set[int]:
        taken: set[int] = set()
        while not self._next("]"):
            low = high = self._character()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._character()
            taken |= set(range(low, high + 1))
        return taken

    def step(self, threads: tuple[frozenset[int], ...], byte: int) -> tuple[tuple[frozenset[int], ...], bool]:
        """Where all possible matches stand after one more byte, and whether one ended before it.

        ``threads`` has the places of matches by where they started, the first
        start first.  A complete match ends all that started later.
        """
        moved = [frozenset(q for p in places for q in self.after[p] if byte in self.bytes[q]) for places in threads]
        complete = bool(threads) and not self.last.isdisjoint(threads[0])
        if complete and moved[0]:
            if self.last.isdisjoint(moved[0]):
                raise ValueError(f"a match of {self.text!r} could need bytes far behind its end")
            return (moved[0],), False
        fresh = frozenset(q for q in self.first if byte in self.bytes[q])
        kept, seen = [], set()
        for places in [fresh] if complete else [*moved, fresh]:
            places = places - seen
            seen |= places
            if places:
                kept.append(places)
        if any(not self.last.isdisjoint(places) for places in kept[1:]):
            raise ValueError(f"matches of {self.text!r} could overlap")
        return (tuple(kept[:1]) if kept and not self.last.isdisjoint(kept[0]) else tuple(kept)), complete

    def start(self, data: bytes, floor: int, end: int) -> int:
        """Where the longest match that ends at ``end`` starts, at ``floor`` or later."""
        at, best = end - 1, end
        places = {p for p in self.last if data[at] in self.bytes[p]}
        while places:
            if not self.first.isdisjoint(places):
                best = at
            at -= 1
            if at < floor:
                break
            places = {p for q in places for p in self.before[q] if data[at] in self.bytes[p]}
        return best


def _minimal(follow: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that give equal outputs for every input; the first state stays first."""
    block = np.unique(output, axis=0, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([block, block[follow]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    kept, renamed = np.unique(block, return_index=True)[1], np.empty(block.max() + 1, "i8")
    order = np.argsort(kept)  # by first appearance
    renamed[order] = np.arange(len(order))
    return renamed[block[follow[kept[order]]]], output[kept[order]]


def _explored(start, step, symbols: range) -> tuple[np.ndarray, np.ndarray]:
    """Number all states that can be reached and tabulate ``step``: the state that follows, and what it gives out."""
    number, follow, output = {start: 0}, [], []
    for state in (waiting := [start]):
        row = [step(state, symbol) for symbol in symbols]
        for then, _ in row:
            if then not in number:
                number[then] = len(number)
                waiting.append(then)
        follow.append([number[then] for then, _ in row])
        output.append([out for _, out in row])
    return np.array(follow), np.array(output)


class Automaton:
    """Transitions for all patterns at once.

    Bytes that no pattern tells apart share a symbol.  A transition is the place
    of the next state's row in ``table``, or below zero if matches ended before
    the byte: then ``ends`` has the next row and a bit for each such pattern.
    """

    def __init__(self, patterns: list[str]):
        self.patterns = [Pattern(p) for p in patterns]
        sets = sorted({b for p in self.patterns for b in p.bytes}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.symbols = bytes(kinds.setdefault(tuple(byte in s for s in sets), len(kinds)) for byte in range(256))
        examples = [self.symbols.index(symbol) for symbol in range(len(kinds))]
        # For each pattern and state, the state that each symbol leads to and the pattern's bit if a match ended.
        parts = []
        for i, p in enumerate(self.patterns):
            follow, ended = _minimal(*_explored((), lambda s, symbol, p=p: p.step(s, examples[symbol]), range(len(kinds))))
            parts.append([list(zip(then, bits)) for then, bits in zip(follow.tolist(), (ended.astype("i8") << i).tolist())])

        def step(states: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int]:
            then, bits = zip(*[part[s][symbol] for s, part in zip(states, parts)])
            return then, sum(bits)

        follow, output = _minimal(*_explored((0,) * len(parts), step, range(len(kinds))))
        self.states = len(follow)
        rows, out = (follow * len(kinds)).ravel().tolist(), output.ravel().tolist()
        self.ends = sorted({(row, ended) for row, ended in zip(rows, out) if ended})
        place = dict(zip(self.ends, count()))
        self.table = [~place[row, ended] if ended else row for row, ended in zip(rows, out)]

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``pattern, start, end`` of each pattern's leftmost, longest matches, none overlapping another of its own."""
        table, state = self.table, 0
        floors = [0] * len(self.patterns)
        for at, symbol in enumerate((data + bytes([STOP])).translate(self.symbols)):
            state = table[state + symbol]
            if state < 0:
                state, ended = self.ends[~state]
                for i, pattern in enumerate(self.patterns):
                    if ended >> i & 1:
                        yield i, pattern.start(data, floors[i], at), at
                        floors[i] = at
