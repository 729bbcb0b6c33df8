"""Credentials in texts, found by one automaton for all rules.

The expressions of all rules are compiled together: to a non-deterministic
automaton, by subset construction to a deterministic one, and by merging
equivalent states to the smallest.  Its transitions lie in one flat array.

It reads every text once, byte by byte and from the end to the start, however
many rules there are.  Reading backwards, it stops exactly where matches begin.
From there the rule's own automaton reads forwards to the end of the match, so
only the secrets themselves are read again.

Expressions may use literals, character sets, groups, alternatives and repeats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegauge.llm.arrow import add_columns, map_columns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what leads to it, and the characters of its value.

    ``lead`` is an expression, ``value`` a set of ASCII characters.  A match is the
    longest lead and then the longest run of such characters, at most ``most``.
    Matches with fewer than ``least`` do not count; if ``hides`` is set, no match
    may begin inside them either.
    """

    kind: str
    lead: str
    value: str
    least: int = 1
    most: int | None = None
    hides: bool = False


# Assigned passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        least=8,
        hides=True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", least=12, hides=True),
    Rule("hex", "", "[0-9a-f]", least=32, hides=True),
)
# Credentials with a fixed public format.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "[-]", least=5, most=5),
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", least=36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", least=10),
    Rule("web_api", "AIza", "[A-Za-z0-9_-]", least=35, most=35),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]"),
)
RULES = BASE_RULES + FORMAT_RULES


class _States:
    """A non-deterministic automaton: byte sets and empty moves between numbered states.

    With ``backwards`` it reads the expressions from their ends to their starts.
    """

    def __init__(self, backwards: bool = False) -> None:
        self.backwards = backwards
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.empty: list[list[int]] = []

    def new(self) -> int:
        self.moves.append(None)
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, parsed: Sequence, at: int, any_case: bool) -> int:
        """Append a parsed expression after state ``at``; returns its last state."""
        for kind, value in reversed(parsed) if self.backwards else parsed:
            name = str(kind)
            if name in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
                end = self.new()
                self.moves[at] = (_bytes_of(name, value, any_case), end)
                at = self._fresh(end)
            elif name == "SUBPATTERN":
                _, on, off, inner = value
                at = self.add(inner, at, (any_case or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif name == "BRANCH":
                ends = []
                for option in value[1]:
                    self.empty[at].append(start := self.new())
                    ends.append(self.add(option, start, any_case))
                at = self._join(ends)
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, any_case)
                if most is expressions.MAXREPEAT:
                    loop = self._join([at])
                    self.empty[loop].append(start := self.new())
                    self.empty[self.add(inner, start, any_case)].append(loop)
                    at = self._join([loop])
                else:
                    ends = [at]
                    for _ in range(most - least):
                        self.empty[at].append(start := self.new())
                        at = self.add(inner, start, any_case)
                        ends.append(at)
                    at = self._join(ends)
            else:
                raise ValueError(f"a rule cannot use {name}")
        return at

    def _fresh(self, end: int) -> int:
        return self._join([end])

    def _join(self, ends: list[int]) -> int:
        joined = self.new()
        for end in ends:
            self.empty[end].append(joined)
        return joined

    def closure(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that empty moves reach from them."""
        found, todo = set(states), list(states)
        while todo:
            for target in self.empty[todo.pop()]:
                if target not in found:
                    found.add(target)
                    todo.append(target)
        return frozenset(found)


def _bytes_of(name: str, value: object, any_case: bool) -> frozenset[int]:
    if name == "ANY":
        return frozenset(range(256)) - {10}
    wanted: set[int] = set()
    parts = value if name == "IN" else [("LITERAL", value)]
    negated = name == "NOT_LITERAL"
    for kind, part in parts:
        if str(kind) == "NEGATE":
            negated = True
        elif str(kind) == "LITERAL":
            wanted.add(part)
        elif str(kind) == "RANGE":
            wanted.update(range(part[0], part[1] + 1))
        else:
            raise ValueError(f"a rule cannot use {kind}")
    if any_case:
        wanted |= {ord(c) for b in wanted if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(range(256)) - wanted if negated else frozenset(wanted)


class Automaton:
    """The smallest deterministic automaton of several expressions.

    ``table[state + byte_class]`` is the next state, already multiplied by the
    number of byte classes.  States from ``first_hit`` on end a match of the
    expressions in ``hits``.  With ``anywhere`` a match may begin at every byte,
    otherwise only at the first; ``dead`` is then the state that no match can follow.
    """

    def __init__(self, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False):
        nfa = _States(backwards)
        start = nfa.new()
        ends = {}
        for number, pattern in enumerate(patterns):
            nfa.empty[start].append(first := nfa.new())
            ends[nfa.add(expressions.parse(pattern), first, False)] = number
        sets = {move[0] for move in nfa.moves if move}
        kinds: dict[tuple[bool, ...], int] = {}
        by_byte = [kinds.setdefault(tuple(byte in s for s in sets), len(kinds)) for byte in range(256)]
        samples = [by_byte.index(kind) for kind in range(len(kinds))]

        begin = nfa.closure({start})
        numbers, todo, rows = {begin: 0}, [begin], []
        for states in todo:  # grows while it is read
            row = []
            for byte in samples:
                reached = {move[1] for s in states if (move := nfa.moves[s]) and byte in move[0]}
                target = nfa.closure(reached | {start} if anywhere else reached)
                if target not in numbers:
                    numbers[target] = len(numbers)
                    todo.append(target)
                row.append(numbers[target])
            rows.append(row)
        accepts = [frozenset(ends[s] for s in states if s in ends) for states in todo]
        self._store(by_byte, *_smallest(rows, accepts))

    def _store(self, by_byte: list[int], rows: list[list[int]], accepts: list[frozenset[int]]) -> None:
        order = sorted(range(len(rows)), key=lambda s: (bool(accepts[s]), s))
        width = len(rows[0])
        place = {state: i * width for i, state in enumerate(order)}
        self.classes = bytes(by_byte)
        self.start = place[0]
        self.table = [place[target] for state in order for target in rows[state]]
        self.hits = {place[state]: sorted(accepts[state]) for state in order if accepts[state]}
        self.first_hit = min(self.hits, default=len(self.table))
        self.dead = next((place[s] for s, row in enumerate(rows) if not accepts[s] and set(row) == {s}), -1)

    def starts(self, data: bytes) -> dict[int, list[int]]:
        """For a backwards automaton: where matches of each expression begin in ``data``, in ascending order."""
        table, state, first_hit = self.table, self.start, self.first_hit
        reached = []
        for place, kind in enumerate(data.translate(self.classes)[::-1], 1):
            state = table[state + kind]
            if state >= first_hit:
                reached.append((place, state))
        found: dict[int, list[int]] = {}
        for place, state in reversed(reached):
            for number in self.hits[state]:
                found.setdefault(number, []).append(len(data) - place)
        return found

    def longest(self, data: bytes, start: int) -> int:
        """The end of the longest match that begins at ``start``, or -1."""
        table, classes, state = self.table, self.classes, self.start
        end = start if state >= self.first_hit else -1
        for place in range(start, len(data)):
            state = table[state + classes[data[place]]]
            if state == self.dead:
                break
            if state >= self.first_hit:
                end = place + 1
        return end


def _smallest(rows: list[list[int]], accepts: list[frozenset[int]]) -> tuple[list[list[int]], list[frozenset[int]]]:
    """Merge states that no input tells apart; state 0 stays the first."""
    names: dict[object, int] = {}
    group = [names.setdefault(a, len(names)) for a in accepts]
    while True:
        names = {}
        finer = [names.setdefault((group[s], *(group[t] for t in row)), len(names)) for s, row in enumerate(rows)]
        if len(names) == len(set(group)):
            break
        group = finer
    first = [finer.index(g) for g in range(len(names))]
    return [[finer[t] for t in rows[s]] for s in first], [accepts[s] for s in first]


def _characters_before(data: bytes, places: Sequence[int]) -> dict[int, int]:
    """The number of characters before each of the ascending byte offsets."""
    counts, done, total = {}, 0, 0
    for place in places:
        total += len(data[done:place].decode())
        counts[place] = total
        done = place
    return counts


class SecretFinder:
    """Spans of all rules in a text."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        # A match begins wherever its lead and one more character do.  Without a lead it begins
        # where a long enough run does, after another character.
        begins = [
            rule.lead + rule.value if rule.lead else f"[^{rule.value[1:]}{rule.value}{{{rule.least}}}" for rule in self.rules
        ]
        self.scanner = Automaton(begins, anywhere=True, backwards=True)
        self.leads = [Automaton([rule.lead]) for rule in self.rules]
        self.values = [Automaton([f"{rule.value}{{1,{rule.most or ''}}}"]) for rule in self.rules]

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` by start, then by the order of the rules; offsets count characters."""
        if not text:
            return []
        data = text.encode("utf-8", "replace")
        spans = []
        for number, starts in self.scanner.starts(b"\0" + data).items():
            rule, done = self.rules[number], 0
            for start in starts:
                start -= bool(rule.lead)
                if start < done:
                    continue
                begin = self.leads[number].longest(data, start)
                end = self.values[number].longest(data, begin)
                if end - begin >= rule.least:
                    spans.append((start, number, end))
                    done = end
                elif rule.hides:
                    done = end
        spans.sort()
        if len(data) > len(text):
            at = _characters_before(data, sorted({place for start, _, end in spans for place in (start, end)}))
            spans = [(at[start], number, at[end]) for start, number, end in spans]
        return [(self.rules[number].kind, start, end) for start, number, end in spans]

    def mask(self, text: str | None, mark: str) -> str | None:
        """The text with every found span, overlapping ones as one, replaced by ``mark``."""
        spans = self.find(text)
        if not spans or text is None:
            return text
        parts, done = [], 0
        for _, start, end in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join(parts) + text[done:]


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every whole text: the id and ``spans``, an array of ``(kind, start, end)``.

    One row per input row.  Null and empty texts have no spans.  Matches of one
    kind do not overlap; those of different kinds may.
    """
    shared = documents.sparkSession.sparkContext.broadcast(SecretFinder(rules))

    def step(ids: list, texts: list) -> list:
        find = shared.value.find
        return [ids, [[{"kind": k, "start": s, "end": e} for k, s, e in find(text)] for text in texts]]

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, spans array<struct<kind: string, start: int, end: int>>"
    return map_columns(documents, [id_col, text_col], schema, step)


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """The same rows and columns, with every secret in ``text_col`` replaced by ``mark``."""
    shared = documents.sparkSession.sparkContext.broadcast(SecretFinder(rules))

    def step(texts: list) -> list:
        mask = shared.value.mask
        return [[mask(text, mark) for text in texts]]

    return add_columns(documents, [text_col], f"`{text_col}` string", step).select(documents.columns)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined with commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
