"""The cheapest edits that give a conversation a legal order of roles.

Edits are written as letters: K keeps a row, R gives it the role user or
assistant, D deletes it, and I inserts an empty turn.  Several ways to edit the
same rows share their beginnings as linked nodes.  Each node knows its ancestors at
distances of powers of two and a rolling hash of the letters up to it, so two ways
of equal cost are compared where they part, which a binary search finds.
"""

from __future__ import annotations

from collections.abc import Iterable

#: What follows from a state when a role with this initial comes next.  Legal roles are none, or
#: an optional system turn and then user and assistant in turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
#: The role that an inserted or renamed turn gets in each state.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """A list of edits: the letter of the last one, and the list before it."""

    __slots__ = ("letter", "length", "hash", "above")

    def __init__(self, letter: str = "", before: Audit | None = None):
        self.letter = letter
        self.above: list[Audit] = []
        if before is None:
            self.length = self.hash = 0
            return
        self.length = before.length + 1
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        self.above.append(before)
        while len(ancestors := self.above[-1].above) >= len(self.above):
            self.above.append(ancestors[len(self.above) - 1])

    def up_to(self, length: int) -> Audit:
        """The first `length` edits."""
        node = self
        while node.length > length:
            node = node.above[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.length:
            found.append(node.letter)
            node = node.above[0]
        return "".join(reversed(found))


def equal(a: Audit, b: Audit) -> bool:
    """Whether two lists of one length are equal; equal hashes are verified by the letters."""
    if a.hash != b.hash:
        return False
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.above[0], b.above[0]
    return True


def before(a: Audit, b: Audit) -> bool:
    """Whether the letters of `a` come before those of `b`."""
    length = min(a.length, b.length)
    x, y = a.up_to(length), b.up_to(length)
    if equal(x, y):
        return a.length < b.length
    step = len(x.above)
    while step:  # climb as long as the lists still differ
        step -= 1
        if step < len(x.above) and not equal(x.above[step], y.above[step]):
            x, y = x.above[step], y.above[step]
    return x.letter < y.letter


Way = tuple[int, Audit]


def better(found: Way | None, cost: int, letter: str, earlier: Audit) -> Way:
    """The cheaper of a way and one that adds a letter to an earlier list; of equal ones the first by its letters."""
    if found is not None and found[0] < cost:
        return found
    new = cost, Audit(letter, earlier)
    return new if found is None or cost < found[0] or before(new[1], found[1]) else found


def with_inserts(ways: dict[int, Way]) -> dict[int, Way]:
    """Ways that may end with inserted turns as well."""
    found = dict(ways)
    for state, following in ((START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)):
        source = ways if state == ASSISTANT else found
        if state in source:
            cost, audit = source[state]
            found[following] = better(found.get(following), cost + INSERT, "I", audit)
    return found


def edit_ways(rows: Iterable[tuple[str, str | None]], entry: int, last: bool) -> dict[int, Way]:
    """The best way through some rows from a state to each state that can follow.

    A row is the initial of its role and its fault: blank, duplicate, truncated or
    None.  After the `last` rows of a conversation turns may be inserted, too.
    """
    ways: dict[int, Way] = {entry: (0, Audit())}
    for initial, fault in rows:
        found: dict[int, Way] = {}
        for state, (cost, audit) in with_inserts(ways).items():
            found[state] = better(found.get(state), cost + DELETE, "D", audit)
            if fault in ("blank", "duplicate"):
                continue
            cost += CUT_SHORT * (fault == "truncated")
            if (kept := NEXT.get((state, initial))) is not None:
                found[kept] = better(found.get(kept), cost, "K", audit)
            renamed = NEXT[state, WANTED[state][0]]
            found[renamed] = better(found.get(renamed), cost + RENAME, "R", audit)
        ways = found
    return with_inserts(ways) if last else ways


def apply_edits(edits: str, roles: list[str], texts: list[str], state: int) -> list[tuple[str, str, str]]:
    """(edit, role, text) of each turn that edits leave or insert, from a state on."""
    turns, at = [], 0
    for edit in edits:
        if edit == "D":
            at += 1
            continue
        role, text = (WANTED[state], "") if edit == "I" else (roles[at] if edit == "K" else WANTED[state], texts[at])
        at += edit != "I"
        turns.append((edit, role, text))
        state = NEXT[state, role[:1]]
    return turns
