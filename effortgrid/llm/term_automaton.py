"""An automaton that recognises lexicon terms in words, misspelt ones included.

The lexicon's trie is intersected with a Levenshtein automaton of one edit.  The
result is made deterministic once, as a table of states by letters, and run over
all words of a block of texts at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 20
#: Shorter terms have too many harmless neighbours one edit away.
MIN_FUZZY_LETTERS = 5
DEAD, STEM = 0, 1
NONE, EXACT, FUZZY, FUZZY_STEM = 0, 1, 2, 3
# Roots of the tries of words and of stems, and the place of a word that began with a misspelt stem.
WORDS, STEMS, BEGAN = 0, 1, (-1, 1)


@dataclass(frozen=True)
class Hit:
    """A lexicon term found in text number ``text``, at characters ``start:end``.

    Of a word that begins with a misspelt stem, as many letters as the longest stem has are covered.
    """

    text: int
    start: int
    end: int
    exact: bool


def _letters() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(1 << 16)])


class TermAutomaton:
    """Finds ``words`` (whole words) and words that begin with ``stems``, one edit allowed in longer terms.

    A stem keeps its first letter, or too many words would begin like it.
    """

    def __init__(self, words: list[str], stems: list[str]):
        letters = sorted({c for t in (*words, *stems) for c in t})
        # 0 ends a word, 1 is any letter outside the lexicon.
        self.classes = _letters().astype(np.int16)
        self.classes[[ord(c) for c in letters if ord(c) < 1 << 16]] = np.arange(len(letters), dtype=np.int16)[[ord(c) < 1 << 16 for c in letters]] + 2
        self.stem_letters = max(map(len, stems), default=0)
        self._build(words, stems, letters)

    def _build(self, words: list[str], stems: list[str], letters: list[str]) -> None:
        children: list[dict[str, int]] = [{}, {}]
        kind: list[set[str]] = [set(), set()]
        fuzzy = [False, False]
        for term, what in [*((w, "word") for w in words), *((s, "stem") for s in stems)]:
            node = WORDS if what == "word" else STEMS
            loose = len(term) >= MIN_FUZZY_LETTERS
            fuzzy[WORDS] |= loose and what == "word"
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    kind.append(set())
                    fuzzy.append(False)
                node = children[node][c]
                fuzzy[node] |= loose
            kind[node] |= {what, f"loose {what}"} if loose else {what}

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """With the places reached by leaving out a letter of a term."""
            skipped = {(child, 1) for node, edits in places - {BEGAN} if edits == 0 and fuzzy[node] for child in children[node].values() if fuzzy[child]}
            began = {BEGAN for node, edits in (places | skipped) - {BEGAN} if edits == 1 and "loose stem" in kind[node]}
            return frozenset(places | skipped | began)

        def after(places: frozenset, c: str | None) -> frozenset:
            out = set(places & {BEGAN})
            for node, edits in places - {BEGAN}:
                if c in children[node] and (edits == 0 or fuzzy[children[node][c]]):
                    out.add((children[node][c], edits))
                if edits == 0 and fuzzy[node]:
                    out.add((node, 1))
                    out |= {(child, 1) for letter, child in children[node].items() if letter != c and fuzzy[child]}
            return closed(out)

        def accepted(places: frozenset) -> int:
            known = places - {BEGAN}
            if any(edits == 0 and "word" in kind[node] for node, edits in known):
                return EXACT
            if any(edits == 1 and "loose word" in kind[node] for node, edits in known):
                return FUZZY
            return FUZZY_STEM if BEGAN in places else NONE

        start = closed({(WORDS, 0), (STEMS, 0)})
        numbers, order, table = {start: 2}, [start], [[DEAD] * (len(letters) + 2), [STEM] * (len(letters) + 2)]
        for places in order:
            row = [DEAD]
            for c in (None, *letters):
                to = after(places, c)
                if any(edits == 0 and "stem" in kind[node] for node, edits in to - {BEGAN}):
                    row.append(STEM)
                elif not to:
                    row.append(DEAD)
                else:
                    if to not in numbers:
                        numbers[to] = len(numbers) + 2
                        order.append(to)
                    row.append(numbers[to])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.accepts = np.array([NONE, EXACT, *map(accepted, order)], np.int8)

    def find(self, texts: list[str]) -> Iterator[Hit]:
        """Hits in lower-cased ``texts``, text by text and from left to right."""
        row = 0
        while row < len(texts):
            end, size = row, 0
            while end < len(texts) and (end == row or size + len(texts[end]) < BLOCK_CHARS):
                size += len(texts[end]) + 1
                end += 1
            yield from self._find(texts[row:end], row)
            row = end

    def _find(self, texts: list[str], first: int) -> Iterator[Hit]:
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(codes < 1 << 16, self.classes[np.minimum(codes, (1 << 16) - 1)], 1)
        at = np.flatnonzero((letters > 0) & (np.concatenate([[0], letters[:-1]]) == 0))
        begun, state, ended = at, np.full(len(at), 2, np.int32), []
        while len(at):
            c = letters[at]
            over = (c == 0) | (state == STEM)
            good = over & (self.accepts[state] != NONE)
            ended.append((begun[good], at[good], self.accepts[state[good]]))
            state = self.table[state, c]
            live = ~over & (state != DEAD)
            at, begun, state = at[live] + 1, begun[live], state[live]
        starts, ends, kinds = (np.concatenate(x) for x in zip(*ended, strict=True)) if ended else (np.zeros(0, np.int64),) * 3
        ends = np.where(kinds == FUZZY_STEM, np.minimum(ends, starts + self.stem_letters), ends)
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        order = np.argsort(starts, kind="stable")
        for k in order.tolist():
            text = int(np.searchsorted(bounds, starts[k], "right")) - 1
            yield Hit(first + text, int(starts[k] - bounds[text]), int(ends[k] - bounds[text]), bool(kinds[k] == EXACT))
