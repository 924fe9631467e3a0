"""T-occurrence search over inverted lists (DivideSkip).

Which sets of an index share at least T tokens with a query?  The longest of
the query's inverted lists are set aside; the short ones are merged, and only
sets met often enough there are probed for in the long lists by binary search
(Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008).
"""

from __future__ import annotations

import numpy as np

# Weight of the merge against the probes when choosing how many lists to set aside.
_MERGE_WEIGHT = 0.03


class InvertedLists:
    """Sorted lists of set numbers by token, for sets given one after another."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        order = np.argsort(tokens, kind="stable")
        self.sizes = np.diff(bounds)
        self.members = owner[order]
        self.tokens, starts = np.unique(tokens[order], return_index=True)
        self.starts = np.append(starts, len(tokens))

    def sharing(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets sharing at least ``least`` (1 or more) of the distinct tokens in ``query``, and how many each shares."""
        at = np.searchsorted(self.tokens, query)
        at = at[at < len(self.tokens)] if len(at) and at[-1] >= len(self.tokens) else at
        at = at[self.tokens[at] == query[: len(at)]]
        if len(at) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, int(least / (_MERGE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        merged = np.sort(np.concatenate([self.members[self.starts[k] : self.starts[k + 1]] for k in short]), kind="stable")
        heads = np.flatnonzero(np.diff(merged, prepend=-1))
        counts = np.diff(np.append(heads, len(merged)))
        enough = counts >= least - n_long
        found, counts = merged[heads[enough]], counts[enough]
        for left, k in zip(range(n_long, 0, -1), long, strict=True):
            if not len(found):
                break
            members = self.members[self.starts[k] : self.starts[k + 1]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts = counts + (members[place] == found)
            reachable = counts + left - 1 >= least
            found, counts = found[reachable], counts[reachable]
        return found.astype(np.int64), counts
