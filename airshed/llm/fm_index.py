"""A bidirectional FM-index (Lam et al., 2009) for finding words at edit distance one.

The words are concatenated into a single delimited text. A pattern is represented by its suffix
array intervals in that text and in the reversed text, so it can be extended in either direction.
Searches are vectorized, with one pattern per matrix column.
"""

from collections.abc import Iterator, Sequence

import numpy as np

LEFT, RIGHT = 0, 1

_DELIMITER = 1
_QUERY_BATCH_SIZE = 2048
# Row indices of the pattern matrix. Rows LEFT and RIGHT hold the interval start in the suffix array
# used to extend in that direction. _NEXT holds the text position of the pattern's next symbol.
_SIZE, _NEXT, _QUERY = 2, 3, 4


class WordIndex:
    """An index of distinct, non-empty words, identified by their position in the input."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.fromiter(map(len, words), np.int32, len(words))
        delimiters = np.append(0, np.cumsum(self._lengths + 1))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = (
            np.unique(code_points, return_inverse=True)[1].astype(np.int32)
            + _DELIMITER
            + 1
        )
        self._text = np.insert(
            symbols, delimiters - np.arange(len(delimiters)), _DELIMITER
        )
        self._starts = delimiters[:-1] + 1

        texts = [
            np.append(text, np.int32(0)) for text in (self._text, self._text[::-1])
        ]
        suffix_arrays = [_build_suffix_array(text) for text in texts]
        self._sides = [
            _BurrowsWheelerTransform(t[sa - 1])
            for t, sa in zip(texts, suffix_arrays, strict=True)
        ]
        # Suffixes starting with a delimiter sort first, immediately after the sentinel suffix.
        self._word_at_rank = np.searchsorted(
            delimiters, suffix_arrays[LEFT][: len(delimiters) + 1]
        )

    def one_edit_away(self, queries: np.ndarray, side: int) -> Iterator[np.ndarray]:
        """Yield 2 x N arrays of query ids and ids of words one substitution or deletion away.

        The edit must fall in the half given by ``side``. The other half is matched exactly first,
        from the midpoint to its delimiter, and the search then reverses direction. Running both
        sides gives the one-error search scheme of Kucherov, Salikhov and Tsur (2016).
        """
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            patterns = np.zeros((5, len(batch)), np.int32)
            patterns[_SIZE], patterns[_QUERY] = len(self._text) + 1, batch
            seeds = self._match(
                self._from_middle(patterns, 1 - side), 1 - side, least=2
            )
            matches = self._match(
                self._edits(self._from_middle(seeds, side), side), side
            )
            yield np.stack([matches[_QUERY], self._word_at_rank[matches[LEFT]]])

    def _from_middle(self, patterns: np.ndarray, side: int) -> np.ndarray:
        query = patterns[_QUERY]
        patterns[_NEXT] = (
            self._starts[query] + self._lengths[query] // 2 - (side == LEFT)
        )
        return patterns

    def _match(self, patterns: np.ndarray, side: int, least: int = 1) -> np.ndarray:
        """Extend patterns through their query's delimiter, keeping those with ``least``+ hits."""
        matches = [patterns[:, :0]]
        while patterns.size:
            symbols = self._text[patterns[_NEXT]]
            patterns = self._sides[side].extend(patterns, side, symbols)
            has_enough_hits = patterns[_SIZE] >= least
            is_complete = symbols == _DELIMITER
            matches.append(patterns[:, has_enough_hits & is_complete])
            patterns = patterns[:, has_enough_hits & ~is_complete]
        return np.hstack(matches)

    def _edits(self, exact: np.ndarray, side: int) -> np.ndarray:
        """Scan each query to its end, branching on every viable substitution or deletion."""
        edited, step = [exact[:, :0]], 2 * side - 1
        while (exact := exact[:, self._text[exact[_NEXT]] != _DELIMITER]).size:
            # Deleting any character of a repeated run gives the same word, so only try the last.
            deletions = exact[
                :, self._text[exact[_NEXT]] != self._text[exact[_NEXT] + step]
            ]
            deletions[_NEXT] += step
            branches, symbols = self._sides[side].branch(exact, side)
            matches_query = symbols == self._text[branches[_NEXT] - step]
            edited += [deletions, branches[:, ~matches_query & (symbols > _DELIMITER)]]
            # Prune patterns with a single occurrence, since they can only match the query itself.
            exact = branches[:, matches_query & (branches[_SIZE] > 1)]
        return np.hstack(edited)


class _BurrowsWheelerTransform:
    """The BWT of a text, stored as a wavelet matrix to support rank queries over intervals."""

    def __init__(self, symbols: np.ndarray):
        counts, self._zeros = np.bincount(symbols), {}
        for level in reversed(range(int(symbols.max()).bit_length())):
            is_zero = (symbols >> level) & 1 == 0
            self._zeros[level] = np.append(np.int32(0), is_zero.cumsum(dtype=np.int32))
            symbols = np.append(symbols[is_zero], symbols[~is_zero])
        self._to_rank = (
            counts.cumsum() - counts - np.unique(symbols, return_index=True)[1]
        )

    def extend(
        self, patterns: np.ndarray, side: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Extend each pattern by its corresponding symbol."""
        for level in self._zeros:
            zero_branch, one_branch = self._split(patterns, side, level)
            patterns = np.where((symbols >> level) & 1, one_branch, zero_branch)
        return self._ranked(patterns, side, symbols)

    def branch(self, patterns: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol extensions that occur in the text, and the symbols added."""
        symbols = np.zeros(patterns.shape[1], np.int32)
        for level in self._zeros:
            patterns = np.hstack(self._split(patterns, side, level))
            symbols = np.append(symbols, symbols | 1 << level)
            has_hits = patterns[_SIZE] > 0
            patterns = patterns[:, has_hits]
            symbols = symbols[has_hits]
        return self._ranked(patterns, side, symbols), symbols

    def _split(self, patterns: np.ndarray, side: int, level: int) -> list[np.ndarray]:
        """Split the intervals of both directions by whether the symbol's bit at ``level`` is set."""
        zeros, start = self._zeros[level], patterns[side]
        zero_branch = patterns.copy()
        one_branch = patterns.copy()
        zero_branch[side] = zeros[start]
        zero_branch[_SIZE] = zeros[start + patterns[_SIZE]] - zero_branch[side]
        one_branch[side] += zeros[-1] - zero_branch[side]
        one_branch[_SIZE] -= zero_branch[_SIZE]
        one_branch[1 - side] += zero_branch[_SIZE]
        return [zero_branch, one_branch]

    def _ranked(
        self, patterns: np.ndarray, side: int, symbols: np.ndarray
    ) -> np.ndarray:
        patterns[side] += self._to_rank[symbols]
        patterns[_NEXT] += 2 * side - 1
        return patterns


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique 0 sentinel."""
    ranks, prefix_length = text.astype(np.int64), 1
    while ranks.max() < len(text) - 1:
        rank_pairs = ranks * len(text) + np.roll(ranks, -prefix_length)
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)
