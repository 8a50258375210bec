"""Byte-pair encoding by backtracking instead of iterative merging.

Merging pairs in rank order yields the unique token sequence in which all adjacent pairs are
compatible, meaning that encoding a pair's text alone gives the same two tokens (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore scans left to right, takes
the longest token compatible with the previous one, and backtracks from dead ends. No position is
tried twice, so the running time is linear in the word length.
"""

from collections.abc import Sequence

import ahocorasick

_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """A BPE encoder for a vocabulary of single characters followed by merged tokens.

    ``tokens`` holds the text of each id, and ``merges`` the id pair that forms each merged token.
    """

    def __init__(self, tokens: Sequence[str], merges: Sequence[tuple[int, int]]):
        self._sizes = list(map(len, tokens))
        self._first_merged = len(tokens) - len(merges)
        self._parts = dict(enumerate(merges, self._first_merged))
        self._merged = {pair: token for token, pair in self._parts.items()}
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if encoding its own text would apply different merges.
        reachable = set(range(self._first_merged))
        for token, parts in self._parts.items():
            if reachable.issuperset(parts) and self._stay_apart(*parts, before=token):
                reachable.add(token)
        ids = {tokens[token]: token for token in reachable}
        self._matcher = ahocorasick.Automaton()
        self._shorter: list[int | None] = [None] * len(tokens)
        for text, token in ids.items():
            self._matcher.add_word(text, (token, len(text) - 1))
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), None
            )
        self._matcher.make_automaton()

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Check that no merge crosses two tokens' boundary, undoing their merges latest first."""
        while self._merged.get((left, right), before) >= before:
            if left < self._first_merged and right < self._first_merged:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                # On equal rank the leftmost merge applies first: the one crossing the boundary.
                before, right = right + 1, self._parts[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Return the BPE token ids of a word. All its characters must be in the vocabulary."""
        sizes = self._sizes
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        vocab_size, word_length = len(sizes), len(word)
        # Matches are ordered by end position, so the longest at each start is written last.
        # None marks positions known to be dead ends.
        longest_match: list[int | None] = [0] * (word_length + 1)
        for end, (token, end_offset) in self._matcher.iter(word):
            longest_match[end - end_offset] = token

        encoded, position, token = [], 0, longest_match[0]
        while position < word_length:
            if token is None:
                longest_match[position] = None
                token = encoded.pop()
                position -= sizes[token]
            next_token = longest_match[position + sizes[token]]
            is_valid = next_token is not None
            if is_valid and encoded:
                pair_key = encoded[-1] * vocab_size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        encoded[-1], token, vocab_size
                    )
            if is_valid:
                encoded.append(token)
                position += sizes[token]
                token = next_token
            else:
                token = prefix_tokens[token]
        return encoded
