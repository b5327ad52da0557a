"""Check which tokens can be adjacent in a byte-pair encoding."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

MAX_CACHED_PAIRS = 1 << 17


class TokenPairValidator:
    """Validates adjacent tokens, given the rank of each mergeable pair and the merged token for each rank."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]):
        self._ranks, self._products = ranks, merged_ids
        self._parts = {merged_ids[rank]: pair for pair, rank in ranks.items()}
        self._known: dict[int, bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether applying BPE to the pair's concatenated base tokens reproduces the same pair."""
        cache_key = left << 32 | right
        if cache_key not in self._known:
            if len(self._known) >= MAX_CACHED_PAIRS:
                self._known.clear()
            self._known[cache_key] = self._merge(
                self._letters(left) + self._letters(right)
            ) == [left, right]
        return self._known[cache_key]

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly merge the leftmost lowest-ranked pair until no mergeable pair remains."""
        while ranks := [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]:
            min_rank = min(ranks)
            if min_rank == math.inf:
                break
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [self._products[min_rank]]
        return tokens

    def _letters(self, token: int) -> list[int]:
        parts = self._parts.get(token)
        return self._letters(parts[0]) + self._letters(parts[1]) if parts else [token]
