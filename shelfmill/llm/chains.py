"""Pack many context windows at once, each with its seed document's nearest unused neighbours in the corpus.

A chain is a series of windows, each seeded by the document that overflowed the previous one. In each pass, a
batch of seeds queries all shards, and their chains then claim the results one chain at a time. A chain that
exhausts its results keeps its window open and queries again, so it never skips a better unused document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from shelfmill.llm.retrieval import ShardedIndex

# Limits on the work done in one pass. Anything that does not fit is deferred to the next pass.
_BLOCK_SEEDS = 8192
_BLOCK_TOKENS = 3 << 23
_BLOCK_MATCHES = 1 << 20
_LEAST_DEPTH = 128
_WINDOWS_PER_CHAIN = 8
# Compact the index once unused tokens drop to this fraction of it, unless too few remain to justify the cost.
_REWRITE_SHARE, _LEAST_REWRITTEN = 0.6, 1 << 24


class Piece(NamedTuple):
    """A contiguous span of a document's tokens and its offset in a packed sequence."""

    sequence_id: int
    document: int
    start: int
    length: int
    offset: int


@dataclass
class _Chain:
    number: int
    seed: int = -1
    n_tokens: int = 0
    open_window: list[Piece] = field(default_factory=list)


class _AllocationState:
    """Tracks which documents are still unused and buffers the pieces of recently completed windows."""

    def __init__(self, n_tokens: np.ndarray, window: int):
        self._n_tokens = n_tokens
        self._window = window
        self._rest_starts = {}
        self.unused = np.ones(len(n_tokens), bool)
        self.finished = []

    def fill(self, chain: _Chain, candidates: np.ndarray) -> bool:
        """Append unused candidates in rank order until one starts a new window, and return whether one did."""
        for document in map(int, candidates[self.unused[candidates]]):
            self.unused[document] = False
            start = self._rest_starts.pop(document, 0)
            end = int(self._n_tokens[document])
            while start < end:
                window_idx, offset = divmod(chain.n_tokens, self._window)
                length = min(end - start, self._window - offset)
                chain.open_window.append(
                    Piece(
                        (chain.number << 32) + window_idx,
                        document,
                        start,
                        length,
                        offset,
                    )
                )
                chain.n_tokens += length
                start += length
                if not offset:
                    chain.seed = document
                if offset + length == self._window:
                    self.finished += chain.open_window
                    chain.open_window = []
            if chain.seed == document:
                return True
        return False

    def release(self, chain: _Chain) -> None:
        """Truncate a chain to its last full window and make the remaining pieces available to other chains."""
        for piece in chain.open_window:
            self.unused[piece.document], self._rest_starts[piece.document] = (
                True,
                piece.start,
            )

    def still_needed(self, chains: list[_Chain]) -> np.ndarray:
        """Return a mask of the documents that must stay indexed as potential queries or results.

        These are the unused documents, the seeds, and the documents in open windows, which may yet be released.
        """
        needed = self.unused.copy()
        for chain in chains:
            needed[[chain.seed, *(piece.document for piece in chain.open_window)]] = (
                True
            )
        return needed


def fill_windows(
    index: ShardedIndex, n_tokens: np.ndarray, window: int, n_padded: int
) -> Iterator[list[Piece]]:
    """Pack all documents into windows, yielding the pieces of each pass. At most ``n_padded`` windows are partial."""
    n_chains = max(
        n_padded,
        min(_BLOCK_SEEDS, int(n_tokens.sum()) // (_WINDOWS_PER_CHAIN * window)),
    )
    chains = [_Chain(chain_id) for chain_id in range(min(n_chains, len(n_tokens)))]
    state = _AllocationState(n_tokens, window)
    top_k = _LEAST_DEPTH
    n_indexed = n_tokens.sum()
    for chain in chains:
        state.fill(chain, np.array([chain.number * len(n_tokens) // len(chains)]))

    while state.unused.any() or len(chains) > n_padded:
        if not state.unused.any():
            chains.sort(key=lambda chain: -(chain.n_tokens % window))
            for _ in range(len(chains) - max(n_padded, len(chains) // 4)):
                state.release(chains.pop())
            continue
        if (
            _LEAST_REWRITTEN
            <= (n_unused := n_tokens.sum(where=state.unused))
            <= _REWRITE_SHARE * n_indexed
        ):
            index.keep_only(state.still_needed(chains))
            n_indexed = n_unused
        batch = sorted(chains, key=lambda chain: chain.n_tokens)[
            : min(_BLOCK_SEEDS, _BLOCK_MATCHES // top_k)
        ]
        seeds = np.array([chain.seed for chain in batch])
        seeds = seeds[: np.searchsorted(np.cumsum(n_tokens[seeds]), _BLOCK_TOKENS) + 1]
        neighbours = index.neighbours(seeds, state.unused, top_k)
        n_unfilled = sum(
            not state.fill(chain, candidates)
            for chain, candidates in zip(batch, neighbours)
        )
        # Similar seeds compete for the same documents, so they need longer result lists.
        if 4 * n_unfilled > len(seeds) and state.unused.any():
            top_k = min(2 * top_k, _BLOCK_MATCHES)
        elif not n_unfilled:
            top_k = max(top_k // 2, _LEAST_DEPTH)
        yield state.finished
        state.finished = []
    yield state.finished + [piece for chain in chains for piece in chain.open_window]
