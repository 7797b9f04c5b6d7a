"""Compute the likelihood of a text under a unigram subword model, marginalized over all segmentations.

The pieces and their scores come from an existing SentencePiece vocabulary. The pieces that occur in a word
are the edges of a lattice over its bytes, and the forward algorithm sums over all paths in log space (Kudo,
"Subword Regularization", 2018). No piece spans two words, so a text's probability is the product of its
word probabilities and the end-of-text probability.
"""

from collections.abc import Iterator, Mapping
from copy import copy
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfmill.llm import ragged, strings

_LATTICE_BYTES = 1 << 16
_END = -1


class _Trie:
    """Prefix trie of all pieces, stored as a transition table for vectorized traversal."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._transitions = pd.Index(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece = np.full(len(prefixes), -1)
        self.piece[[prefix_to_state[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte. State 0 is the root (empty prefix) and also signals no match."""
        return self._transitions.get_indexer(states << 8 | next_bytes) + 1


class _Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space. Nodes are positions between bytes.

    A node that no piece spans is a cut vertex (``_joints``): all paths pass through it, so the segments between
    cut vertices (``_stretch``) are independent. Each step processes the edges that end at the same depth within
    their segment, advancing all segments at once. A long text without spaces therefore takes about as many
    steps as a single word.
    """

    def __init__(self, words: pa.Array, trie: _Trie):
        data, offsets = strings.to_bytes(words)
        # Append a zero byte to each word so that its last node has its own position.
        data = np.insert(
            data, np.repeat(offsets, 2)[1:-1], np.tile([ord(" "), 0], len(words))
        )
        offsets = offsets + 2 * np.arange(len(offsets))
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True

        sources = targets = np.flatnonzero(~is_last)
        states, edges = np.zeros_like(sources), []
        while len(sources):
            states = trie.follow(states, data[targets])
            targets = targets + 1
            pieces = trie.piece[states]
            matched = np.flatnonzero(pieces >= 0)
            edges.append((sources[matched], targets[matched], pieces[matched]))
            active = np.flatnonzero((states > 0) & ~is_last[targets])
            sources = sources[active]
            targets = targets[active]
            states = states[active]

        sources, targets, pieces = map(np.concatenate, zip(*edges))
        is_cut_vertex = np.cumsum(np.bincount(sources + 1) - np.bincount(targets)) == 0
        self._joints = np.flatnonzero(is_cut_vertex)
        self._stretch = np.cumsum(is_cut_vertex) - 1
        depths = targets - self._joints[self._stretch][sources]
        order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), stable=True)
        self._sources = sources[order]
        self._targets = targets[order]
        self.pieces = pieces[order]
        self._offsets = offsets
        self.step_offsets = np.cumsum(np.bincount(depths))
        # Index from which a pass reads each node's value. Cut vertices map to a trailing sentinel that holds log 1.
        self._read_at = np.where(is_cut_vertex, -1, np.arange(len(data)))

    def _recursion(self, scores: np.ndarray, backward: bool = False) -> np.ndarray:
        """Run the forward or backward pass.

        Returns, for each node, the log probability of all paths from the previous cut vertex (forward) or to the
        next one (backward).
        """
        from_nodes, to_nodes = (
            (self._targets, self._sources)
            if backward
            else (self._sources, self._targets)
        )
        from_nodes = self._read_at[from_nodes]
        weights = scores[self.pieces]
        log_probs = np.append(np.full(len(self._read_at), -np.inf), 0)
        for bounds in pairwise(self.step_offsets[:: -1 if backward else 1].tolist()):
            step = slice(*sorted(bounds))
            np.logaddexp.at(
                log_probs, to_nodes[step], log_probs[from_nodes[step]] + weights[step]
            )
        return log_probs

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return the log marginal probability of each word over all its paths."""
        alpha = self._recursion(scores)
        alpha[self._offsets[:-1]] = 0
        return ragged.segment_sums(
            alpha[self._joints], np.searchsorted(self._joints, self._offsets)
        )

    def expected_uses(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece using forward-backward, weighting the words by ``counts``."""
        alpha = self._recursion(scores)
        beta = self._recursion(scores, backward=True)
        edge_log_probs = (
            alpha[self._read_at[self._sources]]
            + scores[self.pieces]
            + beta[self._read_at[self._targets]]
        )
        posteriors = np.exp(
            edge_log_probs - alpha[self._joints[self._stretch[self._sources] + 1]]
        )
        return np.bincount(
            self.pieces,
            posteriors * np.repeat(counts, np.diff(self._offsets))[self._sources],
            len(scores),
        )


class SubwordModel:
    """Unigram model with a log probability for each byte-string piece and for the end-of-text token.

    A leading space marks the start of a word. Single bytes missing from the vocabulary are added with the lowest
    score, so every text has a segmentation. The scores are then normalized so that the probabilities sum to one.
    """

    def __init__(self, scores: Mapping[bytes, float], end_score: float):
        min_score = min(scores.values(), default=end_score)
        piece_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        self.pieces = list(piece_scores)
        self._trie = _Trie(self.pieces)
        weights = np.array([*piece_scores.values(), end_score], float)
        self.scores = weights - np.logaddexp.reduce(weights)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "SubwordModel":
        """Load the pieces from a SentencePiece ``.model`` file. The end-of-text token gets the median score.

        Unigram models store log probabilities. BPE models store negated integer merge ranks, which are converted
        to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        ids = [
            i
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        ]
        scores = np.array(processor.get_score(ids))
        if np.all(scores == np.round(scores)):
            scores = -np.log1p(np.minimum(np.abs(scores), len(ids)))
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, scores)), float(np.median(scores)))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for word_slice in ragged.iter_batch_slices(
            strings.to_bytes(words)[1], _LATTICE_BYTES
        ):
            yield word_slice, _Lattice(words[word_slice], self._trie)

    def log10_words(self, words: pa.Array) -> np.ndarray:
        """Return the log10 marginal probability of each word."""
        marginals = np.zeros(len(words))
        for word_slice, lattice in self._lattices(words):
            marginals[word_slice] = lattice.marginals(self.scores)
        return marginals / np.log(10)

    @property
    def log10_end(self) -> float:
        """The log10 probability of the end-of-text token."""
        return self.scores[_END] / np.log(10)

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(self.scores))
        for batch in batches:
            for word_slice, lattice in self._lattices(batch["word"]):
                piece_counts += lattice.expected_uses(
                    self.scores, batch["count"].to_numpy()[word_slice]
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    def adapted(
        self,
        word_counts: DataFrame,
        n_texts: int,
        rounds: int = 2,
        prior_weight: float = 1e3,
    ) -> "SubwordModel":
        """Return a model with the same pieces and scores re-estimated on a corpus of ``n_texts`` texts.

        ``word_counts`` has the columns ``word`` and ``count``. Each round of expectation-maximization computes the
        expected count of every piece over all words. The current scores act as a prior worth ``prior_weight``
        pseudo-counts, so no piece gets zero probability.
        """
        model = self
        for _ in range(rounds):
            partial_counts = word_counts.mapInArrow(
                model._expected_uses, "piece long, uses double"
            )
            totals = (
                partial_counts.groupBy("piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = np.zeros(len(self.scores))
            piece_counts[totals["piece"].to_numpy()], piece_counts[_END] = (
                totals["uses"].to_numpy(),
                n_texts,
            )
            model = copy(self)
            model.scores = np.log(
                (piece_counts + prior_weight * np.exp(self.scores))
                / (piece_counts.sum() + prior_weight)
            )
        return model
