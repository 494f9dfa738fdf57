"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sojourn.llm.batches import byte_arrays
from sojourn.llm.ragged import lengths_to_offsets, lengths_to_segment_ids

END = b""


def _log_normalise(log_weights: np.ndarray) -> np.ndarray:
    return log_weights - np.logaddexp.reduce(log_weights)


@dataclass(frozen=True)
class PieceModel:
    """A unigram model: a text is a sequence of independent ``pieces`` terminated by :data:`END` (piece 0).

    Every word begins with a space. Trie edge ``n`` is encoded as ``256 * node + byte`` and leads to node ``n + 1``.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    edges: pd.Index
    piece_of_edge: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> PieceModel:
        """Build a model from log weights. The end token and any missing single byte default to the minimum weight."""
        min_score = min(scores.values())
        scores = (
            {END: min_score}
            | {bytes([byte]): min_score for byte in range(256)}
            | scores
        )
        nodes, edges = {END: 0}, []
        for prefix in (
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        ):
            if prefix not in nodes:
                edges.append(256 * nodes[prefix[:-1]] + prefix[-1])
                nodes[prefix] = len(edges)
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        piece_of_edge = np.array([piece_to_id.get(prefix, -1) for prefix in nodes][1:])
        return cls(
            tuple(scores),
            _log_normalise(np.array(list(scores.values()))),
            pd.Index(edges),
            piece_of_edge,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load the vocabulary and scores from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store negated integer merge ranks, which are converted to
        weights using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.clip(-scores, 1, len(ids)))
        pieces = [
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in ids
        ]
        return cls.from_scores(dict(zip(pieces, scores)))

    def updated(self, counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a model re-estimated from piece ``counts`` plus ``prior_weight`` pseudo-counts from this model."""
        return replace(
            self,
            log_probs=_log_normalise(
                np.log(counts + prior_weight * np.exp(self.log_probs))
            ),
        )


class Lattices:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries, and arcs are matching pieces."""

    def __init__(self, words: pa.Array, model: PieceModel) -> None:
        data, lengths = byte_arrays(words)
        # Prefix each word with a space and terminate it with a sentinel byte that cannot extend any piece.
        data = np.insert(
            data,
            np.repeat(lengths_to_offsets(lengths), 2)[1:-1],
            np.tile([32, 255], len(lengths)),
        )
        offsets = lengths_to_offsets(lengths + 2)
        word_indices = lengths_to_segment_ids(lengths + 2)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._size = len(data)

        starts = np.delete(np.arange(len(data)), self._lasts)
        arcs = []
        nodes = np.zeros_like(starts)
        while len(starts):
            edges = model.edges.get_indexer(256 * nodes + data[starts + len(arcs)])
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            nodes = edges + 1
            pieces = model.piece_of_edge[edges]
            arcs.append(
                (
                    starts[pieces >= 0],
                    starts[pieces >= 0] + len(arcs) + 1,
                    pieces[pieces >= 0],
                )
            )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*arcs))
        self._words, self._weights = (
            word_indices[self._starts],
            model.log_probs[self._pieces],
        )
        self._n_pieces = len(model.pieces)

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        return self._sweep(self._firsts, self._starts, self._ends)[self._lasts]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word ``frequencies``."""
        forward = self._sweep(self._firsts, self._starts, self._ends)
        backward = self._sweep(self._lasts, self._ends, self._starts)
        log_posterior = (
            forward[self._starts]
            + self._weights
            + backward[self._ends]
            - forward[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posterior) * frequencies[self._words],
            self._n_pieces,
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log total probability of all paths from a word's origin to each of its nodes.

        The pass is vectorised across words and advances one byte per step.
        """
        distances = np.abs(targets - origins[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        log_mass = np.full(self._size, -np.inf)
        log_mass[origins] = 0
        for start, end in pairwise(lengths_to_offsets(np.bincount(distances)).tolist()):
            np.logaddexp.at(
                log_mass,
                targets[start:end],
                log_mass[sources[start:end]] + weights[start:end],
            )
        return log_mass
