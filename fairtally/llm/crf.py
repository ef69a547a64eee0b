"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for span tagging.

Labels follow the BIO scheme: 0 is outside any span (O), and span type ``k`` uses ``2k + 1`` for its first token (B)
and ``2k + 2`` for the rest (I). Computation is vectorized across a batch of sequences, one numpy step per position.
Long sequences are first split at tokens that are provably O, so the segments can be decoded in parallel without
changing any label.
"""

from dataclasses import dataclass

import numpy as np

from fairtally.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

_FORBIDDEN_SCORE = np.float32(-1e4)
_CUT_EVERY, _PROOF_REACH = 128, 4


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so each step's batch is a prefix of the previous one."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
        sequence_ranks = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        self.tokens = offsets[longest_first[sequence_ranks]] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.first = slice(0, batch_sizes[0] if len(batch_sizes) else 0)
        # For each step after the first: its row slice and the slice for the same sequences at the previous step.
        self.later = [
            (slice(start, end), slice(prev_start, prev_start + end - start))
            for prev_start, start, end in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with one row of label scores per feature in ``weights`` and per previous label in ``transitions``.

    Each sequence is scored as if preceded by an O token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-token emission scores from one row of feature indices per template."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for the sequences delimited by ``offsets``, using Viterbi decoding."""
        n_candidates = np.maximum(np.diff(offsets) - _PROOF_REACH - 1, 0) // _CUT_EVERY
        candidates = np.repeat(offsets[:-1], n_candidates) + _CUT_EVERY * concat_ranges(
            np.ones_like(n_candidates), n_candidates
        )
        split_points = candidates[self._surely_outside(emissions, candidates)]
        packed = _PackedSequences(np.union1d(offsets, split_points + 1))
        scores = np.ascontiguousarray(emissions.take(packed.tokens, axis=0).T)
        scores[1:, np.isin(packed.tokens, split_points, kind="table")] = (
            _FORBIDDEN_SCORE
        )
        scores[:, packed.first] += self.transitions[0, :, None]
        transitions = self.transitions[:, :, None]
        for curr, prev in packed.later:
            # Keep scores relative to the O label to avoid losing precision on long sequences.
            scores[:, curr] += (scores[:, None, prev] + transitions).max(
                axis=0
            ) - scores[0, prev]

        path = scores.argmax(axis=0)
        for curr, prev in reversed(packed.later):
            path[prev] = (
                scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def _surely_outside(
        self, emissions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether each position is O on the best path, for any labels ``_PROOF_REACH`` tokens to either side."""

        def compute_path_scores(starts: np.ndarray) -> np.ndarray:
            """Return the best path score from each label at ``starts`` to each label ``_PROOF_REACH`` tokens later."""
            scores = self.transitions
            for step in range(1, _PROOF_REACH):
                scores = (
                    (scores + emissions[starts + step, None])[..., None]
                    + self.transitions
                ).max(axis=2)
            return scores

        incoming = (
            compute_path_scores(positions - _PROOF_REACH) + emissions[positions, None]
        )
        outgoing = compute_path_scores(positions)
        max_margin = (incoming - incoming[:, :, :1]).max(axis=1) + (
            outgoing - outgoing[:, :1]
        ).max(axis=2)
        return (max_margin[:, 1:] < 0).all(axis=1)

    def gradients(
        self, emissions: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return emission and transition gradients of the negative log-likelihood of ``labels`` (forward-backward)."""
        packed = _PackedSequences(offsets)
        exp_transitions = np.exp(self.transitions.astype(float))
        potentials = emissions[packed.tokens].astype(float)
        targets = labels[packed.tokens]
        potentials = np.exp(potentials - potentials.max(axis=1, keepdims=True))
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        transition_grad = np.zeros_like(exp_transitions)
        forward[packed.first] = _normalize_rows(
            forward[packed.first] * exp_transitions[0]
        )
        for curr, prev in packed.later:
            forward[curr] = _normalize_rows(
                forward[curr] * (forward[prev] @ exp_transitions)
            )
        for curr, prev in reversed(packed.later):
            weighted_backward = _normalize_rows(potentials[curr] * backward[curr])
            backward[prev] = weighted_backward @ exp_transitions.T
            normalizer = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            transition_grad += (
                (forward[prev] / normalizer).T @ weighted_backward * exp_transitions
            )
            np.subtract.at(transition_grad, (targets[prev], targets[curr]), 1)

        emission_grad = _normalize_rows(forward * backward)
        emission_grad[np.arange(len(targets)), targets] -= 1
        transition_grad[0] += emission_grad[packed.first].sum(axis=0)
        return emission_grad[np.argsort(packed.tokens)], transition_grad


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def train(
    features: np.ndarray,
    labels: RaggedArray,
    n_features: int,
    n_span_types: int,
    n_steps: int = 200,
    batch_size: int = 256,
) -> ChainCrf:
    """Fit a CRF to the ``labels`` sequences by maximum likelihood using AdaGrad. Training is deterministic."""
    label_ids = np.arange(2 * n_span_types + 1)
    # An I label can only follow a B or I label of the same span type.
    allowed = (
        (label_ids == 0)
        | (label_ids % 2 == 1)
        | ((label_ids[:, None] + 1) // 2 == label_ids // 2)
    )
    model = ChainCrf(
        np.zeros((n_features, len(label_ids)), np.float32),
        np.where(allowed, 0, _FORBIDDEN_SCORE),
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)

    n_sequences = len(labels.lengths)
    rng = np.random.default_rng(0)
    for _ in range(n_steps):
        sequence_ids = rng.choice(
            n_sequences, min(batch_size, n_sequences), replace=False
        )
        positions, offsets = RaggedArray(
            np.arange(len(labels.values)), labels.offsets
        ).take(sequence_ids)
        emission_grad, transition_grad = model.gradients(
            model.emissions(features[:, positions]), labels.values[positions], offsets
        )
        active_features, inverse = np.unique(
            features[:, positions].ravel(), return_inverse=True
        )
        weight_grad = np.stack(
            [
                np.bincount(inverse, np.tile(column, len(features)))
                for column in emission_grad.T
            ],
            axis=1,
        )
        weight_accumulator[active_features] += weight_grad**2
        transition_accumulator += transition_grad**2
        model.weights[active_features] -= (
            0.5 * weight_grad / np.sqrt(weight_accumulator[active_features])
        )
        model.transitions[:] -= 0.5 * transition_grad / np.sqrt(transition_accumulator)
    return model
