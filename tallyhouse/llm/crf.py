"""A linear-chain conditional random field (CRF) for BIO tagging (begin, inside, outside).

Sequences are concatenated: ``features`` has one row per feature template and one column per token, and sequence ``i``
spans tokens ``offsets[i]`` up to ``offsets[i + 1]``. Each sequence is scored as if padded with an ``OUTSIDE`` token
at both ends. Computation is vectorized across sequences, one token per timestep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3
FEATURE_BITS = 18
RIDGE, STEP, MEMORY = 0.02, 0.5, 0.6


@dataclass(frozen=True)
class Crf:
    """A CRF model.

    ``weights`` holds each feature's scores for ``BEGIN`` and ``INSIDE``, relative to ``OUTSIDE``. ``transitions``
    holds the score of each pair of adjacent tags.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        tags: np.ndarray,
        epochs: int = 30,
    ) -> Crf:
        """Maximize the L2-regularized log-likelihood of ``tags`` using full-batch RMSProp with momentum."""
        active_features, codes = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((len(active_features), N_TAGS - 1)), np.zeros((N_TAGS, N_TAGS))
        )
        optimizer_states = [
            (params, *np.zeros((2, *params.shape)))
            for params in (model.weights, model.transitions)
        ]
        for _ in range(epochs):
            gradients = model.gradients(codes.reshape(features.shape), offsets, tags)
            for (params, mean_square, velocity), gradient in zip(
                optimizer_states, gradients, strict=True
            ):
                gradient -= RIDGE * params
                mean_square += (gradient**2 - mean_square) * (1 - MEMORY)
                # An epsilon of 1 dampens updates to rare features, which could otherwise overfit.
                velocity += (gradient / np.sqrt(mean_square + 1) - velocity) * (
                    1 - MEMORY
                )
                params += STEP * velocity
        weights = np.zeros((1 << FEATURE_BITS, N_TAGS - 1), np.float32)
        weights[active_features] = model.weights
        return cls(weights, model.transitions)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = np.zeros((features.shape[1], N_TAGS))
        scores[:, BEGIN:] = sum(
            self.weights.take(template, axis=0) for template in features
        )
        return scores

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) using the forward-backward algorithm."""
        boundaries = np.unique(offsets)
        first_tokens = boundaries[:-1]
        last_tokens = boundaries[1:] - 1
        timesteps = _indices_by_timestep(boundaries[:-1], boundaries[1:])
        scores = self.scores(features)
        exp_transitions = np.exp(self.transitions)
        one_hot = np.eye(N_TAGS)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        prev_forward = np.tile(one_hot[OUTSIDE], (len(tags) + 1, 1))
        forward = np.empty_like(exp_scores)
        for step, indices in enumerate(timesteps):
            if step:
                prev_forward[indices] = forward[indices - 1]
            forward[indices] = _normalize_rows(
                prev_forward[indices] @ exp_transitions * exp_scores[indices]
            )
        backward = np.tile(exp_transitions[:, OUTSIDE], (len(tags), 1))
        for indices in timesteps[:0:-1]:
            backward[indices - 1] = _normalize_rows(
                (exp_scores[indices] * backward[indices]) @ exp_transitions.T
            )
        pair_marginals = (
            prev_forward[:-1, :, None]
            * exp_transitions
            * (exp_scores * backward)[:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
        prev_tags = np.roll(tags, 1)
        prev_tags[first_tokens] = OUTSIDE
        residuals = one_hot[tags] - pair_marginals.sum(axis=1)
        transition_grad = one_hot[prev_tags].T @ one_hot[tags] - pair_marginals.sum(
            axis=0
        )
        transition_grad[:, OUTSIDE] += residuals[last_tokens].sum(axis=0)
        tiled_residuals = np.tile(residuals.T[BEGIN:], len(features))
        return (
            np.column_stack(
                [
                    np.bincount(features.ravel(), tag_residuals, len(self.weights))
                    for tag_residuals in tiled_residuals
                ]
            ),
            transition_grad,
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable tags for all sequences using the Viterbi algorithm.

        If a token favors ``OUTSIDE`` by more than its two transitions can offset, every optimal path tags it ``OUTSIDE``.
        Such tokens split a sequence into independent segments, so even a very long text needs only a few timesteps.
        """
        scores = self.scores(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        is_ambiguous = np.append(upper_bound >= scores[:, OUTSIDE], False)
        boundaries = np.union1d(np.concatenate(find_true_runs(is_ambiguous)), offsets)
        starts = boundaries[:-1][is_ambiguous[boundaries[:-1]]]
        ends = boundaries[1:][is_ambiguous[boundaries[:-1]]]
        timesteps = _indices_by_timestep(starts, ends)
        best_scores = np.zeros(scores.shape)
        backpointers = np.zeros(scores.shape, np.int8)
        for step, indices in enumerate(timesteps):
            path_scores = (
                best_scores[indices - 1, :, None] + transitions
                if step
                else transitions[None, [OUTSIDE]]
            )
            best_scores[indices], backpointers[indices] = path_scores.max(
                axis=1
            ) + scores[indices], path_scores.argmax(axis=1)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[ends - 1] = (best_scores[ends - 1] + transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for indices in timesteps[:0:-1]:
            tags[indices - 1] = backpointers[indices, tags[indices]]
        return tags


def _indices_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: entry ``t`` holds the index of token ``t`` in every segment that has one."""
    timesteps = []
    while len(starts):
        timesteps.append(starts)
        has_next = starts + 1 < ends
        starts = starts[has_next] + 1
        ends = ends[has_next]
    return timesteps


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
