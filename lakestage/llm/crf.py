"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = _TAGS = range(3)

_IMPOSSIBLE_SCORE = -1e9
_CHAIN_TOKENS = 32
_CHAINS_PER_STEP = 256


@dataclass(frozen=True)
class ChainTagger:
    """A CRF tagger with feature weights and ``transitions[from_tag, to_tag]`` scores.

    ``weights`` has a row per feature with its BEGIN and INSIDE scores; OUTSIDE always scores zero.
    Features are passed as a matrix of ids, with a row per feature template and a column per token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        feature_count: int,
        epochs: int = 8,
        learning_rate: float = 0.3,
    ) -> "ChainTagger":
        """Maximise the conditional likelihood of ``tags`` with AdaGrad on fixed-length chains."""
        tagger = cls(np.zeros((feature_count, 2), np.float32), np.zeros((3, 3)))
        parameters = (tagger.weights, tagger.transitions)
        # Starting the squared-gradient accumulators above zero damps updates to rare features.
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            starts = rng.permutation(np.arange(0, len(tags), _CHAIN_TOKENS))
            starts += rng.integers(_CHAIN_TOKENS)
            for batch in np.array_split(starts, len(starts) // _CHAINS_PER_STEP + 1):
                token_indices = (np.arange(_CHAIN_TOKENS)[:, None] + batch) % len(tags)
                gradients = tagger.gradients(
                    features[:, token_indices], tags[token_indices]
                )
                for parameter, gradient, accumulator in zip(
                    parameters, gradients, accumulators
                ):
                    accumulator += gradient**2
                    parameter += learning_rate * gradient / np.sqrt(accumulator)
        return tagger

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's BEGIN and INSIDE emission scores, along a new last axis."""
        scores = self.weights.take(features[0], axis=0)
        for ids in features[1:]:
            scores += self.weights.take(ids, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected counts by forward-backward on ``tags[position, chain]``."""
        scores = _prepend_outside_tag(self.emissions(features))
        exp_emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for step in range(1, len(tags)):
            forward[step] = _normalise(
                forward[step - 1] @ exp_transitions * exp_emissions[step]
            )
            backward[-step - 1] = _normalise(
                (backward[-step] * exp_emissions[-step]) @ exp_transitions.T
            )

        observed = np.eye(len(_TAGS))[tags]
        residuals = (observed - _normalise(forward * backward)).reshape(-1, len(_TAGS))
        weight_gradients = [
            np.bincount(
                features.ravel(),
                np.tile(residuals[:, tag], len(features)),
                len(self.weights),
            )
            for tag in (BEGIN, INSIDE)
        ]
        backward_messages = (exp_emissions * backward)[1:]
        backward_messages /= (forward[:-1] @ exp_transitions * backward_messages).sum(
            axis=-1, keepdims=True
        )
        token_axes = ((0, 1), (0, 1))
        expected_transitions = (
            np.tensordot(forward[:-1], backward_messages, token_axes) * exp_transitions
        )
        observed_transitions = np.tensordot(observed[:-1], observed[1:], token_axes)
        return (
            np.column_stack(weight_gradients),
            observed_transitions - expected_transitions,
        )

    def decode(self, features: np.ndarray, is_token: np.ndarray) -> np.ndarray:
        """Return the most likely tags. Non-token positions are OUTSIDE and separate sequences."""
        scores = self.emissions(features)
        # Prune tokens whose emission penalty in a span exceeds any gain from its two transitions:
        # they are OUTSIDE on the best path. Viterbi needs only the first of each pruned run.
        max_in_gain = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        max_out_gain = (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        is_viable = scores > -(max_in_gain + max_out_gain)[BEGIN:].astype(np.float32)
        is_candidate = is_token & (is_viable[:, 0] | is_viable[:, 1])
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        scores = np.where(
            is_candidate[positions, None], scores[positions], _IMPOSSIBLE_SCORE
        )
        tags = np.full(len(is_token), OUTSIDE, np.int8)
        tags[positions] = viterbi(_prepend_outside_tag(scores), self.transitions)
        return tags


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best path through ``scores[token, tag]``, with OUTSIDE start and end states.

    The Viterbi recursion is a matrix product in the (max, +) semiring. Multiplying adjacent pairs
    and backtracking from the root takes only a logarithmic number of array operations.
    """
    end_scores = np.where(np.array(_TAGS) == OUTSIDE, 0.0, _IMPOSSIBLE_SCORE)
    identity = np.where(np.eye(len(_TAGS)), 0.0, _IMPOSSIBLE_SCORE)
    blocks = transitions + np.vstack([scores, end_scores])[:, None, :]
    backpointers = []
    while len(blocks) > 1:
        if len(blocks) % 2:
            blocks = np.concatenate([blocks, identity[None]])
        path_scores = blocks[0::2, :, :, None] + blocks[1::2, None, :, :]
        backpointers.append(path_scores.argmax(axis=2).astype(np.int8))
        blocks = path_scores.max(axis=2)

    path = np.array([OUTSIDE, OUTSIDE])
    for midpoints in reversed(backpointers):
        endpoints = path[: len(midpoints) + 1]
        path = np.repeat(endpoints, 2)[:-1]
        path[1::2] = midpoints[np.arange(len(midpoints)), endpoints[:-1], endpoints[1:]]
    return path[1 : len(scores) + 1]


def _prepend_outside_tag(scores: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((*scores.shape[:-1], 1)), scores], axis=-1)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
