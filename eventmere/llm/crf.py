"""A binary linear-chain conditional random field (CRF), vectorized over token sequences.

The score of a tag sequence is the sum of the tagged tokens' feature weights, plus a coupling weight
for each adjacent tagged pair. With two tags, this is as expressive as a full transition matrix.
Features are the word itself, its prefixes, its character n-grams and the adjacent words.
"""

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np

# A stem is a word prefix. For shorter words it includes the end-of-word marker.
STEM_LENGTHS = range(3, 9)
# N-grams start at every character. Those that extend past the end of the word act as suffixes.
GRAM_LENGTHS = range(2, 6)

_FEATURE_BITS = 22
ChainPosterior = np.uint64(0x9E3779B97F4A7C15)
# Prior log odds for a token with no learned features.
_PRIOR = -5.0


class Tokens(NamedTuple):
    """Hashed features for a batch of concatenated token sequences.

    ``features`` has one column of feature ids per token and ``grams`` has one per character.
    ``holders`` maps each character to its token, and ``continues`` marks tokens with a successor.
    """

    features: np.ndarray
    grams: np.ndarray
    holders: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(
        cls, code_points: np.ndarray, starts: np.ndarray, sequence_ids: np.ndarray
    ) -> "Tokens":
        """Extract features for the zero-terminated words at ``starts``, grouped by sequence."""
        ends = np.flatnonzero(code_points == 0)
        lengths = ends[np.searchsorted(ends, starts)] - starts
        token_indices = np.repeat(np.arange(len(starts)), lengths)
        char_offsets = (
            np.arange(len(token_indices)) - (lengths.cumsum() - lengths)[token_indices]
        )
        positions = starts[token_indices] + char_offsets
        char_hashes = (
            code_points[positions] + (char_offsets.astype(np.uint64) << np.uint64(21))
        ) * ChainPosterior
        word_hashes = np.zeros(len(starts), np.uint64)
        np.add.at(
            word_hashes,
            token_indices,
            (char_hashes ^ char_hashes >> np.uint64(29)) * ChainPosterior,
        )

        has_next = np.diff(sequence_ids, append=-1) == 0
        prev_hashes = (
            np.roll(word_hashes * has_next, 1) + np.uint64(1)
        ) * ChainPosterior
        next_hashes = (
            np.roll(word_hashes, -1) * has_next + np.uint64(2)
        ) * ChainPosterior
        features = [
            *_hash_char_ngrams(code_points, starts, STEM_LENGTHS, 0),
            *map(_ids, (word_hashes, prev_hashes, next_hashes)),
        ]
        ngrams = [*_hash_char_ngrams(code_points, positions, GRAM_LENGTHS, 2**32)]
        return cls(np.stack(features), np.stack(ngrams), token_indices, has_next)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each token."""
        ngram_scores = sum(weights[row] for row in self.grams)
        token_scores = weights[self.features].sum(axis=0, dtype=float)
        return token_scores + np.bincount(self.holders, ngram_scores, len(token_scores))

    def totals(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the per-token ``values`` by feature id."""
        feature_groups = (self.features, values), (self.grams, values[self.holders])
        return sum(
            np.bincount(row, weights, n_features)
            for rows, weights in feature_groups
            for row in rows
        )


class Tagger:
    """A fitted CRF. Weights are serialized sparsely and expanded to a dense array on first use."""

    def __init__(
        self, ids: np.ndarray, weights: np.ndarray, bias: float, coupling: float
    ) -> None:
        self.ids = ids
        self.weights = weights
        self.bias = bias
        self.coupling = coupling
        self._table = None

    @classmethod
    def fit(cls, tokens: Tokens, tags: np.ndarray, l2_penalty: float = 0.1) -> "Tagger":
        """Fit by maximising the L2-regularized conditional log-likelihood of ``tags``."""
        ids = np.union1d(np.unique(tokens.features), np.unique(tokens.grams))
        id_to_index = np.zeros(2**_FEATURE_BITS, np.int32)
        id_to_index[ids] = np.arange(len(ids))
        tokens = tokens._replace(
            features=id_to_index[tokens.features], grams=id_to_index[tokens.grams]
        )
        observed_pairs = np.sum(tags & np.roll(tags, -1) & tokens.continues)

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = tokens.scores(params) + params[-2] + _PRIOR
            posterior = forward_backward(scores, params[-1], tokens.continues)
            residuals = posterior.marginals - tags
            gradient = tokens.totals(residuals, len(ids))
            gradient = np.append(
                gradient, [residuals.sum(), posterior.neighbours - observed_pairs]
            )
            loss = (
                posterior.log_partition
                - scores[tags].sum()
                - params[-1] * observed_pairs
            )
            return (
                loss + l2_penalty / 2 * _dot(params, params),
                gradient + l2_penalty * params,
            )

        fitted_params = minimise(compute_loss_and_gradient, np.zeros(len(ids) + 2))
        return cls(
            ids,
            fitted_params[:-2].astype(np.float32),
            fitted_params[-2] + _PRIOR,
            fitted_params[-1],
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its full sequence."""
        if self._table is None:
            self._table = np.zeros(2**_FEATURE_BITS, np.float32)
            self._table[self.ids] = self.weights
        scores = tokens.scores(self._table) + self.bias
        return forward_backward(scores, self.coupling, tokens.continues).marginals


class Chain(NamedTuple):
    """Token marginals, expected number of adjacent tagged pairs, and the log partition function."""

    marginals: np.ndarray
    neighbours: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, coupling: float, has_next: np.ndarray
) -> Chain:
    """Run exact inference. With two tags, each message is a scalar multiplier of a token's odds."""
    odds = np.exp(scores.clip(-60, 60))
    potentials = np.where(has_next, np.exp(coupling), 1.0)
    forward_odds = odds * _compute_messages(odds, potentials)
    posterior_odds = (
        forward_odds * _compute_messages(odds[::-1], np.roll(potentials, 1)[::-1])[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    coupled_odds = potentials * forward_odds
    expected_pairs = np.sum(
        np.roll(marginals, -1) * coupled_odds / (1 + coupled_odds), where=has_next
    )
    return Chain(marginals, expected_pairs, np.log(1 + forward_odds).sum())


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    (loss, gradient), history = loss_fn(params), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
        for step, grad_delta in history:
            direction += (
                alphas.pop() - _dot(grad_delta, direction) / _dot(step, grad_delta)
            ) * step
        step = direction / max(1, np.abs(direction).max() / 4)
        while (expected_decrease := -_dot(gradient, step)) > 1e-6:
            if (trial := loss_fn(params + step))[0] <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return params
        history = [*history[-7:], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _hash_char_ngrams(
    code_points: np.ndarray, starts: np.ndarray, lengths: range, seed: int
) -> Iterator[np.ndarray]:
    """For each length, yield the feature ids of the n-grams at ``starts``, cut off at word ends."""
    hashes = np.full(len(starts), seed, np.uint64)
    in_word = np.ones(len(starts), bool)
    for length in range(1, lengths.stop):
        chars = code_points.take(starts + (length - 1), mode="clip")
        in_word &= chars != 0
        hashes = (hashes + chars * in_word + np.uint64(1)) * ChainPosterior
        if length in lengths:
            yield _ids(hashes)


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return np.einsum("i,i", a, b)


def _compute_messages(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute the forward message into each token from token odds and pairwise potentials.

    The recurrence is vectorized across blocks. The first pass computes how each block transforms
    its incoming message, and the second reruns the blocks with their actual incoming messages.
    """
    n_tokens = len(odds)
    block_size = isqrt(len(odds) // 8) + 1
    odds, potentials = (
        np.append(values, np.ones(-n_tokens % block_size))
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, potentials)
    )
    untagged, tagged = np.eye(2)[:, :, None]
    for token_odds, potential in zip(odds, potentials):
        untagged, tagged = (
            untagged + token_odds * tagged,
            untagged + potential * token_odds * tagged,
        )
        scale = untagged[0] + untagged[1]
        untagged = untagged / scale
        tagged = tagged / scale
    incoming = [1.0]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        incoming.append((a + b * incoming[-1]) / (c + d * incoming[-1]))
    message = np.array(incoming[:-1])
    messages = np.empty_like(odds)
    for step, (token_odds, potential) in enumerate(zip(odds, potentials)):
        messages[step], belief = message, message * token_odds
        message = (1 + potential * belief) / (1 + belief)
    return messages.T.ravel()[:n_tokens]
