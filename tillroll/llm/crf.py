"""A linear-chain conditional random field over BIO (begin, inside, outside) tags.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. ``features`` has one row per
feature template and one column per token, and ``offsets`` split the tokens into sequences.
Computation is vectorized across sequences, one time step at a time.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm import arrays

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_EPOCHS = 8
_BATCH_SEQUENCES = 64
_STEP_SIZE = 0.3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters ``weights[feature, tag]`` and ``transitions[from, to]``.

    Every sequence has an implicit ``OUTSIDE`` start and end state.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        n_features: int,
    ) -> "Crf":
        """Maximize the L2-regularized log-likelihood of ``tags`` with AdaGrad, deterministically."""
        model = cls(np.zeros((n_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
        params = model.weights, model.transitions
        squared_grad_sums = [np.ones_like(param) for param in params]
        lengths = np.diff(offsets)
        rng = np.random.default_rng(0)
        non_empty_indices = np.flatnonzero(lengths)
        for _ in range(_EPOCHS):
            shuffled = rng.permutation(non_empty_indices)
            for batch_start in range(0, len(shuffled), _BATCH_SEQUENCES):
                batch = shuffled[batch_start : batch_start + _BATCH_SEQUENCES]
                tokens = arrays.concat_ranges(offsets[batch], lengths[batch])
                batch_offsets = arrays.lengths_to_offsets(lengths[batch])
                grads = model.gradient(features[:, tokens], tags[tokens], batch_offsets)
                for param, squared_grad_sum, grad in zip(
                    params, squared_grad_sums, grads
                ):
                    grad -= _L2_PENALTY * param
                    squared_grad_sum += grad**2
                    param += _STEP_SIZE * grad / np.sqrt(squared_grad_sum)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags using Viterbi decoding.

        Tokens guaranteed to be ``OUTSIDE`` are fixed on the best path, so the spans between them
        are decoded as independent sequences. This keeps the step count low for very long lines.
        """
        scores = self.emissions(features)
        tags = np.full(features.shape[1], OUTSIDE, np.int8)
        starts, ends = arrays.runs(~self.surely_outside(scores), offsets)
        steps = _steps(starts, ends - starts)

        best_scores = np.tile(
            np.where(np.array(TAGS) == OUTSIDE, 0, -np.inf), (len(starts), 1)
        )
        backpointers = []
        for tokens in steps:
            path_scores = best_scores[: len(tokens), :, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=1))
            best_scores[: len(tokens)] = path_scores.max(axis=1) + scores[tokens]
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for tokens, backpointer in zip(reversed(steps), reversed(backpointers)):
            tags[tokens] = current_tags[: len(tokens)]
            current_tags[: len(tokens)] = backpointer[
                np.arange(len(tokens)), tags[tokens]
            ]
        return tags

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of tokens whose best tag is ``OUTSIDE`` regardless of the adjacent tags."""
        path_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (path_scores - path_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        return scores[:, OUTSIDE] > upper_bound

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions.

        Each is the observed counts minus the expected counts from the forward-backward algorithm.
        """
        scores = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        steps = _steps(offsets[:-1], np.diff(offsets))
        one_hot = np.eye(len(TAGS))[tags]
        first_tokens = offsets[:-1]
        last_tokens = offsets[1:] - 1
        outside = np.eye(len(TAGS))[OUTSIDE]

        forward = np.empty_like(scores)
        backward = np.empty_like(scores)
        forward[first_tokens], backward[last_tokens] = (
            outside,
            exp_transitions[:, OUTSIDE],
        )
        for tokens in steps[1:]:
            forward[tokens] = _normalise_rows(
                (forward[tokens - 1] @ exp_transitions) * exp_scores[tokens - 1]
            )
        for tokens in steps[:0:-1]:
            backward[tokens - 1] = _normalise_rows(
                (backward[tokens] * exp_scores[tokens]) @ exp_transitions.T
            )
        pair_marginals = (
            forward[:, :, None] * exp_transitions * (exp_scores * backward)[:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
        errors = one_hot - pair_marginals.sum(axis=1)

        prev_one_hot = np.roll(one_hot, 1, axis=0)
        prev_one_hot[first_tokens] = outside
        transition_grad = prev_one_hot.T @ one_hot - pair_marginals.sum(axis=0)
        transition_grad[:, OUTSIDE] += errors[last_tokens].sum(axis=0)
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.column_stack(weight_grads), transition_grad


def _steps(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = starts[order]
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
