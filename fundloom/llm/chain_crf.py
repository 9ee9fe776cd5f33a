"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass

import numpy as np

from fundloom.llm.solvers import minimise

L2_PENALTY = 0.1


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score is ``features @ weights`` for a true label and 0 for a false one. The
    transition score is ``transitions[previous, current]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's best-scoring labels by Viterbi decoding; ties resolve to true."""
        scores = _emission_scores(features, self.weights)
        backpointers = np.zeros(scores.shape, bool)
        timesteps = _timestep_indices(offsets)
        for idx in timesteps:
            path_scores = scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores[:, 1] >= path_scores[:, 0]
            scores[idx] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (scores[:, 1] >= scores[:, 0]).astype(np.int8)
        for idx in reversed(timesteps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels.astype(bool)


def fit_chain_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood of labelled sequences."""
    timesteps = _timestep_indices(offsets)
    successor_idx = np.concatenate([np.zeros(0, np.int64), *timesteps])
    lengths = np.diff(offsets)
    last_idx, lengths = offsets[1:][lengths > 0] - 1, lengths[lengths > 0]
    labels = labels.astype(np.int64)
    transition_counts = np.bincount(
        2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
    )
    observed = np.append(transition_counts, labels @ features)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4].reshape(2, 2)
        emissions = _emission_scores(features, params[4:])
        forward = emissions.copy()
        backward = emissions.copy()
        for idx in timesteps:
            path_scores = forward[idx - 1, :, None] + transitions
            forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(timesteps):
            path_scores = backward[idx, None, :] + transitions
            backward[idx - 1] += np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_partition = np.logaddexp(forward[last_idx, 0], forward[last_idx, 1])
        backward -= np.repeat(log_partition, lengths)[:, None]
        true_marginals = np.exp(forward + backward - emissions)[:, 1]
        pair_marginals = np.exp(
            forward[successor_idx - 1, :, None]
            + transitions
            + backward[successor_idx, None, :]
        )
        expected = np.append(pair_marginals.sum(axis=0), true_marginals @ features)
        loss = (
            log_partition.sum() - observed @ params + L2_PENALTY / 2 * params @ params
        )
        return loss, expected - observed + L2_PENALTY * params

    fitted_params = minimise(loss_and_gradient, np.zeros(len(observed)), tolerance=1e-5)
    return ChainCrf(fitted_params[4:], fitted_params[:4].reshape(2, 2))


def _emission_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(features)), features @ weights])


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the item indices for each timestep after the first, to vectorise across sequences."""
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths)
    starts = offsets[:-1][length_order]
    timesteps = np.arange(1, lengths.max(initial=0))
    finished_counts = np.searchsorted(lengths[length_order], timesteps, side="right")
    return [
        starts[n_finished:] + t for t, n_finished in zip(timesteps, finished_counts)
    ]
