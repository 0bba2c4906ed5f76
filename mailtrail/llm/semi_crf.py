"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A token sequence is split into segments. Each segment is either a single token outside any entity or
a candidate span with an entity label. A segment's score is the sum of its span-level feature
weights and a transition weight from the previous label. Decoding jointly finds the best
segmentation and labels.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np

OUTSIDE_LABEL = 0
MAX_SEGMENT_TOKENS = 8
_LOG_ZERO = -1e4
# Candidates are scored in blocks of this many tokens, regardless of sequence length.
_BLOCK_TOKENS = 16

# For each token, the features of the candidate spans ending at it, keyed by span length in tokens.
Lattice = Iterable[Mapping[int, Sequence[str]]]
# (start token, exclusive end token, label)
Segment = tuple[int, int, int]


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF model parameters.

    `weights` has one row per feature, with row 0 reserved for unknown features. `transitions` is
    indexed by [previous label, next label].
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, features: Iterable[str]) -> list[int]:
        return list(map(self.features.get, features, repeat(0)))

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entity segments on the Viterbi path, in time linear in the token count."""
        num_labels = len(self.transitions)
        token_iter = iter(lattice)
        # Best score on entering a segment: rows for the tokens preceding a block, then the block's.
        entry_scores = np.tile(
            self.transitions[OUTSIDE_LABEL], (MAX_SEGMENT_TOKENS + _BLOCK_TOKENS, 1)
        )
        backpointers, lengths = (
            [np.zeros((1, num_labels), np.uint8)] for _ in range(2)
        )
        while block := list(islice(token_iter, _BLOCK_TOKENS)):
            scores = self._segment_scores(block)
            for i, candidates in enumerate(block):
                next_row = i + MAX_SEGMENT_TOKENS
                if candidates:
                    scores[i] += entry_scores[i:next_row][::-1]
                    entry_scores[next_row] = (
                        scores[i].max(0)[:, None] + self.transitions
                    ).max(0)
                else:
                    outside_score = entry_scores[next_row - 1, OUTSIDE_LABEL]
                    entry_scores[next_row] = (
                        outside_score + self.transitions[OUTSIDE_LABEL]
                    )
            entry_scores[:MAX_SEGMENT_TOKENS] = entry_scores[
                len(block) : len(block) + MAX_SEGMENT_TOKENS
            ]
            transition_scores = scores.max(1)[:, :, None] + self.transitions
            backpointers.append(transition_scores.argmax(1).astype(np.uint8))
            lengths.append(scores.argmax(1).astype(np.uint8) + 1)

        backpointers = np.concatenate(backpointers)
        lengths = np.concatenate(lengths)
        entities = []
        end = len(lengths) - 1
        label = backpointers.item(-1, OUTSIDE_LABEL)
        while end:
            start = end - lengths.item(end, label)
            if label != OUTSIDE_LABEL:
                entities.append((start, end, label))
            end = start
            label = backpointers.item(start, label)
        return entities[::-1]

    def _segment_scores(
        self, block: Sequence[Mapping[int, Sequence[str]]]
    ) -> np.ndarray:
        """Return segment scores indexed by [last token, length - 1, label].

        All candidates must have the same number of features.
        """
        scores = np.full(
            (len(block), MAX_SEGMENT_TOKENS, len(self.transitions)), -np.inf
        )
        if ends := [i for i, candidates in enumerate(block) for _ in candidates]:
            length_indices = [
                length - 1 for candidates in block for length in candidates
            ]
            features = chain.from_iterable(
                span_features
                for candidates in block
                for span_features in candidates.values()
            )
            rows = np.fromiter(self.rows(features), np.intp).reshape(len(ends), -1)
            scores[ends, length_indices] = self.weights.take(rows.T, axis=0).sum(0)
        scores[:, :, OUTSIDE_LABEL] = -np.inf
        scores[:, 0, OUTSIDE_LABEL] = 0
        return scores


def fit(
    examples: Sequence[tuple[Lattice, Sequence[Segment]]],
    num_labels: int,
    epochs: int = 4,
    batch_size: int = 32,
    learning_rate: float = 0.4,
) -> SemiCrf:
    """Train a model by maximising the conditional likelihood of the gold segments with AdaGrad.

    All candidates must have the same number of features. Features that occur in only one example
    are treated as unknown.
    """
    feature_counts = Counter(
        feature
        for lattice, _ in examples
        for feature in {
            f
            for candidates in lattice
            for span_features in candidates.values()
            for f in span_features
        }
    )
    vocabulary = sorted(
        feature for feature, count in feature_counts.items() if count > 1
    )
    feature_index = {feature: row for row, feature in enumerate(vocabulary, start=1)}
    model = SemiCrf(
        feature_index,
        np.zeros((len(vocabulary) + 1, num_labels)),
        np.zeros((num_labels, num_labels)),
    )
    sorted_examples = sorted(examples, key=lambda example: len(example[0]))
    batch_starts = range(0, len(sorted_examples), batch_size)
    batches = [
        _PaddedBatch(model, sorted_examples[i : i + batch_size]) for i in batch_starts
    ]
    parameters = model.weights, model.transitions
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    for i in np.random.default_rng(0).permutation(epochs * len(batches)):
        gradients = batches[i % len(batches)].gradients(model)
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return model


class _PaddedBatch:
    """A batch indexed by [example, start, length - 1, label] and padded with outside tokens."""

    def __init__(
        self, model: SemiCrf, examples: Sequence[tuple[Lattice, Sequence[Segment]]]
    ):
        num_labels = len(model.transitions)
        num_tokens = max(len(lattice) for lattice, _ in examples) + 1
        self.shape = len(examples), num_tokens, MAX_SEGMENT_TOKENS, num_labels
        self.true_moves = np.zeros((num_labels, num_labels))
        span_indices, feature_rows, targets = [], [], []
        for example_index, (lattice, segments) in enumerate(examples):
            gold_labels = {(start, end): label for start, end, label in segments}
            path = [[OUTSIDE_LABEL] for _ in range(num_tokens + 1)]
            for end, candidates in enumerate(lattice, start=1):
                for length, features in candidates.items():
                    span_indices.append((example_index, end - length, length - 1))
                    feature_rows.append(model.rows(features))
                    targets.append(gold_labels.get((end - length, end), OUTSIDE_LABEL))
                    if targets[-1] != OUTSIDE_LABEL:
                        path[end - length + 1 : end + 1] = [[targets[-1]]] + [[]] * (
                            length - 1
                        )
            path = [label for step in path for label in step]
            np.add.at(self.true_moves, (path[:-1], path[1:]), 1)
        self.places = tuple(np.array(span_indices).T)
        self.rows = np.array(feature_rows)
        self.truths = np.eye(num_labels)[targets]

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients: observed minus expected feature counts."""
        scores = np.full(self.shape, _LOG_ZERO)
        scores[self.places] = model.weights[self.rows].sum(1)
        scores[..., OUTSIDE_LABEL] = _LOG_ZERO
        scores[:, :, 0, OUTSIDE_LABEL] = 0
        segment_probs, expected_transitions = compute_marginals(
            scores, model.transitions
        )
        residuals = self.truths - segment_probs[self.places]
        weight_grad = np.zeros_like(model.weights)
        for label in range(1, self.shape[-1]):
            feature_residuals = np.repeat(residuals[:, label], self.rows.shape[1])
            weight_grad[1:, label] = np.bincount(
                self.rows.ravel(), feature_residuals, len(weight_grad)
            )[1:]
        return weight_grad, self.true_moves - expected_transitions


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts using forward-backward."""
    num_examples, num_tokens, max_length, num_labels = scores.shape
    forward = np.full((num_examples, num_tokens + max_length, num_labels), _LOG_ZERO)
    backward = forward.copy()
    entry_scores, suffix_scores = np.zeros((2, num_examples, num_tokens, num_labels))
    forward[:, 0, OUTSIDE_LABEL] = backward[:, num_tokens] = 0
    for i in range(num_tokens):
        entry_scores[:, i] = _logsumexp(forward[:, i, :, None] + transitions, 1)
        offsets = np.arange(min(i + 1, max_length))
        forward[:, i + 1] = _logsumexp(
            entry_scores[:, i - offsets] + scores[:, i - offsets, offsets], 1
        )
    suffix_by_length = np.empty_like(scores)
    for i in reversed(range(num_tokens)):
        suffix_by_length[:, i] = scores[:, i] + backward[:, i + 1 : i + 1 + max_length]
        suffix_scores[:, i] = _logsumexp(suffix_by_length[:, i], 1)
        backward[:, i] = _logsumexp(transitions + suffix_scores[:, i, None, :], 2)
    log_z = backward[:, 0, OUTSIDE_LABEL, None, None, None]
    transition_scores = (
        forward[:, :num_tokens, :, None] + transitions + suffix_scores[:, :, None, :]
    )
    return _clipped_exp(
        entry_scores[:, :, None] + suffix_by_length - log_z
    ), _clipped_exp(transition_scores - log_z).sum((0, 1))


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Exponentiate with clipped inputs; results near underflow are negligible and very slow."""
    return np.exp(np.maximum(values, -60))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis, keepdims=True)
    return np.log(_clipped_exp(values - max_values).sum(axis)) + max_values.squeeze(
        axis
    )
