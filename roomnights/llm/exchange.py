"""Exchange clustering (Martin, Liermann and Ney, 1998) on a matrix of bigram counts."""

from __future__ import annotations

import numpy as np

from roomnights.llm.arrays import is_run_start

# Smaller gains are treated as ties to allow for floating-point error.
_MIN_GAIN = 1e-6


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign each entry a class by greedily maximising the likelihood of the class bigram model.

    Class 0 is reserved for entry 0, the text boundary; other entries get 1 to ``n_classes``. Each sweep visits
    entries in descending frequency and moves each to the class with the highest likelihood, so the
    likelihood never decreases. Stops early when a sweep changes no assignments.
    """
    counts = bigrams.sum(axis=0)
    order = 1 + np.argsort(-counts[1:], kind="stable")
    classes = np.zeros(len(counts), np.int64)
    classes[order] = 1 + np.arange(len(order)) % n_classes
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    class_counts = class_bigrams.sum(axis=0)

    def update_counts(
        entry: int, class_id: int, after: np.ndarray, before: np.ndarray, sign: int
    ) -> None:
        class_bigrams[class_id, :] += sign * after
        class_bigrams[:, class_id] += sign * before
        class_bigrams[class_id, class_id] += sign * bigrams[entry, entry]
        class_counts[class_id] += sign * counts[entry]

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for entry in order[counts[order] > 0]:
            current_class = classes[entry]
            loops = bigrams[entry, entry]
            after = np.bincount(classes, bigrams[entry, :], n_classes + 1)
            before = np.bincount(classes, bigrams[:, entry], n_classes + 1)
            after[current_class] -= loops
            before[current_class] -= loops
            update_counts(entry, current_class, after, before, -1)
            gains = _pair_gains(class_bigrams, after, before, loops) - 2 * (
                _xlogx(class_counts + counts[entry]) - _xlogx(class_counts)
            )
            best_class = 1 + gains[1:].argmax()
            classes[entry] = (
                best_class
                if gains[best_class] > gains[current_class]
                else current_class
            )
            update_counts(entry, classes[entry], after, before, +1)
        if (classes == previous_classes).all():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate entry bigram counts into a class-by-class count matrix."""
    class_bigrams = np.zeros((n_classes + 1, n_classes + 1))
    for class_id, row in zip(classes, bigrams):
        class_bigrams[class_id] += np.bincount(classes, row, n_classes + 1)
    return class_bigrams


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _xlogx(class_bigrams).sum() - 2 * _xlogx(class_bigrams.sum(axis=0)).sum()


def best_classes(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class of each given entry, holding all others fixed. Class 0 never changes.

    ``after`` and ``before`` count an entry's successors and predecessors by class, excluding self-transitions,
    which are counted in ``loops``.
    """
    class_bigrams = class_bigrams.astype(float)
    current_index = (np.arange(len(current_classes)), current_classes)
    class_counts = class_bigrams.sum(axis=0)
    counts = after.sum(axis=1) + loops
    within_class = after + before + loops[:, None]
    # Row and column of each entry's current class with that entry removed.
    row = class_bigrams[current_classes] - after
    column = class_bigrams.T[current_classes] - before
    gains = _xlogx_delta(column, after[current_index][:, None]) + _xlogx_delta(
        row, before[current_index][:, None]
    )
    gains += _xlogx_delta(class_bigrams.diagonal(), within_class) - 2 * _xlogx_delta(
        class_counts, counts[:, None]
    )
    baseline_gains = _xlogx_delta(
        class_bigrams[current_classes, current_classes] - within_class[current_index],
        within_class[current_index],
    ) - 2 * _xlogx_delta(class_counts[current_classes] - counts, counts)

    for neighbour_counts, remaining_counts, bigrams_by_neighbour in (
        (after, row, class_bigrams.T),
        (before, column, class_bigrams),
    ):
        entries, neighbour_classes = np.nonzero(
            (neighbour_counts > 0)
            & (np.arange(len(class_bigrams)) != current_classes[:, None])
        )
        n = neighbour_counts[entries, neighbour_classes]
        baseline_gains += np.bincount(
            entries,
            _xlogx_delta(remaining_counts[entries, neighbour_classes], n),
            len(current_classes),
        )
        # Most counts are small and repeat, so compute each distinct (count, class) pair only once.
        unique_keys, inverse = np.unique(
            n.astype(np.int64) * len(class_bigrams) + neighbour_classes,
            return_inverse=True,
        )
        deltas = _xlogx_delta(
            bigrams_by_neighbour[unique_keys % len(class_bigrams)],
            (unique_keys // len(class_bigrams))[:, None],
        )
        deltas[np.arange(len(unique_keys)), unique_keys % len(class_bigrams)] = 0
        run_starts = np.flatnonzero(is_run_start(entries))
        gains[entries[run_starts]] += np.add.reduceat(
            deltas.take(inverse, axis=0), run_starts
        )

    gains[current_index] = baseline_gains
    candidate_classes = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        (current_classes > 0) & (gains[:, 1:].max(axis=1) > baseline_gains + _MIN_GAIN),
        candidate_classes,
        current_classes,
    )


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _xlogx(counts + increments) - _xlogx(counts)


def _pair_gains(
    class_bigrams: np.ndarray, after: np.ndarray, before: np.ndarray, loops: int
) -> np.ndarray:
    """Return, per class, the change in the sum of n log n over ``class_bigrams`` if the entry were added to it."""
    baseline = _xlogx(class_bigrams)
    row_gains = _xlogx(class_bigrams + after) - baseline
    column_gains = _xlogx(class_bigrams + before[:, None]) - baseline
    diagonal_gains = (
        _xlogx(class_bigrams.diagonal() + after + before + loops) - baseline.diagonal()
    )
    return (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
        + diagonal_gains
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
