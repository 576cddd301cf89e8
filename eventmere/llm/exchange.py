"""Word clustering with the exchange algorithm (Kneser and Ney, 1993)."""

import numpy as np


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each word in a square bigram count matrix.

    Each word in turn is reassigned to the class that maximises the likelihood of a class bigram
    model, until convergence or for at most ``sweeps`` passes. Class 0 is reserved for word 0, the
    text boundary. Bigram counts wrap around, so a word's row and column have the same sum.
    """
    word_counts = bigrams.sum(axis=1)
    words_by_frequency = np.argsort(-word_counts[1:], kind="stable") + 1
    assignments = np.zeros(len(bigrams), np.intp)
    assignments[words_by_frequency] = 1 + np.arange(len(words_by_frequency)) % (
        n_classes - 1
    )
    transitions = count_class_bigrams(bigrams, assignments, n_classes)
    for _ in range(sweeps):
        previous_assignments = assignments.copy()
        for word in words_by_frequency:
            current_class = assignments[word]
            self_loops = bigrams[word, word]
            outgoing = np.bincount(assignments, bigrams[word], n_classes)
            incoming = np.bincount(assignments, bigrams[:, word], n_classes)
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            _add(transitions, current_class, -outgoing, -incoming, -self_loops)
            class_counts = np.bincount(assignments, word_counts, n_classes)
            class_counts[current_class] -= word_counts[word]
            gains = _compute_likelihood_gains(
                transitions, outgoing, incoming, self_loops
            )
            gains -= 2 * (
                _x_log_x(class_counts + word_counts[word]) - _x_log_x(class_counts)
            )
            best_class = 1 + gains[1:].argmax()
            assignments[word] = (
                best_class
                if gains[best_class] > gains[current_class] + 1e-6
                else current_class
            )
            _add(transitions, assignments[word], outgoing, incoming, self_loops)
        if (assignments == previous_assignments).all():
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a class transition count matrix."""
    transitions = np.zeros((n_classes, n_classes))
    for class_id, row in zip(assignments, bigrams):
        transitions[class_id] += np.bincount(assignments, row, n_classes)
    return transitions


def _add(
    transitions: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    transitions[class_id] += outgoing
    transitions[:, class_id] += incoming
    transitions[class_id, class_id] += self_loops


def _compute_likelihood_gains(
    transitions: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the gain in ``sum(n log n)`` over ``transitions`` from adding a word to each class."""
    baseline = _x_log_x(transitions)
    diagonal = transitions.diagonal()
    row_gains = (_x_log_x(transitions + outgoing) - baseline).sum(axis=1)
    column_gains = (_x_log_x(transitions + incoming[:, None]) - baseline).sum(axis=0)
    diagonal_correction = (
        _x_log_x(diagonal + outgoing)
        + _x_log_x(diagonal + incoming)
        - baseline.diagonal()
    )
    return (
        row_gains
        + column_gains
        + _x_log_x(diagonal + outgoing + incoming + self_loops)
        - diagonal_correction
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
