"""A log-bilinear model of word classes, trained by noise-contrastive estimation in numpy.

The two classes before a word predict an embedding, each through a matrix of
its own; its products with the embeddings of all classes are their log weights.
Training tells the words of the corpus from noise words, so it needs no sums over
all classes. For scoring, matrix products give these sums for every context at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelworks.llm.gru import Adam

#: Words' worth of belief that weights are zero.
PRIOR = 1.0
#: Words and noise classes of a step, and the fewest steps over a part of the counts.
WORDS, NOISE, LEAST_STEPS = 2048, 128, 200


@dataclass(frozen=True)
class ClassModel:
    """Log weights that either context class gives each class, and the log sum for each context."""

    before: np.ndarray
    last: np.ndarray
    total: np.ndarray

    def log_probabilities(self, classes: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each class after the classes ``before`` and ``last``."""
        return self.before[before, classes] + self.last[last, classes] - self.total[before, last]


def normalised(w: dict[str, np.ndarray]) -> ClassModel:
    before = w["context"] @ w["before"] @ w["word"].T + w["bias"]
    last = w["context"] @ w["last"] @ w["word"].T
    top, top_last = before.max(axis=1, keepdims=True), last.max(axis=1, keepdims=True)
    total = np.log(np.exp(before - top) @ np.exp(last - top_last).T) + top + top_last.T
    return ClassModel(before, last, total)


def new_weights(share: np.ndarray, size: int = 24, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights of a model that gives every class about its ``share`` of all words, whatever stands before."""
    rng, classes = np.random.default_rng(seed), len(share)
    shapes = {"context": (classes, size), "word": (classes, size), "before": (size, size), "last": (size, size)}
    w = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}
    # "total" stands for the log sum over all classes, which these steps never compute.
    return w | {"bias": np.log(share).astype(np.float32), "total": np.zeros((2, classes), np.float32)}


def _sum_by(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the ``rows`` that belong to each place."""
    order = np.argsort(places, kind="stable")
    places, out = places[order], np.zeros((size, rows.shape[1]), np.float32)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    out[places[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def gradients(w: dict[str, np.ndarray], classes: np.ndarray, noise: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the loss in telling words of the corpus from ``noise``, per word.

    ``classes`` has for each word the class two before, the class before and its
    own. Every word is set against all noise classes, which were drawn by ``share``.
    """
    (before, last, word), size = classes, len(share)
    expected = np.log(share * len(noise)).astype(np.float32)
    context = (w["context"] @ w["before"])[before] + (w["context"] @ w["last"])[last]
    total = w["total"][0, before] + w["total"][1, last]
    real = np.einsum("ij,ij->i", context, w["word"][word]) + (w["bias"] - expected)[word] - total
    false = context @ w["word"][noise].T + (w["bias"] - expected)[noise] - total[:, None]
    d_real = (0.5 * np.tanh(0.5 * real) - 0.5) / len(word)
    d_false = (0.5 * np.tanh(0.5 * false) + 0.5) / len(word)
    to_context = np.column_stack([d_real[:, None] * w["word"][word] + d_false @ w["word"][noise], -d_real - d_false.sum(axis=1)])
    to_before, to_last = _sum_by(before, to_context, size), _sum_by(last, to_context, size)
    to_word = _sum_by(word, np.column_stack([d_real[:, None] * context, d_real]), size)
    np.add.at(to_word, noise, np.column_stack([d_false.T @ context, d_false.sum(axis=0)]))
    return {
        "context": to_before[:, :-1] @ w["before"].T + to_last[:, :-1] @ w["last"].T,
        "word": to_word[:, :-1],
        "before": w["context"].T @ to_before[:, :-1],
        "last": w["context"].T @ to_last[:, :-1],
        "bias": to_word[:, -1],
        "total": np.stack([to_before[:, -1], to_last[:, -1]]),
    }


def contrast(
    w: dict[str, np.ndarray], cells: np.ndarray, counts: np.ndarray, share: np.ndarray, words: int, rate: float, seed: list[int]
) -> dict[str, np.ndarray]:
    """The weights after steps of noise-contrastive estimation over counted class triples.

    A cell numbers the classes two before a word, right before it and its own,
    as digits to the base of the number of classes. A step takes words evenly
    from all that the cells count, so each cell takes part by its count, and
    noise classes evenly by their ``share``. ``words`` of the whole corpus
    weigh against the belief that contexts say nothing.
    """
    rng, adam, w, classes = np.random.default_rng(seed), Adam(rate=rate, decay=0), dict(w), len(share)
    upto, noise_upto = np.cumsum(counts, dtype=float), np.cumsum(share)
    drawn = lambda sums, n: np.minimum(np.searchsorted(sums, (np.arange(n) + rng.random(n)) * (sums[-1] / n), side="right"), len(sums) - 1)
    plain = {"bias": np.log(share).astype(np.float32)}
    for _ in range(max(LEAST_STEPS, len(cells) // WORDS)):
        cell = cells[drawn(upto, WORDS)].astype(np.int64)
        triple = np.stack([cell // classes**2, cell // classes % classes, cell % classes])
        g = gradients(w, triple, drawn(noise_upto, NOISE), share)
        # Few words say little: they leave the weights near those of plain shares.
        adam.step(w, {k: v + (w[k] - plain.get(k, 0)) * np.float32(PRIOR / words) for k, v in g.items()})
    return w
