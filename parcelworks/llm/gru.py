"""A bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. The input of a word joins an embedding of the word
itself with the sum of the embeddings of its character features. Feature 0
stands for everything unknown and for padding; its embedding stays zero.
"""

from __future__ import annotations

import numpy as np

HIDDEN, EMBEDDED = 8, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {
        "word": (features, EMBEDDED),
        "chars": (features, EMBEDDED),
        "input": (2 * EMBEDDED, 6 * HIDDEN),
        "input_bias": (6 * HIDDEN,),
        "recurrent": (2, HIDDEN, 3 * HIDDEN),
        "attention": (2 * HIDDEN, HIDDEN),
        "query": (HIDDEN,),
        "output": (2 * HIDDEN,),
        "output_bias": (1,),
    }
    weights = {k: (rng.standard_normal(s) * (0.0 if "bias" in k else 0.3)).astype(np.float32) for k, s in shapes.items()}
    weights["word"][0] = weights["chars"][0] = 0
    return weights


def character_features(ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``ids`` with 0 in place of the words' own features."""
    ids = ids.copy()
    ids[firsts] = 0
    return ids


def inputs(w: dict, ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Input of each word: from its place in ``firsts`` on, ``ids`` holds the word's feature, then any number of character features."""
    return np.concatenate([w["word"][ids[firsts]], np.add.reduceat(w["chars"][character_features(ids, firsts)], firsts)], axis=-1)


def gates(w: dict, x: np.ndarray) -> np.ndarray:
    """What the words add to the gates of either direction."""
    return (x @ w["input"] + w["input_bias"]).reshape(*x.shape[:-1], 2, 3 * HIDDEN)


def run(w: dict, per_word: np.ndarray, places: np.ndarray, inside: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, tuple]:
    """Logit of every window. ``places`` has the row of ``per_word`` for each window and step, ``inside`` is false for padding."""
    count, steps = places.shape
    h = np.zeros((2, count, HIDDEN), np.float32)
    states = np.empty((count, steps, 2 * HIDDEN), np.float32)
    for t in range(steps):
        x = np.stack([per_word[places[:, t], 0], per_word[places[:, -1 - t], 1]])
        u = h @ w["recurrent"]
        zr = _sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
        z, r, un = zr[..., :HIDDEN], zr[..., HIDDEN:], u[..., 2 * HIDDEN :]
        n = np.tanh(x[..., 2 * HIDDEN :] + r * un)
        if keep is not None:
            keep.append((h, z, r, un, n))
        h = n + z * (h - n)
        states[:, t, :HIDDEN], states[:, -1 - t, HIDDEN:] = h
    hidden = np.tanh(states @ w["attention"])
    weight = np.where(inside, np.exp(hidden @ w["query"]), 0) + 1e-9
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = np.einsum("bt,bth->bh", weight, states)
    return pooled @ w["output"] + w["output_bias"], (states, hidden, weight, pooled)


def gradients(w: dict, ids: np.ndarray, firsts: np.ndarray, inside: np.ndarray, target: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the weighted logistic loss over windows given by the features of all their words, padding included."""
    count, steps = inside.shape
    x = inputs(w, ids, firsts)
    steps_kept: list = []
    per_word = gates(w, x).reshape(count * steps, 2, 3 * HIDDEN)
    logits, (states, hidden, weight, pooled) = run(w, per_word, np.arange(count * steps).reshape(count, steps), inside, steps_kept)
    g: dict[str, np.ndarray] = {}
    d = ((_sigmoid(logits) - target) * importance / importance.sum()).astype(np.float32)
    g["output"], g["output_bias"] = d @ pooled, d.sum(keepdims=True)
    d_pooled = d[:, None] * w["output"]
    d_states = weight[..., None] * d_pooled[:, None]
    d_weight = np.einsum("bth,bh->bt", states, d_pooled)
    d_energy = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
    g["query"] = np.einsum("bt,bth->h", d_energy, hidden)
    d_hidden = d_energy[..., None] * w["query"] * (1 - hidden**2)
    g["attention"] = np.einsum("bti,btj->ij", states, d_hidden)
    d_states += d_hidden @ w["attention"].T
    d_gates = np.zeros((count, steps, 2, 3 * HIDDEN), np.float32)
    g["recurrent"] = np.zeros_like(w["recurrent"])
    dh = np.zeros((2, count, HIDDEN), np.float32)
    for t in reversed(range(steps)):
        h, z, r, un, n = steps_kept[t]
        dh = dh + np.stack([d_states[:, t, :HIDDEN], d_states[:, -1 - t, HIDDEN:]])
        dn = dh * (1 - z) * (1 - n**2)
        dz, dr = dh * (h - n) * z * (1 - z), dn * un * r * (1 - r)
        into = np.concatenate([dz, dr, dn * r], axis=-1)
        g["recurrent"] += h.transpose(0, 2, 1) @ into
        dh = dh * z + into @ w["recurrent"].transpose(0, 2, 1)
        d_in = np.concatenate([dz, dr, dn], axis=-1)
        d_gates[:, t, 0], d_gates[:, -1 - t, 1] = d_in
    flat = d_gates.reshape(count * steps, 6 * HIDDEN)
    g["input"], g["input_bias"] = x.T @ flat, flat.sum(axis=0)
    dx = flat @ w["input"].T
    g["word"], g["chars"] = np.zeros_like(w["word"]), np.zeros_like(w["chars"])
    np.add.at(g["word"], ids[firsts], dx[:, :EMBEDDED])
    np.add.at(g["chars"], character_features(ids, firsts), np.repeat(dx[:, EMBEDDED:], np.diff(firsts, append=len(ids)), axis=0))
    g["word"][0] = g["chars"][0] = 0
    return g


class Adam:
    """Adaptive steps with decay of the weights."""

    def __init__(self, rate: float = 0.01, decay: float = 1e-4):
        self.rate, self.decay, self.steps, self.mean, self.square = rate, decay, 0, {}, {}

    def step(self, w: dict, g: dict) -> None:
        self.steps += 1
        for k, d in g.items():
            m = self.mean[k] = 0.9 * self.mean.get(k, 0) + 0.1 * d
            v = self.square[k] = 0.99 * self.square.get(k, 0) + 0.01 * d**2
            w[k] -= self.rate * (m / (1 - 0.9**self.steps) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8) + self.decay * w[k])
