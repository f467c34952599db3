"""A small bidirectional gated recurrent network over bytes, in NumPy.

Every position of a sequence gets class probabilities from the states of both directions. Arrays are
laid out as features x sequences, so that each step works on long contiguous rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


@dataclass
class ByteGru:
    """Per direction d: input table ``x{d}`` (3h x 256), recurrent ``u{d}`` (3h x h) and ``c{d}``
    (h x 1), output ``v{d}`` (classes x h); one output bias ``b``. Gates stand in the order
    update, reset, candidate."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int, classes: int, seed: int = 0) -> ByteGru:
        rng = np.random.default_rng(seed)
        weights = {"b": np.zeros((classes, 1))}
        for d in "01":
            weights |= {"x" + d: rng.normal(0, 0.3, (3 * hidden, 256)), "c" + d: np.zeros((hidden, 1)),
                        "u" + d: rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
                        "v" + d: rng.normal(0, hidden**-0.5, (classes, hidden))}
        return cls({k: w.astype(np.float32) for k, w in weights.items()})

    def _steps(self, d: str, text: np.ndarray):
        """Run one direction over ``text`` (steps x sequences); yields what each step computed."""
        x, u, c = (self.weights[k + d] for k in "xuc")
        h = u.shape[1]
        state = np.zeros((h, text.shape[1]), dtype=u.dtype)
        for now in text if d == "0" else text[::-1]:
            given, held = np.take(x, now, axis=1), u @ state
            gates = _sigmoid(given[:2 * h] + held[:2 * h])
            update, reset, inner = gates[:h], gates[h:], held[2 * h:] + c
            candidate = np.tanh(given[2 * h:] + reset * inner)
            before, state = state, candidate + update * (state - candidate)
            yield before, update, reset, inner, candidate, state

    def pooled(self, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum of the class probabilities of each sequence's first ``lengths`` positions."""
        first = [self.weights["v0"] @ s[-1] + self.weights["b"] for s in self._steps("0", text)]
        total = np.zeros_like(first[0]) if first else np.zeros((len(self.weights["b"]), len(lengths)))
        for t, step in zip(range(len(text) - 1, -1, -1), self._steps("1", text), strict=True):
            total += _softmax(first[t] + self.weights["v1"] @ step[-1]) * (t < lengths)
        return total

    def gradients(self, text: np.ndarray, lengths: np.ndarray, classes: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
        w, steps = self.weights, len(text)
        runs = {d: list(self._steps(d, text)) for d in "01"}
        runs["1"].reverse()  # now both are indexed by position
        errors, loss, count = [], 0.0, max(1, int(lengths.sum()))
        for t in range(steps):
            p = _softmax(w["v0"] @ runs["0"][t][-1] + w["v1"] @ runs["1"][t][-1] + w["b"])
            inside = t < lengths
            loss -= float(np.log(p[classes, np.arange(len(classes))] + 1e-12) @ inside)
            p[classes, np.arange(len(classes))] -= 1
            errors.append(p * (inside / count).astype(p.dtype))
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["b"] = sum(errors).sum(axis=1, keepdims=True)
        for d in "01":
            u, v = w["u" + d], w["v" + d]
            h = u.shape[1]
            later = np.zeros((h, text.shape[1]), dtype=u.dtype)
            into = np.empty((3 * h, steps, text.shape[1]), dtype=u.dtype)
            for t in range(steps - 1, -1, -1) if d == "0" else range(steps):
                before, update, reset, inner, candidate, state = runs[d][t]
                found["v" + d] += errors[t] @ state.T
                error = later + v.T @ errors[t]
                to_candidate = error * (1 - update) * (1 - candidate**2)
                to_update = error * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * inner * reset * (1 - reset)
                held = np.concatenate([to_update, to_reset, to_candidate * reset])
                into[:, t] = np.concatenate([to_update, to_reset, to_candidate])
                found["u" + d] += held @ before.T
                found["c" + d] += held[2 * h:].sum(axis=1, keepdims=True)
                later = error * update + u.T @ held
            for i, row in enumerate(into):
                found["x" + d][i] = np.bincount(text.ravel(), row.ravel(), 256)
        return loss / count, found

    def train(self, text: np.ndarray, lengths: np.ndarray, classes: np.ndarray, steps: int, batch: int,
              rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for i in range(1, steps + 1):
            own = rng.integers(0, text.shape[1], batch)
            _, found = self.gradients(text[:, own], lengths[own], classes[own])
            for k, g in found.items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
                self.weights[k] -= (rate * (1 - i / (steps + 1)) * step).astype(self.weights[k].dtype)
