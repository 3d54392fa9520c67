"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BiLstm:
    """Forward and backward LSTM layers of `hidden` cells and a logistic output over both.

    Batches are arrays (sequences, steps, inputs) with a mask of the steps that exist; padding comes last.
    """

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"x": (inputs, 4 * hidden), "h": (hidden, 4 * hidden), "b": (4 * hidden,)}
        self.p = {f"{side}{k}": draw.normal(0, 1 / np.sqrt(s[0]), s) * (k != "b") for side in "fb" for k, s in shapes.items()}
        self.p |= {"out": draw.normal(0, 0.2, 2 * hidden), "bias": np.zeros(1)}
        self.hidden = hidden

    def _pass(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        drive = x @ self.p[side + "x"] + self.p[side + "b"]
        h, c = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
        out, kept = np.zeros((n, steps, self.hidden)), []
        for t in range(steps) if side == "f" else reversed(range(steps)):
            gates = drive[:, t] + h @ self.p[side + "h"]
            i, f, o = np.split(sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * self.hidden :]), mask[:, t, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, np.tanh(new), m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[:, t] = h
        return out, kept

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of label 1 at each step."""
        both = np.concatenate([self._pass(side, x, mask)[0] for side in "fb"], axis=2)
        return sigmoid(both @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over existing steps."""
        passes = {side: self._pass(side, x, mask) for side in "fb"}
        both = np.concatenate([passes[side][0] for side in "fb"], axis=2)
        error = (sigmoid(both @ self.p["out"] + self.p["bias"]) - y) * mask / mask.sum()
        grads = {"out": np.einsum("nt,nth->h", error, both), "bias": error.sum(keepdims=True)[0]}
        for side, part in zip("fb", np.split(error[:, :, None] * self.p["out"], 2, axis=2)):
            into = np.zeros((*x.shape[:2], 4 * self.hidden))
            dh, dc, recurrent = np.zeros((len(x), self.hidden)), np.zeros((len(x), self.hidden)), 0
            for t, h, c, i, f, o, g, squashed, m in reversed(passes[side][1]):
                dh = dh + part[:, t]
                live = m * dh
                cell = m * dc + live * o * (1 - squashed**2)
                into[:, t] = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), live * squashed * o * (1 - o), cell * i * (1 - g**2)], axis=1)
                recurrent = recurrent + h.T @ into[:, t]
                dh, dc = (1 - m) * dh + into[:, t] @ self.p[side + "h"].T, (1 - m) * dc + cell * f
            grads |= {side + "x": np.einsum("ntd,ntg->dg", x, into, optimize=True), side + "h": recurrent, side + "b": into.sum(axis=(0, 1))}
        return grads

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = 12, rate: float = 0.01) -> None:
        """Train with Adam on batches (x, mask, y)."""
        mean, square, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for _ in range(rounds):
            for batch in batches:
                step += 1
                for k, g in self.gradients(*batch).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    self.p[k] = self.p[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One array of all sequences (steps, inputs), padded with zeros, and its mask."""
    steps = max(map(len, sequences))
    x, mask = np.zeros((len(sequences), steps, sequences[0].shape[1])), np.zeros((len(sequences), steps))
    for k, s in enumerate(sequences):
        x[k, : len(s)], mask[k, : len(s)] = s, 1
    return x, mask
