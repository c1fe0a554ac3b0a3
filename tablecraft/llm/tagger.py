"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(x: np.ndarray, p: Parameters, side: str) -> tuple[np.ndarray, list]:
    """Hidden states (steps, rows, units) for inputs (steps, rows, features), and what the gradient needs."""
    size = p[f"{side}_h"].shape[0]
    given = x @ p[f"{side}_x"] + p[f"{side}_b"]
    h = c = np.zeros((x.shape[1], size), x.dtype)
    states, trace = np.empty((*x.shape[:2], size), x.dtype), []
    for t in range(len(x)):
        gates = given[t] + h @ p[f"{side}_h"]
        i, f, o = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        g = np.tanh(gates[:, 3 * size :])
        before, c = (h, c), f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        trace.append((i, f, o, g, squashed, *before))
    return states, trace


def _lstm_gradient(d_states: np.ndarray, x: np.ndarray, trace: list, p: Parameters, side: str, grads: Parameters) -> np.ndarray:
    """Adds the gradients of one direction to ``grads`` and returns that of the inputs."""
    w = p[f"{side}_h"]
    d_gates = np.empty((*x.shape[:2], w.shape[1]))
    d_h = d_c = np.zeros(d_states.shape[1:])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, squashed, h_before, c_before = trace[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_gates[t] = np.concatenate(
            [d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1
        )
        grads[f"{side}_h"] += h_before.T @ d_gates[t]
        d_h, d_c = d_gates[t] @ w.T, d_c * f
    grads[f"{side}_x"] += np.einsum("tbf,tbg->fg", x, d_gates)
    grads[f"{side}_b"] += d_gates.sum(axis=(0, 1))
    return d_gates @ p[f"{side}_x"].T


@dataclass
class Tagger:
    """Scores the tags of characters; ``transitions[a, b]`` is the score of tag b after tag a."""

    p: Parameters

    @classmethod
    def new(cls, n_symbols: int, n_tags: int, features: int = 12, units: int = 16, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        p = {"embedding": rng.normal(0, 0.3, (n_symbols, features)), "transitions": np.zeros((n_tags, n_tags))}
        for side in ("forward", "backward"):
            p[f"{side}_x"] = rng.normal(0, features**-0.5, (features, 4 * units))
            p[f"{side}_h"] = rng.normal(0, units**-0.5, (units, 4 * units))
            p[f"{side}_b"] = np.repeat([0.0, 1.0, 0.0, 0.0], units)  # remember by default
        p["out"] = rng.normal(0, 0.2, (2 * units, n_tags))
        p["out_b"] = np.zeros(n_tags)
        return cls(p)

    @property
    def transitions(self) -> np.ndarray:
        return self.p["transitions"]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Scores (rows, steps, tags) of windows of symbols (rows, steps)."""
        x = self.p["embedding"][symbols.T]
        ahead, _ = _lstm(x, self.p, "forward")
        back, _ = _lstm(x[::-1], self.p, "backward")
        return (np.concatenate([ahead, back[::-1]], axis=2) @ self.p["out"] + self.p["out_b"]).transpose(1, 0, 2)

    def _gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
        """The mean negative log-likelihood of the tag sequences, and its gradient."""
        p, (rows, steps) = self.p, symbols.shape
        grads = {name: np.zeros_like(value) for name, value in p.items()}
        x = p["embedding"][symbols.T]
        ahead, ahead_trace = _lstm(x, p, "forward")
        back, back_trace = _lstm(x[::-1], p, "backward")
        hidden = np.concatenate([ahead, back[::-1]], axis=2)
        scores, moves = hidden @ p["out"] + p["out_b"], p["transitions"]

        from_left, from_right = np.empty_like(scores), np.zeros_like(scores)
        from_left[0] = scores[0]
        for t in range(1, steps):
            from_left[t] = scores[t] + _log_sum(from_left[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            from_right[t] = _log_sum(moves + (scores[t + 1] + from_right[t + 1])[:, None, :], 2)
        total = _log_sum(from_left[-1], 1)
        pairs = from_left[:-1, :, :, None] + moves + (scores[1:] + from_right[1:])[:, :, None, :] - total[:, None, None]
        expected = np.exp(pairs)

        step, row, truth = np.arange(steps)[:, None], np.arange(rows), tags.T
        likelihood = scores[step, row, truth].sum(0) + moves[truth[:-1], truth[1:]].sum(0) - total
        d_scores = np.exp(from_left + from_right - total[:, None])
        d_scores[step, row, truth] -= 1
        d_scores /= rows
        grads["transitions"] = expected.sum(axis=(0, 1))
        np.add.at(grads["transitions"], (truth[:-1], truth[1:]), -1)
        grads["transitions"] /= rows
        grads["out"] = np.einsum("tbh,tbk->hk", hidden, d_scores)
        grads["out_b"] = d_scores.sum(axis=(0, 1))
        d_ahead, d_back = np.split(d_scores @ p["out"].T, 2, axis=2)
        d_x = _lstm_gradient(d_ahead, x, ahead_trace, p, "forward", grads)
        d_x = d_x + _lstm_gradient(d_back[::-1], x[::-1], back_trace, p, "backward", grads)[::-1]
        np.add.at(grads["embedding"], symbols.T, d_x)
        return float(-likelihood.mean()), grads

    def fit(self, symbols: np.ndarray, tags: np.ndarray, steps: int = 250, rows: int = 48, rate: float = 0.02, seed: int = 0) -> float:
        """Trains on random batches of windows with Adam; returns the last loss."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        square = {name: np.zeros_like(value) for name, value in self.p.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(symbols), rows)
            loss, grads = self._gradient(symbols[chosen], tags[chosen])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in grads.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                self.p[name] -= now * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return loss


def best_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best tag sequence for scores (steps, tags) under the transitions."""
    best, back = scores[0], np.empty(scores.shape, np.int64)
    for t in range(1, len(scores)):
        through = best[:, None] + transitions
        back[t] = through.argmax(axis=0)
        best = through.max(axis=0) + scores[t]
    tags = np.empty(len(scores), np.int64)
    tags[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t, tags[t]]
    return tags
