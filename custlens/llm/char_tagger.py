"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy.

All windows of a batch advance together, one character at a time. Emissions come from
the states of both directions; the transition matrix scores neighbouring tags.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
# Characters: 0 is padding, printable ASCII stands for itself, other letters and other signs share an id each.
LETTER, SIGN, SYMBOLS = 96, 97, 98


def encode(text: str) -> list[int]:
    return [ord(c) - 31 if " " <= c <= "~" else LETTER if c.isalpha() else SIGN for c in text]


def new_model(n_tags: int, seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = {"out": draw(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32), "move": np.zeros((n_tags, n_tags), np.float32)}
    for way in "fb":
        model[f"x{way}"], model[f"h{way}"] = draw(SYMBOLS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN)
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States for character ids ``x`` (time, batch); ``keep`` collects what the gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((*x.shape, HIDDEN), np.float32)
    for t in range(len(x)):
        z = wx[x[t]] + h @ wh
        gates, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        new = f * c + i * g
        top = np.tanh(new)
        if keep is not None:
            keep.append((i, f, o, g, c, top, h))
        c, h = new, o * top
        states[t] = h
    return states


def _lstm_gradient(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, kept: list, dstates: np.ndarray):
    dwh, steps = np.zeros_like(wh), np.empty((*x.shape, wh.shape[1]), np.float32)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, top, h = kept[t]
        dh = dh + dstates[t]
        dc = dc + dh * o * (1 - top * top)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        steps[t] = dz
        dwh += h.T @ dz
        dh, dc = dz @ wh.T, dc * f
    used = (x.reshape(-1, 1) == np.arange(len(wx))).astype(np.float32)
    return used.T @ steps.reshape(-1, steps.shape[2]), dwh


def emissions(model: dict[str, np.ndarray], x: np.ndarray, kept: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Tag scores (time, batch, tag) and the states they come from."""
    ahead = _lstm(x, model["xf"], model["hf"], kept and kept[0])
    back = _lstm(x[::-1], model["xb"], model["hb"], kept and kept[1])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    return states @ model["out"] + model["bias"], states


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class _Steps(list):
    """A list that counts as true while still empty."""

    def __bool__(self) -> bool:
        return True


def gradient(model: dict[str, np.ndarray], x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Negative log-likelihood of the tag sequences per window, and its gradient."""
    kept = _Steps(), _Steps()
    e, states = emissions(model, x, kept)
    n, batch, k = e.shape
    move = model["move"]
    alpha, beta = np.empty_like(e), np.zeros_like(e)
    alpha[0] = e[0]
    for t in range(1, n):
        alpha[t] = e[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
    for t in range(n - 2, -1, -1):
        beta[t] = _log_sum(move + (e[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    de = np.exp(alpha + beta - total[:, None])
    pairs = np.exp(alpha[:-1, :, :, None] + move + (e[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    at, who = np.arange(n)[:, None], np.arange(batch)
    gold = e[at, who, tags].sum(axis=0) + move[tags[:-1], tags[1:]].sum(axis=0)
    de[at, who, tags] -= 1
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    de, grad = (de / batch).astype(np.float32), {"move": pairs / batch}
    grad["out"] = np.einsum("tbh,tbk->hk", states, de, optimize=True)
    grad["bias"] = de.sum(axis=(0, 1))
    ds = de @ model["out"].T
    grad["xf"], grad["hf"] = _lstm_gradient(x, model["xf"], model["hf"], kept[0], ds[:, :, :HIDDEN])
    grad["xb"], grad["hb"] = _lstm_gradient(x[::-1], model["xb"], model["hb"], kept[1], ds[::-1, :, HIDDEN:])
    return float((total - gold).mean()), grad


def train(x: np.ndarray, tags: np.ndarray, n_tags: int, epochs: int = 14, batch: int = 96, rate: float = 0.03,
          seed: int = 3) -> dict[str, np.ndarray]:
    """Fit a model to windows ``x`` and ``tags`` (both window by time) with Adam."""
    model, rng = new_model(n_tags, seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step, steps = 0, epochs * -(-len(x) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), batch):
            rows = order[i:i + batch]
            _, grad = gradient(model, x[rows].T, tags[rows].T)
            step += 1
            speed = rate * (1 - step / (steps + 1))
            for name, g in grad.items():
                g = np.clip(g, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                model[name] = (model[name] - speed * (mean[name] / (1 - 0.9 ** step))
                               / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def decode(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The most likely tags of each window (window by time), by Viterbi search."""
    e, _ = emissions(model, x.T)
    best, back = e[0], []
    for t in range(1, len(e)):
        ways = best[:, :, None] + model["move"]
        back.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + e[t]
    tags = [best.argmax(axis=1)]
    for step in back[::-1]:
        tags.append(step[np.arange(len(x)), tags[-1]])
    return np.stack(tags[::-1], axis=1)
