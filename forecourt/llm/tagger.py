"""A small bidirectional LSTM over characters with a CRF on top, in numpy.

Arrays hold one column per sequence, so that each step is a few operations on all sequences at
once. Gates are ``(1 + tanh) / 2``, which lets one ``tanh`` call serve a whole step.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, labels: int, hidden: int, rng: np.random.Generator) -> Weights:
    found = {"trans": np.zeros((labels, labels)), "bias": np.zeros((labels, 1))}
    for side in ("left", "right"):
        found[f"{side}_in"] = rng.normal(0, 0.3, (4 * hidden, symbols))
        found[f"{side}_in"][hidden:2 * hidden] += 0.5  # remember, to begin with
        found[f"{side}_loop"] = rng.normal(0, 0.5 / np.sqrt(hidden), (4 * hidden, hidden))
        found[f"{side}_out"] = rng.normal(0, 0.3, (labels, hidden))
    return found


def emissions(w: Weights, codes: np.ndarray) -> np.ndarray:
    """Label scores (step, label, sequence) of characters (step, sequence)."""
    steps, width = codes.shape
    labels, h = w["left_out"].shape
    found = np.broadcast_to(w["bias"], (steps, labels, width)).astype(w["bias"].dtype)
    for side, order in (("left", range(steps)), ("right", range(steps - 1, -1, -1))):
        loop, out = w[f"{side}_loop"], w[f"{side}_out"]
        state, cell = np.zeros((2, h, width), loop.dtype)
        z, back = np.empty((2, 4 * h, width), loop.dtype)
        for t in order:
            np.take(w[f"{side}_in"], codes[t], 1, out=z, mode="clip")
            z += np.matmul(loop, state, out=back)
            np.tanh(z, out=z)
            gates = z[:3 * h]
            gates += 1
            gates *= 0.5
            cell *= z[h:2 * h]
            cell += z[:h] * z[3 * h:]
            np.tanh(cell, out=state)
            state *= z[2 * h:3 * h]
            found[t] += out @ state
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, trans: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of the labels, and its slopes by scores and transitions."""
    steps, count, width = scores.shape
    move = trans[:, :, None]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, None] + move, 0) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(move + (scores[t + 1] + behind[t + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    by_score = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, None] + move + (scores[1:] + behind[1:])[:, None] - total)
    by_trans = pairs.sum((0, 3))
    given = labels[:, None] == np.arange(count)[:, None]
    np.subtract.at(by_trans, (labels[:-1].ravel(), labels[1:].ravel()), 1)
    path = (scores * given).sum((0, 1)) + trans[labels[:-1], labels[1:]].sum(0)
    return float((total - path).mean()), (by_score - given) / width, by_trans / width


def gradient(w: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Loss and its slope by every weight, by going back through all steps."""
    steps, width = codes.shape
    h = w["left_out"].shape[1]
    kept, scores = {}, np.repeat(w["bias"][None], steps, 0).repeat(width, 2)
    for side, order in (("left", range(steps)), ("right", range(steps - 1, -1, -1))):
        z, cells, states = np.zeros((steps, 4 * h, width)), np.zeros((steps, h, width)), np.zeros((steps, h, width))
        state = cell = np.zeros((h, width))
        for t in order:
            z[t] = np.tanh(w[f"{side}_in"][:, codes[t]] + w[f"{side}_loop"] @ state)
            z[t, :3 * h] = (z[t, :3 * h] + 1) / 2
            cell = cells[t] = cell * z[t, h:2 * h] + z[t, :h] * z[t, 3 * h:]
            state = states[t] = np.tanh(cell) * z[t, 2 * h:3 * h]
        scores += w[f"{side}_out"] @ states
        kept[side] = z, cells, states
    loss, by_score, by_trans = crf_gradient(scores, w["trans"], labels)
    slope = {"trans": by_trans, "bias": by_score.sum((0, 2))[:, None]}
    for side, back in (("left", -1), ("right", 1)):
        z, cells, states = kept[side]
        slope[f"{side}_out"] = np.einsum("tkb,thb->kh", by_score, states)
        by_state, by_cell, by_z = w[f"{side}_out"].T @ by_score, np.zeros((h, width)), np.empty_like(z)
        for t in (range(steps - 1, -1, -1) if back < 0 else range(steps)):
            before = t + back
            inner = 0 <= before < steps
            enter, keep, leave, new = z[t].reshape(4, h, width)
            bent = np.tanh(cells[t])
            by_cell = by_cell + by_state[t] * leave * (1 - bent ** 2)
            # a gate g = (1 + a) / 2 has the slope 2 g (1 - g) by what goes into tanh
            by_z[t] = np.concatenate((
                by_cell * new * 2 * enter * (1 - enter),
                by_cell * (cells[before] if inner else 0) * 2 * keep * (1 - keep),
                by_state[t] * bent * 2 * leave * (1 - leave),
                by_cell * enter * (1 - new ** 2)))
            if inner:
                by_state[before] += w[f"{side}_loop"].T @ by_z[t]
            by_cell = by_cell * keep
        earlier = np.zeros_like(states)
        if back < 0:
            earlier[1:] = states[:-1]
        else:
            earlier[:-1] = states[1:]
        slope[f"{side}_loop"] = np.einsum("tgb,thb->gh", by_z, earlier, optimize=True)
        slope[f"{side}_in"] = np.zeros_like(w[f"{side}_in"])
        np.add.at(slope[f"{side}_in"].T, codes.ravel(), by_z.transpose(0, 2, 1).reshape(-1, 4 * h))
    return loss, slope


def train(draw, symbols: int, labels: int, hidden: int = 8, steps: int = 300, rate: float = 0.03,
          seed: int = 5) -> Weights:
    """Fits weights to the batches (codes, labels) that ``draw(rng)`` gives, with Adam's steps."""
    rng = np.random.default_rng(seed)
    w = new_weights(symbols, labels, hidden, rng)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    spread = {k: np.zeros_like(v) for k, v in w.items()}
    for i in range(1, steps + 1):
        _, slope = gradient(w, *draw(rng))
        size = np.sqrt(sum((s ** 2).sum() for s in slope.values()))
        for k, s in slope.items():
            s = s * min(1, 5 / (size + 1e-9))
            mean[k] += 0.1 * (s - mean[k])
            spread[k] += 0.01 * (s ** 2 - spread[k])
            w[k] -= (rate * min(1, 2 - 2 * i / (steps + 1)) * (mean[k] / (1 - 0.9 ** i))
                     / (np.sqrt(spread[k] / (1 - 0.99 ** i)) + 1e-8))
    return {k: v.astype(np.float32) for k, v in w.items()}


def decode(w: Weights, codes: np.ndarray) -> np.ndarray:
    """The best labels (step, sequence) of characters (step, sequence)."""
    scores, trans = emissions(w, codes), w["trans"]
    found = np.zeros(codes.shape, np.uint8)
    # a run of n labels other than 0 takes part in n + 1 <= 2 n transitions; where no character's
    # gain can outweigh two of them, label 0 throughout is the best path
    gain = (scores[:, 1:].max(1) - scores[:, 0]).max(0)
    open_ = np.flatnonzero(gain + 2 * max(0, trans.max() - trans[0, 0]) >= 0)
    scores = scores[:, :, open_]
    steps, count, width = scores.shape
    come = np.zeros((steps, count, width), np.uint8)
    best = scores[0] if steps else scores
    for t in range(1, steps):
        ways = best[:, None] + trans[:, :, None]
        come[t] = ways.argmax(0)
        best = ways.max(0) + scores[t]
    if steps and width:
        label = best.argmax(0)
        for t in range(steps - 1, -1, -1):
            found[t, open_] = label
            label = come[t, label, np.arange(width)]
    return found
