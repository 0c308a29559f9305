"""A small gated recurrent language model in numpy, with a class-factored output softmax.

Tokens are numbered: 0 to ``head - 1`` for the most frequent tokens, then ``FORMS`` numbers for
the other words by their last byte. The next token's class is predicted first, from the head
tokens' frequency classes and the forms; within a class of head tokens a second softmax picks the
token. Forms have no second softmax here: the caller adds how likely the word is within its form.
"""

from __future__ import annotations

import numpy as np

FORMS = 32
#: Head tokens in one class, and the width of embeddings and state.
CLASS_SIZE, WIDTH = 32, 16


def shapes(head: int) -> dict[str, tuple[int, ...]]:
    classes = head // CLASS_SIZE + FORMS
    return {"embed": (head + FORMS, WIDTH), "into": (WIDTH, 3 * WIDTH), "state": (WIDTH, 3 * WIDTH),
            "gate": (3 * WIDTH,), "class": (WIDTH, classes), "class_bias": (classes,),
            "word": (head, WIDTH), "word_bias": (head,)}


def unpack(flat: np.ndarray, head: int) -> dict[str, np.ndarray]:
    """Named views of one flat array of parameters."""
    out, at = {}, 0
    for name, shape in shapes(head).items():
        n = int(np.prod(shape))
        out[name], at = flat[at:at + n].reshape(shape), at + n
    return out


def start(counts: np.ndarray, head: int) -> np.ndarray:
    """First parameters: small random weights, and biases that give the token frequencies."""
    flat = np.random.default_rng(7).normal(0, 0.1, sum(int(np.prod(s)) for s in shapes(head).values()))
    p = unpack(flat, head)
    mass = np.concatenate([counts[:head].reshape(-1, CLASS_SIZE).sum(1), counts[head:]]) + 1.0
    p["class_bias"][:], p["word_bias"][:], p["gate"][:] = np.log(mass / mass.sum()), np.log(counts[:head] + 1.0), 0
    return flat.astype(np.float32)


def _pick(x: np.ndarray, y: np.ndarray, grads: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of item ``y`` of each row under a softmax of ``x``, and with ``grads`` the
    gradient of its negative. States lie within (-1, 1), so one shift serves all rows."""
    x -= x.max(initial=-np.inf)
    place = np.arange(0, x.size, x.shape[1]) + y
    chosen, odds = x.take(place), np.exp(x, out=x)
    total = odds @ np.ones(odds.shape[1], odds.dtype)
    if grads:
        odds /= total[:, None]
        odds.reshape(-1)[place] -= 1
    return chosen - np.log(total), odds if grads else None


def states(p: dict, x: np.ndarray, h: np.ndarray, end: int, keep: bool = False):
    """States after each of the tokens ``x`` (time x lanes) from the states ``h``. A lane whose
    token is ``end`` begins a text with an empty state.

    Inside, lanes come last, so that each gate is one block of memory. ``keep`` also returns, by time, the
    states before each token, both gates, the new values and what the second gate applies to."""
    inputs = (p["embed"] @ p["into"] + p["gate"])[x].transpose(0, 2, 1).copy()
    inputs[:, :2 * WIDTH] *= 0.5
    weights = p["state"].T * np.repeat(np.array([0.5, 0.5, 1], np.float32), WIDTH)[:, None]
    going, h = (x != end).astype(np.float32), h.T
    out = np.empty((len(x), WIDTH, x.shape[1]), np.float32)
    before, fresh, held = (np.empty_like(out) for _ in range(3)) if keep else [[None] * len(x)] * 3
    for t, gates in enumerate(inputs):
        h = np.multiply(h, going[t], out=before[t])
        u = weights @ h
        both, n = gates[:2 * WIDTH], gates[2 * WIDTH:]
        both += u[:2 * WIDTH]
        np.tanh(both, out=both)  # the logistic function of twice the value, but for scale
        both *= 0.5
        both += 0.5
        if keep:
            held[t] = u[2 * WIDTH:]
        u = u[2 * WIDTH:]
        u *= both[WIDTH:]
        n += u
        n = np.tanh(n, out=fresh[t])
        h = np.subtract(h, n, out=out[t])
        h *= both[:WIDTH]
        h += n
    last = out.transpose(0, 2, 1).copy()
    return (last, (before, inputs[:, :WIDTH], inputs[:, WIDTH:2 * WIDTH], fresh, held)) if keep else last


def log_probabilities(p: dict, h: np.ndarray, y: np.ndarray, grads: dict | None = None):
    """Natural logarithms of the probability of tokens ``y`` after states ``h``. With ``grads``,
    adds the gradients of their negative sum there and also returns the one of ``h``."""
    head = len(p["word"])
    kind = np.where(y < head, y // CLASS_SIZE, y - head + head // CLASS_SIZE).astype(np.int16)
    out, d = _pick(h @ p["class"] + p["class_bias"], kind, grads is not None)
    if grads is not None:
        grads["class"] += h.T @ d
        grads["class_bias"] += np.ones(len(d), d.dtype) @ d
        dh = d @ p["class"].T
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(head // CLASS_SIZE + 1, dtype=np.int16))
    order = order[:edges[-1]]
    # Head tokens by class; a last column of ones takes the bias along, counted from the class's greatest.
    mine = np.ones((len(order), WIDTH + 1), h.dtype)
    mine[:, :-1] = h[order]
    words = np.column_stack([p["word"], p["word_bias"]]).reshape(-1, CLASS_SIZE, WIDTH + 1)
    words[:, :, -1] -= words[:, :, -1].max(1, keepdims=True)
    turned = words.transpose(0, 2, 1).copy()
    parts = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges))]
    within = np.empty((len(order), CLASS_SIZE), h.dtype)
    for c, at in parts:
        np.dot(mine[at], turned[c], out=within[at])
    logs, d = _pick(within, y[order] % CLASS_SIZE, grads is not None)
    out[order] += logs
    if grads is None:
        return out
    dmine, dwords = np.empty_like(mine), np.zeros_like(words)
    for c, at in parts:
        np.dot(d[at].T, mine[at], out=dwords[c])
        np.dot(d[at], words[c], out=dmine[at])
    dh[order] += dmine[:, :-1]
    dwords = dwords.reshape(head, WIDTH + 1)
    grads["word"] += dwords[:, :-1]
    grads["word_bias"] += dwords[:, -1]
    return out, dh


def gradient(p: dict, flat_grads: np.ndarray, x: np.ndarray, y: np.ndarray, h: np.ndarray, end: int) -> np.ndarray:
    """Adds the gradient over one window to ``flat_grads`` and returns the last states, which the
    next window carries on without propagating back further."""
    g = unpack(flat_grads, len(p["word"]))
    out, (before, z, r, n, held) = states(p, x, h, end, keep=True)
    _, dout = log_probabilities(p, out.reshape(-1, WIDTH), y.reshape(-1), g)
    dout = dout.reshape(out.shape).transpose(0, 2, 1).copy()
    # What a change of the state after a token means for both gates, the new value, and its gated part.
    dn = (1 - z) * (1 - n * n)
    slopes = np.stack([(before - n) * z * (1 - z), dn * held * r * (1 - r), dn * r], 1)
    du, going, dh = np.empty_like(slopes), (x != end).astype(np.float32), np.float32(0)
    for t in range(len(x) - 1, -1, -1):
        dh = np.add(dout[t], dh, out=dout[t])
        np.multiply(slopes[t], dh, out=du[t])
        dh = dh * z[t]
        dh += p["state"] @ du[t].reshape(3 * WIDTH, -1)
        dh *= going[t]
    by_token = lambda v: v.reshape(len(x), -1, x.shape[1]).transpose(0, 2, 1).reshape(x.size, -1)
    g["state"] += by_token(before).T @ by_token(du)
    du[:, 2] = dn * dout
    flat, tokens = by_token(du), x.reshape(-1)
    g["gate"] += np.ones(len(flat), flat.dtype) @ flat
    g["into"] += p["embed"][tokens].T @ flat
    order = np.argsort(tokens.astype(np.int16), kind="stable")
    seen, first = np.unique(tokens[order], return_index=True)
    g["embed"][seen] += np.add.reduceat((flat @ p["into"].T)[order], first)
    return out[-1]


def train(flat: np.ndarray, head: int, tokens: np.ndarray, end: int, lanes: int = 64, window: int = 16,
          rate: float = 0.01) -> np.ndarray:
    """Parameters after one pass over a stream of texts, each closed by ``end`` (Adam steps)."""
    flat = flat.copy()
    p, mean, square = unpack(flat, head), np.zeros_like(flat), np.zeros_like(flat)
    length = max(1, len(tokens) // lanes)
    y = np.resize(tokens, lanes * length).reshape(lanes, length).T
    x = np.vstack([np.full((1, lanes), end), y[:-1]])
    h = np.zeros((lanes, WIDTH), np.float32)
    for step, t in enumerate(range(0, length, window), 1):
        grads = np.zeros_like(flat)
        h = gradient(p, grads, x[t:t + window], y[t:t + window], h, end)
        grads /= y[t:t + window].size
        mean += 0.1 * (grads - mean)
        square += 0.01 * (grads * grads - square)
        flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return flat


def score(p: dict, texts: list[np.ndarray], end: int, lanes: int = 512, window: int = 64) -> np.ndarray:
    """Natural log probability of each text (its tokens, closed by ``end``), with the state
    carried through the whole text. Texts of similar length are read side by side."""
    length = np.array([len(t) for t in texts], np.int64)
    order, total = np.argsort(-length, kind="stable"), np.zeros(len(texts))
    tokens, start_of = np.concatenate([np.zeros(0, np.int32), *texts]), np.cumsum(length) - length
    for first in range(0, len(order), lanes):
        group = order[first:first + lanes]
        h, last = np.zeros((len(group), WIDTH), np.float32), np.full(len(group), end)
        for t in range(0, length[group[0]], window):
            live = group[:int((length[group] > t).sum())]
            at = np.arange(t, min(t + window, length[group[0]]))[:, None]
            inside = at < length[live]
            y = np.where(inside, tokens[np.minimum(start_of[live] + at, len(tokens) - 1)], end)
            out = states(p, np.vstack([last[:len(live)], y[:-1]]), h[:len(live)], end)
            logs = log_probabilities(p, out[inside], y[inside])
            total[live] += np.bincount(np.nonzero(inside)[1], logs, len(live))
            h, last = out[-1], y[-1]
    return total
