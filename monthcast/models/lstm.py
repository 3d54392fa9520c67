"""A small recurrent forecaster: one 50-unit LSTM layer and a linear output, trained per series.

Each series is scaled to [0, 1] by its own range. Samples are windows of 7 consecutive scaled values
with the next value as label; the last fifth of the samples (in time order) is held out and never used
for updates. Training: 20 epochs of shuffled mini-batches of 32, mean squared error, Adam (learning
rate 0.001, beta 0.9 / 0.999, epsilon 1e-7). Initial weights: Glorot-uniform input and output weights,
orthogonal recurrent weights, zero biases except 1 for the forget gate. The forecast is the network's
output on the last 7 scaled values, mapped back to the series' range.

Every series gets its own generator, seeded from a stable hash of (seed, key, metric), so results do
not depend on how series are batched or partitioned. Many series are trained at once: weights carry a
leading series axis and each step is a batched matrix product.
"""

from __future__ import annotations

import hashlib

import numpy as np

UNITS = 50
WINDOW = 7
EPOCHS = 20
BATCH = 32
HOLDOUT = 0.2
LEARNING_RATE = 0.001
BETA1, BETA2, EPS = 0.9, 0.999, 1e-7
#: Few enough that the weights and states of all stay in a core's cache.
CHUNK = 8
SEED = 42


def series_seed(seed: int, key, metric) -> int:
    h = hashlib.blake2b(f"{seed}\x1f{key}\x1f{metric}".encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(h.digest(), "little")


def init_params(rng: np.random.Generator, units: int = UNITS, dtype=np.float32):
    """Initial weights. Gate blocks are stored as (input, forget, output, cell) so the three sigmoid
    gates are one contiguous block."""
    g = 4 * units
    lim_in = np.sqrt(6.0 / (1 + g))
    W = rng.uniform(-lim_in, lim_in, size=(1, g))
    a = rng.normal(size=(g, units))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    U = q.T
    b = np.zeros(g)
    b[units : 2 * units] = 1.0
    lim_out = np.sqrt(6.0 / (units + 1))
    Wd = rng.uniform(-lim_out, lim_out, size=(units, 1))
    bd = np.zeros(1)
    return [np.ascontiguousarray(x, dtype=dtype) for x in (W, U, b, Wd, bd)]


def workspace(B: int, N: int, L: int, H: int, dtype=np.float32):
    """Arrays that a forward and a backward pass fill; training uses the same ones in every step."""
    rows = np.zeros((L + 1, B, N, H + 2), dtype=dtype)
    rows[..., H + 1] = 1.0
    cells = np.zeros((L + 1, B, N, H), dtype=dtype)
    gates, bent = np.empty((L, 4, B, N, H), dtype=dtype), np.empty((L, B, N, H), dtype=dtype)
    return rows, cells, gates, bent, np.empty((4, B, N, H), dtype=dtype), np.empty((B, N, 4 * H), dtype=dtype)


def forward(params, X, space=None):
    """X: (B, N, L). params with a leading series axis. Returns output (B, N) and the cache.

    Each step's input row is the state before it, the value and a 1, so that one product gives all gates.
    """
    W, U, b, Wd, bd = params
    B, N, L = X.shape
    H = U.shape[1]
    space = space or workspace(B, N, L, H, U.dtype)
    rows, cells, gates, bent, _, z = space
    rows[:L, ..., H] = X.transpose(2, 0, 1)
    layer = np.concatenate([U, W, b[:, None]], axis=1)
    layer[..., : 3 * H] *= 0.5
    for t in range(L):
        np.matmul(rows[t], layer, out=z)
        for k in range(4):
            np.tanh(z[..., k * H : (k + 1) * H], out=gates[t, k])
        sigmoid = gates[t, :3]  # of x is (1 + tanh(x / 2)) / 2
        sigmoid *= 0.5
        sigmoid += 0.5
        i, f, o, g = gates[t]
        c = np.multiply(f, cells[t], out=cells[t + 1])
        c += np.multiply(i, g, out=bent[t])
        np.tanh(c, out=bent[t])
        np.multiply(o, bent[t], out=rows[t + 1, ..., :H])
    return (rows[L, ..., :H] @ Wd)[..., 0] + bd, space


def backward(params, X, cache, dout):
    """Gradients of sum(dout * output) with respect to every parameter (leading series axis)."""
    W, U, b, Wd, bd = params
    rows, cells, gates, bent, d, dz = cache
    B, N, L = X.shape
    H = U.shape[1]
    dWd = rows[L, ..., :H].transpose(0, 2, 1) @ dout[..., None]
    dbd = dout.sum(axis=1)[:, None]
    dh = dout[..., None] * np.swapaxes(Wd, 1, 2)
    dc = np.zeros_like(dh)
    part, dlayer = np.empty((2, B, H + 2, 4 * H), dtype=U.dtype)
    dlayer[:] = 0.0
    back = np.ascontiguousarray(np.swapaxes(U, 1, 2))
    tmp = np.empty_like(dh)
    for t in reversed(range(L)):
        i, f, o, g = gates[t]
        tc = bent[t]
        np.multiply(dh, o, out=dh)
        np.multiply(dh, tc, out=d[2])
        np.multiply(d[2], tc, out=tmp)
        dc += np.subtract(dh, tmp, out=tmp)
        np.multiply(dc, i, out=d[3])
        np.multiply(d[3], g, out=d[0])
        d[3] -= np.multiply(d[0], g, out=tmp)
        np.multiply(dc, f, out=dc)
        np.multiply(dc, cells[t], out=d[1])
        for k in range(3):
            np.multiply(d[k], np.subtract(1.0, gates[t, k], out=tmp), out=dz[..., k * H : (k + 1) * H])
        dz[..., 3 * H :] = d[3]
        dlayer += np.matmul(rows[t].transpose(0, 2, 1), dz, out=part)
        if t:
            np.matmul(dz, back, out=dh)
    return [dlayer[:, H : H + 1], dlayer[:, :H], dlayer[:, H + 1], dWd, dbd]


def _adam(p, g, a, v, lr, k1, k2):
    """One step of Adam in place: weights p, gradients g (overwritten), running means a of g and v of its square. Rates are per series."""
    lr, k1, k2 = (x.reshape((-1,) + (1,) * (p.ndim - 1)) for x in (lr, k1, k2))
    move = g - a
    move *= k1
    a += move
    g *= g
    g -= v
    g *= k2
    v += g
    np.sqrt(v, out=g)
    g += EPS
    np.divide(a, g, out=move)
    move *= lr
    p -= move


def _train_chunk(series, seeds):
    """series: list of scaled 1-D arrays (n >= WINDOW + 2). Returns scaled one-step predictions."""
    B = len(series)
    rngs = [np.random.default_rng(s) for s in seeds]
    params = [np.stack(p) for p in zip(*map(init_params, rngs))]
    dt = params[0].dtype
    m1 = [np.zeros_like(p) for p in params]
    m2 = [np.zeros_like(p) for p in params]
    ntrain = np.array([int(np.floor((len(z) - WINDOW) * (1.0 - HOLDOUT))) for z in series])
    samples = np.zeros((B, ntrain.max(), WINDOW + 1), dtype=dt)  # the label comes last
    for j, z in enumerate(series):
        samples[j, : ntrain[j]] = np.lib.stride_tricks.sliding_window_view(z, WINDOW + 1)[: ntrain[j]]
    order = np.tile(np.arange(ntrain.max()), (B, 1))
    several = np.flatnonzero(ntrain > BATCH)  # a single batch is the same in any order
    steps = np.zeros(B)
    starts = range(0, ntrain.max(), BATCH)
    spaces = [workspace(B, min(BATCH, ntrain.max() - start), WINDOW, UNITS, dt) for start in starts]
    for _ in range(EPOCHS):
        for j in several:
            order[j, : ntrain[j]] = rngs[j].permutation(ntrain[j])
        shuffled = np.take_along_axis(samples, order[..., None], axis=1) if len(several) else samples
        for start, space in zip(starts, spaces):
            batch = shuffled[:, start : start + BATCH]
            X, Y = batch[..., :WINDOW], batch[..., WINDOW]
            count = np.clip(ntrain - start, 0, BATCH)
            used = np.arange(batch.shape[1]) < count[:, None]
            active = count > 0
            out, cache = forward(params, X, space)
            dout = (2.0 * (out - Y) * used / np.maximum(count, 1)[:, None]).astype(dt)
            grads = backward(params, X, cache, dout)
            steps = steps + active
            t = np.maximum(steps, 1.0)
            lr = (LEARNING_RATE * np.sqrt(1 - BETA2**t) / (1 - BETA1**t) * active).astype(dt)
            k1 = np.where(active, 1 - BETA1, 0.0).astype(dt)
            k2 = np.where(active, 1 - BETA2, 0.0).astype(dt)
            for p, g, a, v in zip(params, grads, m1, m2):
                _adam(p, g, a, v, lr, k1, k2)
    last = np.stack([z[-WINDOW:] for z in series])[:, None, :].astype(dt)
    out, _ = forward(params, last)
    return out[:, 0]


def forecast_lstm(ys, ts=None, metric=None, keys=None, seed: int = SEED):
    out = np.full(len(ys), np.nan)
    todo = []
    for i, y in enumerate(ys):
        m = len(y) - WINDOW
        if m >= 1 and int(np.floor(m * (1.0 - HOLDOUT))) >= 1 and np.all(np.isfinite(y)):
            todo.append(i)
    todo.sort(key=lambda i: len(ys[i]))
    for s in range(0, len(todo), CHUNK):
        idx = todo[s : s + CHUNK]
        scaled, lo, rng_ = [], [], []
        for i in idx:
            y = ys[i]
            a, b = float(np.min(y)), float(np.max(y))
            r = b - a
            scaled.append((y - a) / r if r != 0 else np.zeros_like(y))
            lo.append(a)
            rng_.append(r if r != 0 else 1.0)
        seeds = [series_seed(seed, keys[i] if keys is not None else i, metric) for i in idx]
        with np.errstate(over="ignore", invalid="ignore"):
            z = _train_chunk(scaled, seeds)
        for j, i in enumerate(idx):
            v = lo[j] + z[j] * rng_[j]
            out[i] = v if np.isfinite(v) else np.nan
    return out
