"""Small neural networks in NumPy: forward pass, hand-written gradients, Adam.

These run inside Spark tasks (see ``models.trainer``) on one partition's rows
at a time. Two networks are defined:

* ``MLP``: 12 -> 64 -> 128 -> 64 with ReLU and dropout after each hidden
  layer, then one linear head of 4 per output group (one group for point
  forecasts, one per quantile level).
* ``Encoder``: a linear 12 -> 64 embedding plus a sinusoidal position table,
  one post-norm encoder layer (single-head attention, feed-forward 256, ReLU,
  dropout, no mask) and a linear head of 4 on the last position. Layers after
  attention act position by position, so only the last position's query is
  needed; it attends to every position.

Parameters live in a dict of arrays with a fixed order so that they can be
flattened into one vector for averaging across tasks. Everything is computed in
the precision of the parameters and inputs.
"""

from __future__ import annotations

import math

import numpy as np

ADAM = {"lr": 1e-3, "beta1": 0.9, "beta2": 0.999, "eps": 1e-8}
LN_EPS = 1e-5


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in params])


def unflatten(vector: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for k, v in like.items():
        out[k] = vector[at:at + v.size].reshape(v.shape)
        at += v.size
    return out


def _linear_init(rng, fan_in: int, fan_out: int) -> tuple[np.ndarray, np.ndarray]:
    bound = 1.0 / math.sqrt(fan_in)
    return (rng.uniform(-bound, bound, (fan_in, fan_out)), rng.uniform(-bound, bound, fan_out))


def _dropout_mask(rng, a: np.ndarray, p: float):
    if rng is None or p <= 0:
        return None
    return np.divide(rng.random(a.shape) >= p, 1.0 - p, dtype=a.dtype)


# ---- losses -------------------------------------------------------------------
def masked_mse(pred: np.ndarray, y: np.ndarray, mask: np.ndarray) -> tuple[float, np.ndarray]:
    n = max(int(mask.sum()), 1)
    diff = np.where(mask, pred - np.nan_to_num(y), 0.0)
    return float((diff ** 2).sum() / n), 2.0 * diff / n


def masked_pinball(pred: np.ndarray, y: np.ndarray, mask: np.ndarray,
                   alphas: tuple[float, ...]) -> tuple[float, np.ndarray]:
    """Sum over levels of the mean pinball loss; ``pred`` holds one block of targets per level."""
    k = y.shape[1]
    n = max(int(mask.sum()), 1)
    total, grad = 0.0, np.zeros_like(pred)
    y0 = np.nan_to_num(y)
    for j, a in enumerate(alphas):
        p = pred[:, j * k:(j + 1) * k]
        d = np.where(mask, y0 - p, 0.0)
        total += float(np.maximum(a * d, (a - 1.0) * d).sum() / n)
        grad[:, j * k:(j + 1) * k] = np.where(mask, np.where(d > 0, -a, 1.0 - a), 0.0) / n
    return total, grad


# ---- MLP ----------------------------------------------------------------------
class MLP:
    def __init__(self, n_in: int = 12, hidden=(64, 128, 64), n_out: int = 4, dropout: float = 0.2):
        self.n_in, self.hidden, self.n_out, self.dropout = n_in, tuple(hidden), n_out, dropout

    def init(self, rng) -> dict[str, np.ndarray]:
        params, dims = {}, (self.n_in, *self.hidden)
        for i, (a, b) in enumerate(zip(dims[:-1], dims[1:])):
            params[f"W{i}"], params[f"b{i}"] = _linear_init(rng, a, b)
        params["Wo"], params["bo"] = _linear_init(rng, dims[-1], self.n_out)
        return params

    def forward(self, params, x, rng=None):
        cache, h = [], x
        for i in range(len(self.hidden)):
            z = h @ params[f"W{i}"] + params[f"b{i}"]
            a = np.maximum(z, 0.0)
            mask = _dropout_mask(rng, a, self.dropout)
            if mask is not None:
                a = a * mask
            cache.append((h, z, mask))
            h = a
        cache.append((h, None, None))
        return h @ params["Wo"] + params["bo"], cache

    def backward(self, params, cache, dout):
        grads = {}
        h_last = cache[-1][0]
        grads["Wo"], grads["bo"] = h_last.T @ dout, dout.sum(0)
        dh = dout @ params["Wo"].T
        for i in reversed(range(len(self.hidden))):
            h_in, z, mask = cache[i]
            if mask is not None:
                dh = dh * mask
            dz = dh * (z > 0)
            grads[f"W{i}"], grads[f"b{i}"] = h_in.T @ dz, dz.sum(0)
            dh = dz @ params[f"W{i}"].T
        return {k: grads[k] for k in params}


# ---- encoder --------------------------------------------------------------------
def positional_table(length: int, width: int, base: float = 10000.0) -> np.ndarray:
    """Sinusoidal position encoding, one row per position.

    Each pair of columns holds the sine and cosine of the position times one of
    ``width // 2`` frequencies, which fall geometrically from 1 towards 1/base.
    """
    frequencies = np.power(base, -np.arange(0, width - 1, 2) / width)
    phases = np.arange(length)[:, None] * frequencies
    waves = np.stack([np.sin(phases), np.cos(phases)], axis=2).reshape(length, -1)
    return np.pad(waves, ((0, 0), (0, width - waves.shape[1])))


def _layer_norm(x, gamma, beta):
    mu = x.mean(-1, keepdims=True)
    var = x.var(-1, keepdims=True)
    inv = 1.0 / np.sqrt(var + LN_EPS)
    xhat = (x - mu) * inv
    return gamma * xhat + beta, (xhat, inv)


def _layer_norm_back(dy, gamma, cache):
    xhat, inv = cache
    n = xhat.shape[-1]
    dxhat = dy * gamma
    dx = inv / n * (n * dxhat - dxhat.sum(-1, keepdims=True)
                    - xhat * (dxhat * xhat).sum(-1, keepdims=True))
    return dx, (dy * xhat).sum(0), dy.sum(0)


def _dot(s: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Product of each position's inputs with the sample's vector."""
    return np.matmul(s, vectors[:, :, None])[:, :, 0]


def _mix(weights: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Sum of a sample's inputs over its positions, weighted."""
    return np.matmul(weights[:, None, :], s)[:, 0]


class Encoder:
    def __init__(self, n_in: int = 12, seq_len: int = 24, d_model: int = 64, d_ff: int = 256,
                 n_out: int = 4, dropout: float = 0.2):
        self.n_in, self.seq_len, self.d, self.d_ff = n_in, seq_len, d_model, d_ff
        self.n_out, self.dropout = n_out, dropout
        self.pos = positional_table(seq_len, d_model)

    def init(self, rng) -> dict[str, np.ndarray]:
        d = self.d
        p = {}
        p["We"], p["be"] = _linear_init(rng, self.n_in, d)
        bound = math.sqrt(6.0 / (d + 3 * d))
        for name in ("q", "k", "v"):
            p[f"W{name}"] = rng.uniform(-bound, bound, (d, d))
            p[f"b{name}"] = np.zeros(d)
        p["Wa"], _ = _linear_init(rng, d, d)
        p["ba"] = np.zeros(d)
        p["g1"], p["t1"] = np.ones(d), np.zeros(d)
        p["W1"], p["b1"] = _linear_init(rng, d, self.d_ff)
        p["W2"], p["b2"] = _linear_init(rng, self.d_ff, d)
        p["g2"], p["t2"] = np.ones(d), np.zeros(d)
        p["Wo"], p["bo"] = _linear_init(rng, d, self.n_out)
        return p

    def forward(self, p, x, rng=None):
        """``x``: (batch, seq_len * n_in) rows of flattened sequences, oldest first."""
        b = x.shape[0]
        s = x.reshape(b, self.seq_len, self.n_in)
        place = self.pos.astype(x.dtype) + p["be"]  # the embedding is s @ We + place
        last = s[:, -1] @ p["We"] + place[-1]
        q = last @ p["Wq"] + p["bq"]
        # Keys and values are linear in the inputs, so the query and the weights move to the
        # inputs' side, and no key or value is built for each position.
        u = q @ p["Wk"].T
        scores = (_dot(s, u @ p["We"].T) + u @ place.T + (q @ p["bk"])[:, None]) / math.sqrt(self.d)
        scores = scores - scores.max(1, keepdims=True)
        att = np.exp(scores)
        att /= att.sum(1, keepdims=True)
        m_att = _dropout_mask(rng, att, self.dropout)
        att_d = att * m_att if m_att is not None else att
        seen = _mix(att_d, s)
        r = seen @ p["We"] + att_d @ place
        ctx = r @ p["Wv"] + att_d.sum(1)[:, None] * p["bv"]
        o = ctx @ p["Wa"] + p["ba"]
        m_o = _dropout_mask(rng, o, self.dropout)
        o_d = o * m_o if m_o is not None else o
        x1, ln1 = _layer_norm(last + o_d, p["g1"], p["t1"])
        z = x1 @ p["W1"] + p["b1"]
        h = np.maximum(z, 0.0)
        m_h = _dropout_mask(rng, h, self.dropout)
        h_d = h * m_h if m_h is not None else h
        f = h_d @ p["W2"] + p["b2"]
        m_f = _dropout_mask(rng, f, self.dropout)
        f_d = f * m_f if m_f is not None else f
        x2, ln2 = _layer_norm(x1 + f_d, p["g2"], p["t2"])
        out = x2 @ p["Wo"] + p["bo"]
        cache = dict(s=s, place=place, last=last, q=q, u=u, att=att, m_att=m_att, att_d=att_d, seen=seen, r=r,
                     ctx=ctx, m_o=m_o, x1=x1, ln1=ln1, z=z, m_h=m_h, h_d=h_d, m_f=m_f, x2=x2, ln2=ln2)
        return out, cache

    def backward(self, p, c, dout):
        g = {}
        g["Wo"], g["bo"] = c["x2"].T @ dout, dout.sum(0)
        dx2 = dout @ p["Wo"].T
        dr2, g["g2"], g["t2"] = _layer_norm_back(dx2, p["g2"], c["ln2"])
        dx1 = dr2.copy()
        df = dr2 * c["m_f"] if c["m_f"] is not None else dr2
        g["W2"], g["b2"] = c["h_d"].T @ df, df.sum(0)
        dh = df @ p["W2"].T
        if c["m_h"] is not None:
            dh = dh * c["m_h"]
        dz = dh * (c["z"] > 0)
        g["W1"], g["b1"] = c["x1"].T @ dz, dz.sum(0)
        dx1 += dz @ p["W1"].T
        dr1, g["g1"], g["t1"] = _layer_norm_back(dx1, p["g1"], c["ln1"])
        dlast = dr1.copy()
        do = dr1 * c["m_o"] if c["m_o"] is not None else dr1
        g["Wa"], g["ba"] = c["ctx"].T @ do, do.sum(0)
        dctx = do @ p["Wa"].T
        s, place, total = c["s"], c["place"], c["att_d"].sum(1)
        g["Wv"], g["bv"] = c["r"].T @ dctx, total @ dctx
        dr = dctx @ p["Wv"].T
        datt_d = _dot(s, dr @ p["We"].T) + dr @ place.T + (dctx @ p["bv"])[:, None]
        datt = datt_d * c["m_att"] if c["m_att"] is not None else datt_d
        att = c["att"]
        ds = att * (datt - (datt * att).sum(1, keepdims=True)) / math.sqrt(self.d)
        ds_total, ds_seen = ds.sum(1), _mix(ds, s)
        du = ds_seen @ p["We"] + ds @ place
        g["Wk"], g["bk"] = du.T @ c["q"], ds_total @ c["q"]
        dq = du @ p["Wk"] + ds_total[:, None] * p["bk"]
        g["Wq"], g["bq"] = c["last"].T @ dq, dq.sum(0)
        dlast += dq @ p["Wq"].T
        g["We"] = c["seen"].T @ dr + ds_seen.T @ c["u"] + s[:, -1].T @ dlast
        g["be"] = total @ dr + ds_total @ c["u"] + dlast.sum(0)
        return {k: g[k] for k in p}


def adam_step(theta, grad, m, v, t: int, lr: float = ADAM["lr"]):
    """One Adam update on flat vectors; returns new (theta, m, v)."""
    b1, b2, eps = ADAM["beta1"], ADAM["beta2"], ADAM["eps"]
    m = b1 * m + (1.0 - b1) * grad
    v = b2 * v + (1.0 - b2) * grad * grad
    mhat = m / (1.0 - b1 ** t)
    vhat = v / (1.0 - b2 ** t)
    return theta - lr * mhat / (np.sqrt(vhat) + eps), m, v


def make_network(kind: str, n_out: int, dropout: float = 0.2):
    if kind == "mlp":
        return MLP(n_out=n_out, dropout=dropout)
    if kind == "encoder":
        return Encoder(n_out=n_out, dropout=dropout)
    raise ValueError(f"unknown network {kind!r}")
