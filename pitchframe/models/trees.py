"""Vectorised evaluation and path-dependent TreeSHAP for small tree ensembles.

A forest is the collected node table of a saved model (its size depends on
the model, not on the data).  Functions here run inside ``mapInPandas``
tasks on Arrow batches: every tree is walked once per batch with NumPy
arrays over the batch's rows.

TreeSHAP follows Lundberg, Erion and Lee, "Consistent Individualized
Feature Attribution for Tree Ensembles" (2018), Algorithm 2, with node cover
(training rows reaching a node) as the weights.  Instead of descending the
"hot" and "cold" child of each row, both children are descended for all
rows at once and each row's one-fraction says which child it takes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    weight: float
    feature: np.ndarray    # per node, -1 for leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def build_forest(rows) -> dict[str, list[Tree]]:
    """Group collected node rows (class_name, tree, tree_weight, node, ...) into trees."""
    by_tree: dict[tuple[str, int], list] = {}
    for r in rows:
        by_tree.setdefault((r["class_name"], int(r["tree"])), []).append(r)
    forest: dict[str, list[Tree]] = {}
    for (cls, tid), nodes in sorted(by_tree.items()):
        n = max(int(x["node"]) for x in nodes) + 1
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        val = np.zeros(n)
        cov = np.zeros(n)
        for x in nodes:
            i = int(x["node"])
            if not x["is_leaf"]:
                feat[i] = int(x["feature_index"])
                thr[i] = float(x["threshold"])
                left[i] = int(x["left"])
                right[i] = int(x["right"])
            val[i] = float(x["leaf_value"])
            cov[i] = float(x["cover"])
        forest.setdefault(cls, []).append(Tree(float(nodes[0]["tree_weight"]), feat, thr, left, right, val, cov))
    return forest


def tree_predict(t: Tree, X: np.ndarray) -> np.ndarray:
    """Leaf value of each row (x <= threshold goes left)."""
    node = np.zeros(X.shape[0], dtype=np.int64)
    while (internal := t.feature[node] >= 0).any():
        f = np.where(internal, t.feature[node], 0)
        go_left = X[np.arange(X.shape[0]), f] <= t.threshold[node]
        nxt = np.where(go_left, t.left[node], t.right[node])
        node = np.where(internal, nxt, node)
    return t.value[node]


def staged_margins(trees: list[Tree], X: np.ndarray) -> np.ndarray:
    """Margin after each round: array (rows, rounds)."""
    contrib = np.stack([t.weight * tree_predict(t, X) for t in trees], axis=1)
    return np.cumsum(contrib, axis=1)


def expected_value(t: Tree) -> float:
    leaves = t.feature < 0
    return float((t.value[leaves] * t.cover[leaves]).sum() / t.cover[0])


def _extend(path, pz, po, pi):
    ds, zs, os_, ws = path
    n_rows = po.shape[0]
    ll = len(ws)
    ds, zs, os_ = ds + [pi], zs + [pz], os_ + [po]
    ws = [w.copy() for w in ws] + [np.ones(n_rows) if ll == 0 else np.zeros(n_rows)]
    for i in range(ll - 1, -1, -1):
        ws[i + 1] = ws[i + 1] + po * ws[i] * (i + 1) / (ll + 1)
        ws[i] = pz * ws[i] * (ll - i) / (ll + 1)
    return ds, zs, os_, ws


def _unwind(path, i):
    ds, zs, os_, ws = path
    ll = len(ws) - 1
    n = ws[ll].copy()
    oi, zi = os_[i], zs[i]
    new_w = [w.copy() for w in ws[:ll]]
    nz = oi != 0
    safe_o = np.where(nz, oi, 1.0)
    for j in range(ll - 1, -1, -1):
        t = new_w[j]
        w_nz = n * (ll + 1) / ((j + 1) * safe_o)
        n_nz = t - w_nz * zi * (ll - j) / (ll + 1)
        w_z = t * (ll + 1) / (zi * (ll - j)) if zi != 0 else np.zeros_like(t)
        new_w[j] = np.where(nz, w_nz, w_z)
        n = np.where(nz, n_nz, n)
    ds2 = ds[:i] + ds[i + 1:]
    zs2 = zs[:i] + zs[i + 1:]
    os2 = os_[:i] + os_[i + 1:]
    return ds2, zs2, os2, new_w


def tree_shap(t: Tree, X: np.ndarray, n_features: int) -> np.ndarray:
    """SHAP values (rows, features) of one tree's output (weight not applied)."""
    n_rows = X.shape[0]
    phi = np.zeros((n_rows, n_features))

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi)
        if t.feature[j] < 0:
            ds, zs, os_, _ = path
            for i in range(1, len(ds)):
                w = np.sum(_unwind(path, i)[3], axis=0)
                phi[:, ds[i]] += w * (os_[i] - zs[i]) * t.value[j]
            return
        d = int(t.feature[j])
        goes_left = (X[:, d] <= t.threshold[j]).astype(float)
        iz, io = 1.0, np.ones(n_rows)
        ds = path[0]
        if d in ds[1:]:
            k = ds.index(d, 1)
            iz, io = path[1][k], path[2][k]
            path = _unwind(path, k)
        a, b = int(t.left[j]), int(t.right[j])
        recurse(a, path, iz * t.cover[a] / t.cover[j], io * goes_left, d)
        recurse(b, path, iz * t.cover[b] / t.cover[j], io * (1.0 - goes_left), d)

    recurse(0, ([], [], [], []), 1.0, np.ones(n_rows), -1)
    return phi


def forest_shap(trees: list[Tree], X: np.ndarray) -> tuple[np.ndarray, float]:
    """(SHAP values (rows, features), base value) of a weighted tree sum."""
    n_features = X.shape[1]
    phi = np.zeros((X.shape[0], n_features))
    base = 0.0
    for t in trees:
        phi += t.weight * tree_shap(t, X, n_features)
        base += t.weight * expected_value(t)
    return phi, base
