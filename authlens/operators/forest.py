"""Isolation Forest scores for many small series at once.

Implements the algorithm of Liu, Ting and Zhou, "Isolation Forest" (ICDM
2008) with the usual defaults: each tree draws ``m = min(256, n)`` rows
without replacement and grows to depth ``ceil(log2(m))``; a node splits a
random non-constant feature at a uniform point between its extremes; the path
length of a row is its leaf depth plus ``c(leaf size)``; the score is
``2 ** (-mean path / c(m))``.

Random draws come from a counter-based generator keyed by (seed, tree, node)
and, for row sampling, by the row's rank in bucket order. The scores of a
series therefore depend only on its own rows, never on row order,
partitioning or which other series share a batch. That lets one NumPy pass
grow the forests of thousands of series together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

EULER_GAMMA = 0.5772156649

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)
_TREE = np.uint64(0xD1B54A32D192ED03)
_NODE = np.uint64(0xABC98388FB8FAC03)
_STREAM = np.uint64(0x8CB92BA72F3D8DD7)


def average_path(k) -> np.ndarray:
    """c(k): mean path length of an unsuccessful search in a binary search tree of k rows."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


def _uniform(seed: int, tree: np.ndarray, node: np.ndarray, stream: int) -> np.ndarray:
    """Uniform [0, 1) draws, a pure function of (seed, tree, node, stream) (splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        z = (np.uint64(seed) * _M1 + tree.astype(np.uint64) * _TREE
             + node.astype(np.uint64) * _NODE + np.uint64(stream) * _STREAM)
        z = z + _M1
        z = (z ^ (z >> np.uint64(30))) * _M2
        z = (z ^ (z >> np.uint64(27))) * _M3
        z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


def _grow(X: np.ndarray, row: np.ndarray, g: np.ndarray, t: np.ndarray, limits: np.ndarray,
          trees: int, seed: int, n_rows: int, probe=None) -> np.ndarray:
    """Grow the trees level by level and return summed path lengths per row.

    ``row``, ``g``, ``t`` list the training rows of every (group, tree),
    ordered by (group, tree). Rows stay ordered by node at every level: a
    split is a stable partition inside each node's run, and the children's
    keys and sizes follow from the split, so no level sorts or scans keys.
    With ``probe`` = (row, g, t) the path lengths of those rows are returned
    instead, each routed through the splits grown on the training rows.
    """
    node_space = np.int64(1) << np.int64(int(limits.max()) + 1)
    n_feat = X.shape[1]
    columns = [np.ascontiguousarray(X[:, k]) for k in range(n_feat)]
    flat = np.concatenate(columns)
    point_key = (g * trees + t) * node_space + 1
    first = np.empty(len(point_key), dtype=bool)
    first[0] = True
    first[1:] = point_key[1:] != point_key[:-1]
    starts = np.flatnonzero(first)
    seg_key = point_key[starts]
    cnt = np.diff(np.append(starts, len(point_key)))
    path = np.zeros(n_rows)
    if probe is not None:
        p_row, p_g, p_t = probe
        p_key = (p_g * trees + p_t) * node_space + 1
    depth = 0
    while len(row):
        seg_node = seg_key % node_space
        seg_t = (seg_key // node_space) % trees
        seg_g = seg_key // node_space // trees
        seg_ix = np.arange(len(seg_key))
        seg = np.repeat(seg_ix, cnt)
        # A split is possible with two rows or more, below the depth limit. Its feature is
        # drawn uniformly among the features that vary in the node: features are tried in a
        # random order until one varies, so extremes are computed for that feature only.
        open_ = (cnt >= 2) & (depth < limits[seg_g])
        feature = np.zeros(len(seg_key), dtype=np.int64)
        a = np.zeros(len(seg_key))
        b = np.zeros(len(seg_key))
        found = np.zeros(len(seg_key), dtype=bool)
        untried = np.ones((len(seg_key), n_feat), dtype=bool)
        pending = open_.copy()
        for attempt in range(n_feat):
            if not pending.any():
                break
            idx = np.flatnonzero(pending)
            left_over = untried[idx]
            u = _uniform(seed, seg_t[idx], seg_node[idx], attempt)
            k = left_over.sum(axis=1)
            j = np.minimum((u * k).astype(np.int64), k - 1)
            pick = np.argmax(left_over & ((np.cumsum(left_over, axis=1) - 1) == j[:, None]), axis=1)
            members = pending[seg]
            sub_cnt = cnt[idx]
            sub_starts = np.cumsum(sub_cnt) - sub_cnt
            chosen = np.repeat(pick, sub_cnt)
            v = flat[chosen * n_rows + row[members]]
            lo = np.minimum.reduceat(v, sub_starts)
            hi = np.maximum.reduceat(v, sub_starts)
            varies = hi > lo
            done_idx = idx[varies]
            feature[done_idx], a[done_idx], b[done_idx] = pick[varies], lo[varies], hi[varies]
            found[done_idx] = True
            pending[done_idx] = False
            untried[idx[~varies], pick[~varies]] = False
        leaf = ~found
        u_cut = _uniform(seed, seg_t, seg_node, n_feat)
        cut = a + u_cut * (b - a)
        finish = depth + average_path(cnt)

        if probe is not None and len(p_row):
            at = np.searchsorted(seg_key, p_key)
            done = leaf[at]
            path += np.bincount(p_row[done], weights=finish[at[done]], minlength=n_rows)
            go = ~done
            p_row, p_key, at = p_row[go], p_key[go], at[go]
            p_right = flat[feature[at] * n_rows + p_row] > cut[at]
            p_key = p_key + (p_key % node_space) + p_right

        done = leaf[seg]
        if probe is None and done.any():
            path += np.bincount(row[done], weights=finish[seg[done]], minlength=n_rows)
        keep = ~done
        row, seg = row[keep], seg[keep]
        if not len(row):
            break
        right = flat[feature[seg] * n_rows + row] > cut[seg]
        # Stable partition of each split node's run into its left then right child.
        split = ~leaf
        run_len = cnt[split]
        run_start = np.cumsum(run_len) - run_len
        run_of = np.repeat(np.arange(len(run_len)), run_len)
        left = (~right).astype(np.int64)
        lefts_before = np.cumsum(left) - left
        n_left = np.add.reduceat(left, run_start)
        start_of = run_start[run_of]
        rank_left = lefts_before - lefts_before[run_start][run_of]
        target = np.where(right, start_of + n_left[run_of] + (np.arange(len(row)) - start_of - rank_left),
                          start_of + rank_left)
        perm = np.empty(len(row), dtype=np.int64)
        perm[target] = np.arange(len(row))
        row = row[perm]
        # Children of each split node, in order: left (2 * node), then right (2 * node + 1).
        parent = seg_key[split]
        child_key = np.column_stack([parent + parent % node_space, parent + parent % node_space + 1]).ravel()
        child_cnt = np.column_stack([n_left, run_len - n_left]).ravel()
        seg_key, cnt = child_key, child_cnt
        depth += 1
    return path


def forest_scores(group: np.ndarray, X: np.ndarray, trees: int = 100, seed: int = 42,
                  min_rows: int = 10, max_samples: int = 256) -> np.ndarray:
    """Scores of every row, a separate forest per group.

    ``group`` holds group numbers with the rows of a group adjacent and in
    bucket order; ``X`` is the (rows, features) matrix with finite values.
    Groups with fewer than ``min_rows`` rows score 0.0.
    """
    X = np.asarray(X, dtype=np.float64)
    n_rows = X.shape[0]
    scores = np.zeros(n_rows)
    if n_rows == 0:
        return scores
    _, starts, sizes = np.unique(group, return_index=True, return_counts=True)
    keep = sizes >= max(min_rows, 2)
    starts, sizes = starts[keep], sizes[keep]
    if len(sizes) == 0:
        return scores

    small = sizes <= max_samples
    if small.any():
        st, sz = starts[small], sizes[small]
        n_groups = len(sz)
        limits = np.ceil(np.log2(np.maximum(sz, 2))).astype(np.int64)
        # Training rows ordered by (group, tree): each group's rows, once per tree.
        per_gt = np.repeat(sz, trees)
        g = np.repeat(np.repeat(np.arange(n_groups), trees), per_gt)
        t = np.repeat(np.tile(np.arange(trees), n_groups), per_gt)
        base = np.repeat(np.repeat(st, trees), per_gt)
        offs = np.arange(len(g)) - np.repeat(np.cumsum(per_gt) - per_gt, per_gt)
        row = base + offs
        path = _grow(X, row, g, t, limits, trees, seed, n_rows)
        c_m = average_path(sz)
        for s0, z, c in zip(st, sz, c_m):
            scores[s0:s0 + z] = np.power(2.0, -(path[s0:s0 + z] / trees) / c)

    for s0, z in zip(starts[~small], sizes[~small]):
        # Larger series: each tree trains on max_samples rows drawn by rank.
        t_idx = np.repeat(np.arange(trees), z)
        r_idx = np.tile(np.arange(z), trees)
        draw = _uniform(seed, t_idx, r_idx, 2).reshape(trees, z)
        pick = np.sort(np.argsort(draw, axis=1, kind="stable")[:, :max_samples], axis=1)
        row = (s0 + pick).ravel()
        t = np.repeat(np.arange(trees), max_samples)
        g = np.zeros(len(row), dtype=np.int64)
        limits = np.array([int(np.ceil(np.log2(max_samples)))], dtype=np.int64)
        probe_row = np.tile(np.arange(s0, s0 + z), trees)
        probe = (probe_row, np.zeros(len(probe_row), dtype=np.int64), np.repeat(np.arange(trees), z))
        path = _grow(X, row, g, t, limits, trees, seed, n_rows, probe=probe)
        scores[s0:s0 + z] = np.power(2.0, -(path[s0:s0 + z] / trees) / average_path([max_samples])[0])
    return scores


def score_frames(batches: Iterator[pd.DataFrame], keys: Sequence[str], features: Sequence[str],
                 trees: int, seed: int, min_rows: int, max_samples: int) -> Iterator[pd.DataFrame]:
    """Score a stream of pandas batches sorted by (keys, bucket).

    A series may continue into the next batch, so the last series of each
    batch is held back and scored with the rest of its rows.
    """
    keys = list(keys)
    pending = None

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        if keys:
            gid = frame.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        else:
            gid = np.zeros(len(frame), dtype=np.int64)
        X = frame[list(features)].to_numpy(dtype=np.float64)
        out = frame.copy()
        out["anom_score"] = forest_scores(gid, X, trees, seed, min_rows, max_samples)
        return out

    for frame in batches:
        if pending is not None:
            frame = pd.concat([pending, frame], ignore_index=True)
            pending = None
        if frame.empty:
            continue
        if keys:
            gid = frame.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            last = gid == gid[-1]
        else:
            last = np.ones(len(frame), dtype=bool)
        pending = frame[last].reset_index(drop=True)
        if (~last).any():
            yield run(frame[~last].reset_index(drop=True))
    if pending is not None and len(pending):
        yield run(pending)
