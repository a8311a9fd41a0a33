"""The repeat-rule fold that runs inside Spark tasks, on sorted Arrow batches.

Pure numpy and pandas: this module is shipped to the Python workers by
value, so executors need no copy of the package.

Per key, arrivals are taken in (arrival ms, seq) order.  The first is new
and sets expiry = its time + ttl; a later arrival is a duplicate while its
time < expiry (and leaves expiry alone), else it is new and moves expiry.
So every new arrival is the first one at or after the previous new one plus
ttl: a chain of jumps, found for a whole batch at once with ``searchsorted``.
The state of the key that spans a batch boundary is carried to the next
batch, so no group is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Columns the fold receives: identity, exact key parts and arrival times.
PASS = ["seq", "exchange", "ticker", "_price", "_volume", "_ts_us", "_at_us", "_ms"]
SAME_KEY = ["exchange", "ticker", "_price", "_volume", "_ts_us"]


class _Carry:
    """State of the last key of the previous batch."""

    def __init__(self, key: tuple, seq: int, expiry: np.ndarray):
        self.key, self.seq, self.expiry = key, seq, expiry


def fold(pdf: pd.DataFrame, carry: _Carry | None, ttls_ms: np.ndarray):
    """Mark new arrivals of one sorted batch for every ttl.

    Returns (rows kept, is_new[n, len(ttls)], new-key flags, next carry).
    """
    n = len(pdf)
    keys = [pdf[c].to_numpy() for c in SAME_KEY]
    seq = pdf["seq"].to_numpy(np.int64)
    ms = pdf["_ms"].to_numpy(np.int64)
    start = np.zeros(n, dtype=bool)
    for a in keys:
        start[1:] |= a[1:] != a[:-1]
    continues = carry is not None and all(keys[j][0] == carry.key[j] for j in range(len(keys)))
    start[0] = not continues
    # landed copies: same key and seq as the row before
    copy = np.zeros(n, dtype=bool)
    copy[1:] = ~start[1:] & (seq[1:] == seq[:-1])
    copy[0] = continues and seq[0] == carry.seq
    if copy.any():
        keep = ~copy
        pdf, start, seq, ms = pdf[keep], start[keep], seq[keep], ms[keep]
        keys = [a[keep] for a in keys]
        n = len(pdf)
    if n == 0:
        return pdf, np.zeros((0, len(ttls_ms)), dtype=bool), start, carry
    continues = not start[0]  # the carried key may have had nothing but copies left
    gid = np.cumsum(start) - (0 if start[0] else -1) - 1  # group index per row, from 0
    bounds = np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])
    n_groups = len(bounds)
    ends = np.r_[bounds[1:], n]
    gmin = ms[bounds]
    span = ms[ends - 1] - gmin
    is_new = np.zeros((n, len(ttls_ms)), dtype=bool)
    next_expiry = np.zeros(len(ttls_ms), dtype=np.int64)
    for j, ttl in enumerate(ttls_ms):
        if ttl <= 0:  # nothing ever expires later than it arrives: every arrival is new
            is_new[:, j] = True
            next_expiry[j] = ms[n - 1] + ttl
            continue
        base = np.r_[0, np.cumsum(span + ttl + 1)[:-1]]
        adj = ms - gmin[gid] + base[gid]
        nxt = np.searchsorted(adj, adj + ttl, side="left")
        frontier = bounds.copy()
        if continues:
            first_end = ends[0]
            i0 = np.searchsorted(ms[:first_end], carry.expiry[j], side="left")
            frontier = frontier[1:] if i0 >= first_end else np.r_[i0, frontier[1:]]
        col = is_new[:, j]
        while frontier.size:
            col[frontier] = True
            step = nxt[frontier]
            ok = step < n
            step = step[ok]
            frontier = step[gid[step] == gid[frontier[ok]]]
        last_group = n_groups - 1
        new_last = np.flatnonzero(col[bounds[last_group]:]) + bounds[last_group]
        if new_last.size:
            next_expiry[j] = ms[new_last[-1]] + ttl
        elif continues and last_group == 0:
            next_expiry[j] = carry.expiry[j]
        else:
            next_expiry[j] = np.iinfo(np.int64).min
    new_carry = _Carry(tuple(a[n - 1] for a in keys), int(seq[n - 1]), next_expiry)
    return pdf, is_new, start, new_carry


def flag_new(ttl_ms: int):
    ttls = np.array([ttl_ms], dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            kept, is_new, _, carry = fold(pdf, carry, ttls)
            out = kept[PASS].copy()
            out["is_new"] = is_new[:, 0]
            yield out

    return run


def count_new(ttls_ms: Sequence[int]):
    ttls = np.array(list(ttls_ms), dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        arrivals, keys = 0, 0
        new_rows = np.zeros(len(ttls), dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            kept, is_new, start, carry = fold(pdf, carry, ttls)
            arrivals += len(kept)
            keys += int(start.sum())
            new_rows += is_new.sum(axis=0)
        yield pd.DataFrame(
            {
                "ttl_ms": ttls,
                "arrivals": np.full(len(ttls), arrivals, dtype=np.int64),
                "new_rows": new_rows,
                "distinct_keys": np.full(len(ttls), keys, dtype=np.int64),
            }
        )

    return run


# --- hot keys: one key's arrivals split over many range partitions ----------
#
# A hot key's distinct arrival times are range-partitioned, so one key spans
# several partitions.  Only the first key of a partition may continue from the
# partition before, with an unknown expiry.  That expiry is at most the first
# time + ttl, so the true first new arrival is one of the arrivals before that
# point or the first one at or after it.  The chains from all those candidates
# are followed together; where they all meet (node c), c is new whatever the
# entry, and everything after it is decided locally.  Only the arrivals before
# c (the "head") wait for the stitch, which folds heads in key order with the
# expiry each earlier partition left (its "marker").

NODE = ["exchange", "ticker", "_price", "_volume", "_ts_us", "_ms", "_first_seq"]


def _groups(pdf: pd.DataFrame):
    keys = [pdf[c].to_numpy() for c in SAME_KEY]
    n = len(pdf)
    start = np.zeros(n, dtype=bool)
    start[0] = True
    for a in keys:
        start[1:] |= a[1:] != a[:-1]
    bounds = np.flatnonzero(start)
    gid = np.cumsum(start) - 1
    ends = np.r_[bounds[1:], n]
    return keys, gid, bounds, ends


def _next_within(ms: np.ndarray, gid: np.ndarray, bounds: np.ndarray, ends: np.ndarray, ttl: int) -> np.ndarray:
    """Per arrival, the index of the first arrival of its key at or after its time + ttl (n if none)."""
    n = len(ms)
    gmin = ms[bounds]
    span = ms[ends - 1] - gmin
    base = np.r_[0, np.cumsum(span + ttl + 1)[:-1]]
    adj = ms - gmin[gid] + base[gid]
    nxt = np.searchsorted(adj, adj + ttl, side="left")
    nxt[nxt >= ends[gid]] = n
    return nxt


def _follow(is_new: np.ndarray, nxt: np.ndarray, frontier: np.ndarray) -> None:
    n = len(nxt)
    while frontier.size:
        is_new[frontier] = True
        frontier = nxt[frontier]
        frontier = frontier[frontier < n]


def _meeting_point(ms: np.ndarray, nxt: np.ndarray, end: int, ttl: int) -> int | None:
    """Where the chains from every possible entry of the first key meet, or None."""
    n = len(ms)
    heads = np.flatnonzero(ms[:end] < ms[0] + ttl)
    if nxt[0] < n:
        heads = np.r_[heads, nxt[0]]
    else:
        return None
    visited = np.zeros(n, dtype=bool)
    visited[heads] = True
    while heads.size > 1:
        step = nxt[heads]
        if (step >= n).any():
            return None
        step = np.unique(step)
        step = step[~visited[step]]
        visited[step] = True
        heads = step
    return int(heads[0])


def local_chains(ttl_ms: int):
    """Mark each distinct arrival (sorted by key and time) new, or as part of the head."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        ms = pdf["_ms"].to_numpy(np.int64)
        n = len(ms)
        keys, gid, bounds, ends = _groups(pdf)
        nxt = _next_within(ms, gid, bounds, ends, ttl_ms)
        is_new = np.zeros(n, dtype=bool)
        head = np.zeros(n, dtype=bool)
        c = _meeting_point(ms, nxt, int(ends[0]), ttl_ms)
        if c is None:
            head[: ends[0]] = True
            starts = bounds[1:]
        else:
            head[:c] = True
            starts = np.r_[c, bounds[1:]]
        _follow(is_new, nxt, starts)
        out = pdf[NODE].copy()
        out["_kind"] = np.zeros(n, dtype=np.int32)
        out["_head"] = head
        out["_new"] = is_new & ~head
        last = len(bounds) - 1
        if last > 0 or c is not None:
            lo = int(bounds[last])
            exit_at = lo + int(np.flatnonzero(is_new[lo:])[-1])
            marker = out.iloc[[exit_at]].copy()
            marker["_kind"] = 1
            marker["_head"] = False
            marker["_new"] = False
            out = pd.concat([out, marker], ignore_index=True)
        yield out

    return run


def stitch_heads(ttl_ms: int):
    """Fold head arrivals in (key, time) order, restarting the expiry at each marker.

    Heads and markers split each batch into runs with one known starting
    expiry (none at a new key, the carried one at the batch start, a
    marker's time + ttl after a marker); each run is folded by the same
    jumps as ``fold``.
    """
    never = np.iinfo(np.int64).min

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry_expiry = None, never
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys, _, key_bounds, _ = _groups(pdf)
            kind = pdf["_kind"].to_numpy()
            ms = pdf["_ms"].to_numpy(np.int64)
            n = len(pdf)
            key_start = np.zeros(n, dtype=bool)
            key_start[key_bounds] = True
            continues = carry_key is not None and all(keys[j][0] == carry_key[j] for j in range(len(keys)))
            # expiry in force before each row, where it is known from outside the run
            after_marker = np.r_[False, kind[:-1] == 1]
            run_start = (key_start | after_marker) & (kind == 0)
            run_start[0] = kind[0] == 0
            expiry_before = np.full(n, never, dtype=np.int64)
            prev_ms = np.r_[0, ms[:-1]]
            expiry_before[after_marker] = prev_ms[after_marker] + ttl_ms
            expiry_before[key_start] = never
            if continues and kind[0] == 0:
                expiry_before[0] = carry_expiry
            rows = np.flatnonzero(kind == 0)
            new = np.zeros(n, dtype=bool)
            if rows.size:
                hms = ms[rows]
                starts = run_start[rows]
                starts[0] = True
                for a in keys:
                    col = a[rows]
                    starts[1:] |= col[1:] != col[:-1]
                # a marker between two heads of one key also ends a run
                between = np.r_[False, (rows[1:] - rows[:-1]) > 1]
                starts |= between
                bounds = np.flatnonzero(starts)
                gid = np.cumsum(starts) - 1
                ends = np.r_[bounds[1:], len(rows)]
                nxt = _next_within(hms, gid, bounds, ends, ttl_ms)
                entry_expiry = expiry_before[rows[bounds]]
                entries = np.empty(len(bounds), dtype=np.int64)
                for g in range(len(bounds)):
                    lo, hi = int(bounds[g]), int(ends[g])
                    entries[g] = lo + np.searchsorted(hms[lo:hi], entry_expiry[g], side="left")
                frontier = entries[entries < ends]
                hnew = np.zeros(len(rows), dtype=bool)
                _follow(hnew, nxt, frontier)
                new[rows] = hnew
            # state after the batch
            carry_key = tuple(a[n - 1] for a in keys)
            last_key_lo = int(key_bounds[-1])
            tail = np.arange(last_key_lo, n)
            markers = tail[kind[tail] == 1]
            lo = last_key_lo
            if markers.size:
                lo = int(markers[-1]) + 1
            got = np.flatnonzero(new[lo:])
            if got.size:
                carry_expiry = ms[lo + got[-1]] + ttl_ms
            elif markers.size:
                carry_expiry = ms[markers[-1]] + ttl_ms
            elif last_key_lo == 0 and continues:
                pass
            else:
                carry_expiry = never
            out = pdf[NODE][kind == 0].copy()
            out["_new"] = new[kind == 0]
            yield out

    return run
