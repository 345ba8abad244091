"""Rows of one key handed to numpy together, from sorted partitions and without one call for each key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by `keys`, in frames that never split a key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            held.append(batch)
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(last.sum())
        yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def run_bounds(frame: pd.DataFrame, keys: list[str], least: int = 2) -> list[tuple[int, int]]:
    """Start and stop of each key's rows, for keys with at least `least` rows."""
    if frame.empty:
        return []
    new = np.zeros(len(frame), bool)
    new[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(frame))
    long = stops - starts >= least
    return list(zip(starts[long].tolist(), stops[long].tolist()))
