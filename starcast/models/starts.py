"""First values for parameters that are set up inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd


def uniform_init(ids: np.ndarray, size: int, seed: int) -> np.ndarray:
    """``size`` numbers from 0 to 1 per id, which look random and are the same in every task."""
    offsets = np.random.default_rng(seed).integers(0, 2**64, size, dtype=np.uint64)
    entries = (pd.util.hash_array(ids)[:, None] + offsets).ravel()
    return pd.util.hash_array(entries).reshape(-1, size) / 2.0**64
