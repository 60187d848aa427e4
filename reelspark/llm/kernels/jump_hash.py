"""Jump consistent hashing (Lamping and Veach, 2014) over a batch of keys."""

import numpy as np

# The multiplier of the paper's linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, which is its last jump destination below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * np.uint64(LCG_MULTIPLIER) + np.uint64(1)
        next_shards = np.floor(
            (shards[active_indices] + 1.0)
            * (2.0**31 / ((states >> np.uint64(33)) + 1.0))
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards
