"""Wu-Manber multi-pattern matching (1994) over sequences of word IDs.

The input is split into lanes that are scanned in lockstep, so each search step is one vectorised operation.
"""

import numpy as np

_BLOCK_WORDS = 2
_LANE_WORDS = 128
_SLOTS_PER_BLOCK = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The patterns, their keys in ascending order, the pattern index for each key, and the shift table.
Tables = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def build_tables(patterns: np.ndarray) -> Tables:
    """Build the search tables from a matrix of distinct, equal-length patterns, one per row.

    The shift table maps the block of words at a cursor to the minimum distance to a possible pattern end.
    Each key packs the hash of a pattern's suffix block (its bucket) followed by the hash of its prefix block.
    """
    num_patterns, pattern_length = patterns.shape
    block_size = min(_BLOCK_WORDS, pattern_length)
    words = patterns.ravel()
    starts = np.arange(num_patterns) * pattern_length
    max_shift = pattern_length - block_size + 1
    shifts = np.full(
        _SLOTS_PER_BLOCK * (num_patterns + pattern_length) + 1,
        max_shift,
        np.min_scalar_type(max_shift),
    )
    for offset in range(max_shift):
        shifts[_block_hashes(words, starts + offset, block_size) % len(shifts)] = (
            max_shift - 1 - offset
        )
    keys = _suffix_prefix_keys(words, starts, pattern_length)
    order = np.argsort(keys)
    return patterns, keys[order], order, shifts


def search(words: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match in ``words``, including overlapping matches."""
    patterns, keys, pattern_ids, shifts = tables
    pattern_length = patterns.shape[1]
    starts = _find_candidate_starts(words, shifts, pattern_length)
    probe_keys = _suffix_prefix_keys(words, starts, pattern_length)
    slots = np.searchsorted(keys, probe_keys)
    bucket_ends = np.searchsorted(keys, probe_keys, "right")
    matched_ids = np.full(len(starts), -1)
    while len(pending := np.flatnonzero((slots < bucket_ends) & (matched_ids < 0))):
        candidate_ids = pattern_ids[slots[pending]]
        is_match = (
            words[starts[pending, None] + np.arange(pattern_length)]
            == patterns[candidate_ids]
        ).all(axis=1)
        matched_ids[pending[is_match]] = candidate_ids[is_match]
        slots += 1
    return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]


def _block_hashes(words: np.ndarray, starts: np.ndarray, block_size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(block_size):
        hashes = (hashes + words[starts + offset]) * _HASH_MULTIPLIER
    return hashes >> 32


def _suffix_prefix_keys(
    words: np.ndarray, starts: np.ndarray, pattern_length: int
) -> np.ndarray:
    block_size = min(_BLOCK_WORDS, pattern_length)
    return _block_hashes(
        words, starts + pattern_length - block_size, block_size
    ) << 32 | _block_hashes(words, starts, block_size)


def _find_candidate_starts(
    words: np.ndarray, shifts: np.ndarray, pattern_length: int
) -> np.ndarray:
    """Scan ``words`` using the shift table and return the visited start offsets whose shift is zero."""
    block_size = min(_BLOCK_WORDS, pattern_length)
    end = len(words) - pattern_length + 1
    cursors = np.arange(0, end, _LANE_WORDS)
    lane_ends = np.minimum(cursors + _LANE_WORDS, end)
    candidates = [cursors[:0]]
    while len(cursors):
        shift = shifts[
            _block_hashes(words, cursors + pattern_length - block_size, block_size)
            % len(shifts)
        ]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)
