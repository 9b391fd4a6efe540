"""Cuckoo filters: sets of hashes that can also forget, two bytes for each entry."""

from __future__ import annotations

import numpy as np

from stocktake.llm.text_arrays import mix

SLOTS = 4
BUCKETS = 1 << 14
CAPACITY = int(0.8 * SLOTS * BUCKETS)
MOST_MOVES = 2000


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mark and the first bucket of each hash."""
    return ((hashes >> np.uint64(32)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (
        hashes % np.uint64(BUCKETS)).astype(np.int64)


def _other(marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ (mix(marks.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def empty_filter() -> np.ndarray:
    return np.zeros((BUCKETS, SLOTS), np.uint16)


def insert(table: np.ndarray, hashes: np.ndarray) -> None:
    """Add distinct hashes; raises OverflowError if they don't fit."""
    marks, buckets = _places(hashes)
    for move in range(MOST_MOVES):
        if not len(marks):
            return
        _, turn = np.unique(buckets, return_index=True)  # one mark a bucket at a time
        free = table[buckets[turn]] == 0
        slots = np.where(free.any(axis=1), free.argmax(axis=1), move % SLOTS)
        evicted = table[buckets[turn], slots]
        table[buckets[turn], slots] = marks[turn]
        marks[turn], buckets[turn] = evicted, _other(evicted, buckets[turn])
        waiting = marks != 0
        marks, buckets = marks[waiting], buckets[waiting]
    raise OverflowError("the filter is full")


def delete(table: np.ndarray, hashes: np.ndarray) -> None:
    """Take out hashes that were added before."""
    marks, buckets = _places(hashes)
    for mark, *both in zip(marks, buckets, _other(marks, buckets), strict=True):
        bucket = next(bucket for bucket in both if mark in table[bucket])
        table[bucket, np.argmax(table[bucket] == mark)] = 0


def contains(tables: np.ndarray, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in its shard's filter; a hash that was added always is."""
    marks, buckets = _places(hashes)
    return ((tables[shards, buckets] == marks[:, None])
            | (tables[shards, _other(marks, buckets)] == marks[:, None])).any(axis=1)
