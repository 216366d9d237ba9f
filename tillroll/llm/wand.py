"""Block-max WAND retrieval of all inverted index entries that meet a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. Blocks are
entry ID ranges shared by all posting lists, as in Dimopoulos, Nepomnyachiy and Suel, "A
Candidate Filtering Mechanism for Fast Top-K Query Processing on Modern CPUs", 2013. This allows
block maxima to be summed for a whole batch of queries before any cursor advances.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from tillroll.llm import arrays

BLOCK_ENTRIES = 4

_MAX_CELLS_PER_BATCH = 1 << 20
# Terms that occur in at least this fraction of blocks store their block maxima in a dense array.
_DENSITY_THRESHOLD = 1 / 8


class BlockMaxIndex:
    """An inverted index of (term, entry, weight) postings, all integers to keep bounds exact.

    Term IDs are contiguous and start at 0. A query is a set of terms, and an entry's score is the
    sum of its weights for those terms.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        terms, entries, weights = np.array(
            [terms[order], entries[order], weights[order]], np.int64
        )
        self._entries = memoryview(entries)
        self._weights = memoryview(weights)
        self._lists = arrays.lengths_to_offsets(np.bincount(terms))
        self._list_maxima = np.maximum.reduceat(weights, self._lists[:-1])

        blocks = entries // BLOCK_ENTRIES
        self._n_blocks = int(blocks.max()) + 1
        starts = np.flatnonzero(arrays.changes(terms) | arrays.changes(blocks))
        terms = terms[starts]
        blocks = blocks[starts]
        maxima = np.maximum.reduceat(weights, starts)
        is_dense = np.bincount(terms) >= max(4, _DENSITY_THRESHOLD * self._n_blocks)
        self._dense_rows = np.cumsum(is_dense) * is_dense
        dense_mask = is_dense[terms]
        self._dense_maxima = np.zeros((is_dense.sum() + 1, self._n_blocks))
        self._dense_maxima[self._dense_rows[terms[dense_mask]], blocks[dense_mask]] = (
            maxima[dense_mask]
        )
        self._sparse_lists = arrays.lengths_to_offsets(
            np.bincount(terms[~dense_mask], minlength=len(is_dense))
        )
        self._sparse_blocks = blocks[~dense_mask]
        self._sparse_maxima = maxima[~dense_mask]

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, entry, score) for every match scoring at least ``threshold``.

        ``offsets`` gives the boundaries of each query within ``terms``.
        """
        cells_per_query = np.diff(offsets) + self._n_blocks + len(self._dense_maxima)
        for batch in arrays.chunk_by_size(cells_per_query, _MAX_CELLS_PER_BATCH):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            is_live = (
                self._block_bounds(
                    terms[batch_offsets[0] : batch_offsets[-1]],
                    batch_offsets - batch_offsets[0],
                )
                >= threshold
            )
            for row in np.flatnonzero(is_live.any(axis=1)).tolist():
                live_blocks = np.flatnonzero(is_live[row]).tolist()
                for entry, score in self._walk(
                    terms[batch_offsets[row] : batch_offsets[row + 1]],
                    live_blocks,
                    threshold,
                ):
                    yield batch.start + row, entry, score

    def _block_bounds(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a score upper bound per query and block by summing the terms' block maxima."""
        query_ids = arrays.get_parent_indices(offsets)
        n_queries = len(offsets) - 1
        term_indicators = np.zeros((n_queries, len(self._dense_maxima)))
        term_indicators[query_ids, self._dense_rows[terms]] = 1
        starts = self._sparse_lists[terms]
        counts = self._sparse_lists[terms + 1] - starts
        positions = arrays.concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(query_ids * self._n_blocks, counts)
            + self._sparse_blocks[positions]
        )
        sparse_bounds = np.bincount(
            flat_indices, self._sparse_maxima[positions], n_queries * self._n_blocks
        )
        return term_indicators @ self._dense_maxima + sparse_bounds.reshape(
            n_queries, -1
        )

    def _walk(
        self, terms: np.ndarray, live_blocks: list[int], threshold: int
    ) -> Iterator[tuple[int, int]]:
        """Advance one cursor per term from pivot to pivot, scoring only within ``live_blocks``."""
        entries = self._entries
        cursor_fields = (
            self._lists[terms],
            self._lists[terms + 1],
            self._list_maxima[terms],
        )
        cursors = [
            (-1, *cursor)
            for cursor in zip(*(field.tolist() for field in cursor_fields))
        ]
        target = 0
        while (block_idx := bisect_left(live_blocks, target // BLOCK_ENTRIES)) < len(
            live_blocks
        ):
            target = max(target, live_blocks[block_idx] * BLOCK_ENTRIES)
            cursors = sorted(
                (entries[next_pos], next_pos, end, max_weight)
                for _, pos, end, max_weight in cursors
                if (next_pos := bisect_left(entries, target, pos, end)) < end
            )
            upper_bound = 0
            for pivot, _, _, max_weight in cursors:
                upper_bound += max_weight
                if upper_bound >= threshold:
                    break
            else:
                return
            if pivot == target:
                score = sum(
                    self._weights[pos] for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= threshold:
                    yield pivot, score
            target = max(pivot, target + 1)
