"""Suffix array and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next suffix in the text, and L-type otherwise. An LMS (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, one ascending and one descending
pass induce the order of the rest: popping a suffix from a priority queue pushes the suffix that starts one symbol
earlier. The LMS suffixes are sorted by naming (ranking) the LMS substrings and recursing on the reduced text of names.

The queues spill to disk. Each entry holds a suffix position and its longest common prefix (LCP) length with the
previous entry. LCP values are induced too, as one plus the minimum LCP between the two inducing suffixes. The output
is streamed, and texts and name arrays that do not fit in memory are memory-mapped.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import changes, run_offsets
from wardlake.llm.spill import BucketQueue, SpooledArray, SpillWorkspace

# A queue entry packs the suffix position into the high bits and the LCP into the low bits.
_LCP_BITS = 16
_UNKNOWN_LCP = 2**_LCP_BITS - 1
MAX_LCP = _UNKNOWN_LCP - 1

_SAMPLES_PER_PAGE = 32
_CELLS_PER_COMPARISON = 2048


class SuffixBatch(NamedTuple):
    """A batch of sorted suffixes. `common` holds the LCP of each suffix with the previous one in sort order."""

    positions: np.ndarray
    common: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[SuffixBatch]:
    """Yield all suffixes in descending order, with LCPs capped at `max_lcp`. Symbols must be below `alphabet_size`."""
    if not len(text):
        return
    level = _RecursionLevel(text, alphabet_size, workspace)
    lms_positions = level.find_valleys()
    names, num_distinct = level.name_stretches(lms_positions)
    if num_distinct < len(names):
        reduced_suffixes = sort_suffixes(
            names, num_distinct, (max_lcp + 1) // 2, workspace
        )
    else:
        reduced_suffixes = _sort_unique_symbol_suffixes(names, workspace)

    with BucketQueue(workspace) as seeds:
        for lms_indices, reduced_lcp in reduced_suffixes:
            positions = lms_positions[lms_indices]
            known_lcp = np.minimum(
                lms_positions[lms_indices + reduced_lcp] - positions, max_lcp
            )[1:]
            lcp = known_lcp + level.compare(
                positions[1:] + known_lcp,
                positions[:-1] + known_lcp,
                max_lcp - known_lcp,
            )
            level.push_reversed(seeds, positions, lcp)
        for suffixes, _ in level.induce_all(seeds, max_lcp):
            yield suffixes


def _sort_unique_symbol_suffixes(
    names: np.ndarray, workspace: SpillWorkspace
) -> Iterator[SuffixBatch]:
    """Yield the suffixes in descending order for the base case, where every symbol occurs exactly once."""
    order = workspace.zeros(len(names), np.int64)
    for block in workspace.blocks(len(names)):
        order[names[block]] = np.arange(block.start, block.stop)
    for block in workspace.blocks(len(names)):
        yield SuffixBatch(
            order[::-1][block], np.zeros(block.stop - block.start, np.int64)
        )


class _RecursionLevel:
    """Induced sorting of the text at one recursion level.

    The alphabet is partitioned into pages, which serve as queue priorities. A frequent symbol gets its own page and
    is streamed. Every other page covers a symbol range with about one block of suffixes and is sorted in memory.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace
    ) -> None:
        self._text, self._workspace = text, workspace
        num_pages = max(len(text) // workspace.block, isqrt(len(text)) // 64, 1)
        sample = np.sort(
            text[
                np.random.default_rng(0).integers(
                    len(text), size=num_pages * _SAMPLES_PER_PAGE
                )
            ]
        )
        splitters = sample[_SAMPLES_PER_PAGE // 2 :: _SAMPLES_PER_PAGE].astype(np.int64)
        self._bounds = np.unique(
            np.concatenate([[0, alphabet_size], splitters, splitters + 1])
        ).tolist()
        self._page_of = workspace.zeros(
            alphabet_size, np.min_scalar_type(len(self._bounds))
        )
        for page, (low, high) in enumerate(pairwise(self._bounds)):
            self._page_of[low:high] = page

    def find_valleys(self) -> np.ndarray:
        """Return the start positions of the LMS suffixes in text order."""
        text = self._text
        lms_positions = SpooledArray(self._workspace, np.int64)
        last_boundary = np.empty(0, np.int64)
        for block in self._workspace.blocks(len(text) - 1):
            boundaries = np.append(
                last_boundary,
                block.start + 1 + np.flatnonzero(text[block] != text[1:][block]),
            )
            is_descent = text[boundaries] < text[boundaries - 1]
            lms_positions.append(boundaries[:-1][is_descent[:-1] & ~is_descent[1:]])
            last_boundary = boundaries[-1:]
        return lms_positions.finish()

    def name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        text = self._text
        workspace = self._workspace
        dtype = np.min_scalar_type(len(lms_positions))
        names = workspace.zeros(len(lms_positions), dtype)
        index_lookup = workspace.zeros(len(text) // 2 + 1, dtype)
        num_distinct, last_lms = 0, np.empty(0, np.int64)
        with BucketQueue(workspace) as seeds:
            for block in workspace.blocks(len(lms_positions)):
                positions = lms_positions[block]
                index_lookup[positions >> 1] = np.arange(block.start, block.stop)
                self._push(
                    seeds, positions[_stable_argsort(text[positions])], _UNKNOWN_LCP
                )

            for (positions, _), is_s_type in self.induce_all(seeds, 0):
                s_positions = positions[is_s_type & (positions > 0)]
                sorted_lms = np.append(
                    last_lms, s_positions[text[s_positions - 1] > text[s_positions]]
                )
                index = index_lookup[sorted_lms >> 1].astype(np.int64)
                ends = np.where(
                    index + 1 < len(lms_positions),
                    lms_positions.take(index + 1, mode="clip"),
                    len(text),
                )
                lengths = ends - sorted_lms + 1
                is_new = changes(lengths)
                is_new[1:] |= (
                    self.compare(
                        sorted_lms[1:], sorted_lms[:-1], lengths[1:] * ~is_new[1:]
                    )
                    < lengths[1:]
                )
                names[index[len(last_lms) :]] = num_distinct + np.cumsum(
                    is_new[len(last_lms) :]
                )
                num_distinct, last_lms = (
                    num_distinct + int(is_new[len(last_lms) :].sum()),
                    sorted_lms[-1:],
                )

        for block in workspace.blocks(len(names)):
            names[block] = num_distinct - names[block]
        return names, num_distinct

    def compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, capped at `limit`."""
        text = self._text
        limit = np.minimum(limit, len(text) - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        pending = np.flatnonzero(limit > 0)
        offset = 0
        while len(pending):
            steps = (
                offset
                + np.arange(
                    max(1, offset // 4, min(64, _CELLS_PER_COMPARISON // len(pending)))
                )[:, None]
            )
            is_equal = text.take(left[pending] + steps, mode="clip") == text.take(
                right[pending] + steps, mode="clip"
            )
            match_lengths = (
                is_equal[0]
                if len(steps) == 1
                else np.logical_and.accumulate(is_equal).sum(axis=0)
            )
            lcp[pending] += match_lengths
            offset += len(steps)
            pending = pending[(match_lengths == len(steps)) & (limit[pending] > offset)]
        return np.minimum(lcp, limit)

    def push_reversed(
        self, queue: BucketQueue, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Prepend sorted suffixes in reverse for a pass in the opposite direction. `lcp` is per adjacent pair."""
        self._push(
            queue,
            positions[::-1],
            np.append(_UNKNOWN_LCP, lcp[::-1])[: len(positions)],
            front=True,
        )

    def induce_all(
        self, lms_queue: BucketQueue, max_lcp: int
    ) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
        """Yield all suffixes in descending order, each batch with a mask of its S-type suffixes."""
        with BucketQueue(self._workspace) as l_type_queue:
            for (positions, lcp), is_induced in self._induce(lms_queue, 1, max_lcp):
                self.push_reversed(
                    l_type_queue, positions[is_induced], lcp[is_induced][1:]
                )
            yield from self._induce(l_type_queue, -1, max_lcp)

    def _push(
        self,
        queue: BucketQueue,
        positions: np.ndarray,
        lcp: np.ndarray | int,
        front: bool = False,
    ) -> None:
        """Enqueue suffixes that are already grouped by their first symbol."""
        entries = positions << _LCP_BITS | lcp
        pages = self._page_of.take(self._text[positions])
        for start, end in pairwise(run_offsets(changes(pages)).tolist()):
            queue.push(int(pages[start]), entries[start:end], front)

    def _induce(
        self, seeds: BucketQueue, direction: int, max_lcp: int
    ) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
        """Run one ascending (1) or descending (-1) pass. Yield seed and induced suffixes, with a mask of the latter."""
        text, prev_position = self._text, len(self._text)
        with BucketQueue(self._workspace) as queue:
            if direction > 0:
                self._push(queue, np.array([len(text) - 1]), _UNKNOWN_LCP)
            for entries, is_induced, completed_page in self._pop_in_order(
                queue, seeds, direction
            ):
                positions, lcp = entries >> _LCP_BITS, entries & _UNKNOWN_LCP
                sources = self._sources(positions, is_induced, direction)
                symbols = text[positions[sources] - 1]
                if completed_page is not None:
                    in_other_page = self._page_of.take(symbols) != completed_page
                    sources, symbols = sources[in_other_page], symbols[in_other_page]
                order = _stable_argsort(symbols)
                sources, induced_lcp = sources[order], np.full(len(order), _UNKNOWN_LCP)

                if max_lcp:
                    unknown = np.flatnonzero(lcp == _UNKNOWN_LCP)
                    neighbours = np.where(
                        unknown, positions[unknown - 1], prev_position
                    )
                    lcp[unknown], prev_position = (
                        self.compare(positions[unknown], neighbours, max_lcp),
                        positions[-1],
                    )
                    repeats = np.flatnonzero(~changes(symbols[order]))
                    induced_lcp[repeats] = np.minimum(
                        _range_minimum(lcp, sources[repeats - 1] + 1, sources[repeats])
                        + 1,
                        max_lcp,
                    )
                self._push(queue, positions[sources] - 1, induced_lcp)
                yield SuffixBatch(positions, lcp), is_induced

    def _sources(
        self, positions: np.ndarray, is_induced: np.ndarray | bool, direction: int
    ) -> np.ndarray:
        """Return the indices of the suffixes that induce their predecessor in the text during this pass."""
        prev_symbols = self._text[positions - 1]
        symbols = self._text[positions]
        sorts_later = (
            prev_symbols > symbols if direction > 0 else prev_symbols < symbols
        )
        return np.flatnonzero(
            (sorts_later | is_induced & (prev_symbols == symbols)) & (positions > 0)
        )

    def _pop_in_order(
        self, queue: BucketQueue, seeds: BucketQueue, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Yield sorted `(entries, is_induced, page)` batches. `page` is set only for a page completed in memory."""
        for page in range(len(self._bounds) - 1)[::direction]:
            if self._bounds[page + 1] - self._bounds[page] == 1:
                for source in (queue, seeds):
                    while len(entries := source.pop(page, self._workspace.block)):
                        yield entries, np.full(len(entries), source is queue), None
            else:
                queued_entries = queue.pop(page)
                seed_entries = seeds.pop(page)
                if len(queued_entries) or len(seed_entries):
                    yield *self._order_page(
                        page, queued_entries, seed_entries, direction
                    ), page

    def _order_page(
        self, page: int, queued: np.ndarray, seeds: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a page's entries together with the chains of suffixes they induce within the same page.

        For each symbol, queued entries come first, then chained entries in the order of their parents, then seeds.
        Parent order is resolved by pointer doubling.
        """
        generations = [np.append(queued, seeds)]
        num_inputs = len(queued) + len(seeds)
        parents = [np.arange(num_inputs)]
        count = 0
        is_induced = np.arange(num_inputs) < len(queued)
        while len(generations[-1]):
            positions = generations[-1] >> _LCP_BITS
            sources = self._sources(positions, is_induced, direction)
            sources = sources[
                self._page_of.take(self._text[positions[sources] - 1]) == page
            ]
            generations.append((positions[sources] - 1) << _LCP_BITS | _UNKNOWN_LCP)
            parents.append(count + sources)
            count, is_induced = count + len(positions), True
        entries = np.concatenate(generations)
        ancestors = np.concatenate(parents)
        num_chained = count - num_inputs

        kinds = np.repeat(np.int8([0, 2, 1]), [len(queued), len(seeds), num_chained])
        insertion_order = np.where(
            kinds == 1, len(queued), np.arange(count) + (kinds == 2)
        )
        symbols = self._text[entries >> _LCP_BITS].astype(np.int64) - self._bounds[page]
        keys = (direction * symbols * (num_inputs + 1) + insertion_order) * (
            num_chained + 1
        )
        base_keys = keys[num_inputs:].copy()
        has_ties = num_chained > 1
        while has_ties:
            chained_keys = keys[num_inputs:]
            ancestor_keys = keys[ancestors[num_inputs:]]
            order = np.lexsort((ancestor_keys, chained_keys))
            is_new_key = changes(chained_keys[order]) | changes(ancestor_keys[order])
            keys[num_inputs + order] = base_keys[order] + np.cumsum(is_new_key)
            ancestors[num_inputs:], has_ties = (
                ancestors[ancestors[num_inputs:]],
                not is_new_key.all(),
            )

        order = np.argsort(keys, kind="stable")
        entries, kinds = entries[order], kinds[order]
        entries[changes(kinds)] |= _UNKNOWN_LCP
        return entries, kinds != 2


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort `symbols`. NumPy's own stable sort is fast only for short integers."""
    if symbols.itemsize <= 2:
        return np.argsort(symbols, kind="stable")
    index_bits = len(symbols).bit_length()
    return np.sort(symbols.astype(np.int64) << index_bits | np.arange(len(symbols))) & (
        2**index_bits - 1
    )


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over 16-bit values using a sparse table. Both bounds are inclusive."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
