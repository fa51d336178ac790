"""Depth-limited radix sort of all suffixes, in two stages: partition the suffixes, then sort each partition.

Only the first ``window`` bytes of a suffix are compared. Its leading digit is its *anchor* (minimizer), the minimum
hash of the short substrings in that window, so equal windows go to the same task. Adjacent windows usually share an
anchor and are shuffled together as one *run* of text, which costs a few bytes per suffix instead of a whole window.
Each task then sorts its suffixes in most-significant-digit passes, eight bytes at a time. Suffixes still tied at the
end of the window are exactly the duplicate windows: hashes determine partitioning, but only bytes determine equality.

Both stages consume and produce rows of ``SPAN_SCHEMA``. A row with ``bytes`` is text that has yet to be sorted, and
one without is a span known to duplicate earlier text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from tallyflow.llm.batches import (
    Batches,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    iter_rows,
    splitmix64_mix,
    split_batches,
)

# ``periodic`` flags a run whose anchor may occur in it more than once. In any other run, all windows are distinct.
SPAN_SCHEMA = "anchor long, doc long, variant long, start int, end int, periodic boolean, bytes binary"

_COLUMNS = [column.split()[0] for column in SPAN_SCHEMA.split(", ")]
_DIGIT_BYTES = 8
_BLOCK_BYTES = 2**15
_SORTED_BYTES = 2**20
_BLOCKS_PER_BATCH = 256
# Exclusive upper bound on hashes, added as a penalty to the hashes of frequent substrings.
_FREQUENT_HASH_PENALTY = 2**62


@dataclass(frozen=True)
class RunPartitioner:
    """Split texts into runs. Anchors are divided into ``shares`` equal buckets; only bucket ``share`` is emitted."""

    window: int
    anchor_bytes: int
    common: Sequence[int] = ()
    """Hashes from ``find_frequent_hashes``, used as anchors only for windows with no other candidate."""
    share: int = 0
    shares: int = 1

    def __call__(self, texts: Batches) -> Iterator[Sequence]:
        """Emit runs, deduplicating them map-side so that heavily duplicated text shrinks before the shuffle."""
        # Substrings that collide with a frequent one in this table are also penalized, which is harmless.
        is_frequent = np.zeros(16 << len(self.common).bit_length(), dtype=bool)
        is_frequent[
            np.asarray(self.common, dtype=np.int64) & (len(is_frequent) - 1)
        ] = True
        runs = (
            self._runs(block, is_frequent) for block in self._blocks(iter_rows(texts))
        )
        while run_batches := list(islice(runs, _BLOCKS_PER_BATCH)):
            unique_runs, duplicate_spans = _deduplicate_runs(
                pa.concat_batches(run_batches)
            )
            yield from (unique_runs.columns, duplicate_spans)

    def _blocks(self, texts: Iterable[tuple]) -> Iterator[list[tuple]]:
        """Yield blocks of text chunks that fit in the CPU cache. Every window falls in exactly one chunk."""
        block, size = [], 0
        for doc, variant, start, text in texts:
            for offset in range(0, len(text) - self.window + 1, _BLOCK_BYTES):
                block.append(
                    (
                        doc,
                        variant,
                        start + offset,
                        text[offset : offset + _BLOCK_BYTES + self.window - 1],
                    )
                )
                size += len(block[-1][-1])
                if size >= _BLOCK_BYTES:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def _runs(self, block: list[tuple], is_frequent: np.ndarray) -> pa.RecordBatch:
        docs, variants, starts, texts = zip(*block)
        data = b" ".join(texts)
        bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        hashes = _window_hashes(data, self.anchor_bytes)
        hashes[
            np.flatnonzero(is_frequent.take(hashes & (len(is_frequent) - 1)))
        ] += _FREQUENT_HASH_PENALTY
        anchors = _sliding_minimum(hashes, self.window - self.anchor_bytes + 1)
        # Invalidate windows that include the separator between two chunks, as they belong to no text.
        anchors[
            concat_ranges(
                bounds[1:-1] - self.window, np.full(len(texts) - 1, self.window)
            )
        ] = -1

        run_starts = np.flatnonzero(run_start_mask(anchors))
        run_ends = np.append(run_starts[1:], len(anchors)) + self.window - 1
        is_selected = (anchors[run_starts] >= 0) & (
            anchors[run_starts] % self.shares == self.share
        )
        run_starts, run_ends = run_starts[is_selected], run_ends[is_selected]
        chunk_ids = np.searchsorted(bounds, run_starts, side="right") - 1
        shift = (np.array(starts) - bounds[:-1])[chunk_ids]
        locations = (
            np.array(docs)[chunk_ids],
            np.array(variants)[chunk_ids],
            run_starts + shift,
            run_ends + shift,
        )
        metadata = (
            anchors[run_starts],
            *locations,
            _is_repeated_anchor(anchors[run_starts], hashes),
        )
        contents = [
            data[start:end]
            for start, end in zip(run_starts.tolist(), run_ends.tolist())
        ]
        return pa.record_batch(
            [*metadata, pa.array(contents, pa.binary())], names=_COLUMNS
        )


@dataclass(frozen=True)
class SuffixSorter:
    """Find duplicate spans in runs sorted by anchor, holding only one slice of the runs in memory at a time.

    When a slice ends partway through an anchor, that anchor's runs with a previously unseen window are carried over.
    If they exceed ``max_carried_bytes``, they and the anchor's remaining runs are emitted for finer repartitioning.
    """

    window: int
    max_carried_bytes: float = float("inf")

    def __call__(self, batches: Batches) -> Iterator[Sequence]:
        carryover, skewed_anchor = [], -1
        for batch in split_batches(batches, _SORTED_BYTES):
            yield batch.filter(batch["bytes"].is_null()).columns
            runs, duplicate_runs = _deduplicate_runs(
                pa.concat_batches([*carryover, batch.filter(batch["bytes"].is_valid())])
            )
            if not runs.num_rows:
                continue
            anchors = runs["anchor"].to_numpy()
            # A run with a unique anchor needs no further sorting, unless it may contain duplicates within itself.
            has_new_window = _is_singleton(run_start_mask(anchors)) & ~runs[
                "periodic"
            ].to_numpy(zero_copy_only=False)
            tied_indices = np.flatnonzero(~has_new_window)
            duplicate_spans, has_new_window[tied_indices] = self._repeated(
                runs.take(tied_indices)
            )
            yield from (duplicate_runs, duplicate_spans)
            carryover = [runs.filter(has_new_window & (anchors == anchors[-1]))]
            needs_repartition = has_new_window & (anchors == skewed_anchor)
            if (
                anchors[-1] == skewed_anchor
                or carryover[0].nbytes > self.max_carried_bytes
            ):
                carryover, skewed_anchor = [], anchors[-1]
            yield runs.filter(
                needs_repartition | (has_new_window & (anchors == skewed_anchor))
            ).columns

    def _repeated(self, runs: pa.RecordBatch) -> tuple[list, np.ndarray]:
        """Return the spans of windows that duplicate an earlier one, and a mask of the runs with any new window."""
        anchors, docs, variants, starts, ends = (
            column.to_numpy() for column in runs.columns[:5]
        )
        bounds = lengths_to_offsets(ends - starts)
        num_windows = ends - starts - self.window + 1
        suffixes = concat_ranges(bounds[:-1], num_windows)
        is_group_start = run_start_mask(np.repeat(anchors, num_windows))
        suffixes, is_group_start = find_tied_suffixes(
            b"".join(runs["bytes"].to_pylist()), suffixes, is_group_start, self.window
        )

        text_order = np.lexsort((variants, docs))
        text_rank = np.cumsum(run_start_mask(docs[text_order], variants[text_order]))[
            np.argsort(text_order)
        ]
        offset_to_run = np.repeat(np.arange(len(anchors)), ends - starts)
        positions = ((text_rank << 32) + starts - bounds[:-1])[
            offset_to_run[suffixes]
        ] + suffixes
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        duplicates = np.sort(suffixes[positions > first_positions])

        first_indices = np.flatnonzero(
            run_start_mask(
                duplicates - np.arange(len(duplicates)), offset_to_run[duplicates]
            )
        )
        run_ids = offset_to_run[duplicates[first_indices]]
        counts = np.diff(first_indices, append=len(duplicates))
        span_starts = starts[run_ids] + duplicates[first_indices] - bounds[run_ids]
        spans = _resolved_span_columns(
            docs[run_ids],
            variants[run_ids],
            span_starts,
            span_starts + counts + self.window - 1,
        )
        return spans, np.bincount(run_ids, counts, len(anchors)) < num_windows


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort groups of suffixes by their first ``depth`` bytes, dropping each suffix as soon as it is unique.

    ``suffixes`` are offsets into ``data``, and ``is_group_start`` marks the first suffix of each group. The result has
    the same form.
    """
    digits = _radix_digits(data, ">u8")
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[suffixes + offset] >> 8 * max(0, offset + _DIGIT_BYTES - depth)
        is_split = run_start_mask(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[is_split], kind="table")
            )
            order = np.arange(len(suffixes))
            order[to_sort] = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes = suffixes[order]
            is_group_start = is_group_start | run_start_mask(digit[order])
        is_tied = ~_is_singleton(is_group_start)
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, is_group_start


def find_frequent_hashes(
    samples: Sequence[bytes], anchor_bytes: int, min_count: int
) -> np.ndarray:
    """Return the hashes of the substrings that occur at least ``min_count`` times in the samples."""
    hashes, counts = np.unique(
        _window_hashes(b"".join(samples), anchor_bytes), return_counts=True
    )
    return hashes[counts >= min_count]


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, list]:
    """Deduplicate runs by content. Return the earliest occurrences in input order, and the rest as duplicate spans."""
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    locations = [column.to_numpy() for column in runs.columns[1:5]]
    order = np.lexsort((*locations[2::-1], content_ids))
    is_first = run_start_mask(content_ids[order])
    # A duplicate input row produces the same run at the same location, which does not count as duplicate text.
    duplicates = order[
        ~is_first & run_start_mask(*(column[order] for column in locations))
    ]
    return runs.take(np.sort(order[is_first])), _resolved_span_columns(
        *(column[duplicates] for column in locations)
    )


def _resolved_span_columns(
    docs: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    nulls = pa.nulls(len(docs))
    return [nulls, docs, variants, starts, ends, nulls, nulls]


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.roll(is_group_start, -1)


def _is_repeated_anchor(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Check whether each anchor occurs more than once in ``hashes``. The few large anchors are assumed to repeat."""
    sorted_hashes = np.sort(
        hashes[np.flatnonzero(hashes < _FREQUENT_HASH_PENALTY // 16)]
    )
    return (
        np.searchsorted(sorted_hashes, anchors, side="right")
        - np.searchsorted(sorted_hashes, anchors)
        != 1
    )


def _radix_digits(data: bytes, kind: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as one integer of dtype ``kind``."""
    return np.ndarray(len(data), kind, data + bytes(_DIGIT_BYTES), strides=(1,))


def _window_hashes(data: bytes, length: int) -> np.ndarray:
    """Compute a 62-bit hash of the ``length`` bytes starting at each offset."""
    count = max(0, len(data) - length + 1)
    digits = splitmix64_mix(
        _radix_digits(data, "<u8") << 8 * max(0, _DIGIT_BYTES - length)
    )
    hashes = np.zeros(count, dtype=np.uint64)
    for offset in (
        *range(0, length - _DIGIT_BYTES, _DIGIT_BYTES),
        max(0, length - _DIGIT_BYTES),
    ):
        hashes *= 31
        hashes += digits[offset : offset + count]
    return (hashes >> 2).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
