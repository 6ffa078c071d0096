"""A distributed hash index that is probed once for every word in a corpus.

One row per probe would be many times larger than the text, so tasks shuffle packed arrays
instead, one row per index bucket. Each bucket's task holds its bounded partition of the index in
memory and streams the probes against it. Hits are shuffled back to their texts as arrays too.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliocut.llm.tasks import (
    Batches,
    map_batches,
    pack_binary_column,
    find_run_boundaries,
    get_shuffle_partitions,
    iter_text_slices,
    unpack_binary_column,
)
from foliocut.session import default_settings, materialize

Arrays = dict[str, np.ndarray]

BUCKET_ENTRIES = 1_000_000
# Row roles, in the order in which a bucket's task reads them.
_INDEXED, _PROBES, _KNOWN_HITS = range(3)
# Probes are larger than the text, so delete their shuffle files once the hits are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class HashIndex:
    """The layout of a distributed hash index.

    Hashes have dtype `hash_type`. The first four bytes select the bucket, and the rest, of dtype
    `key_type`, form the lookup key within it. `owner` names the long columns that identify a text.
    """

    hash_type: str
    key_type: str
    owner: tuple[str, ...]

    def find_hits(
        self,
        texts: DataFrame,
        hasher: Callable[[pa.RecordBatch], Arrays],
        max_entries: int,
    ) -> DataFrame:
        """Return the `positions` whose hash is in the index and occurs at least twice.

        The result is materialized and has one row per `owner` with hits. A hash that occurs twice
        within one slice of texts is a hit even if it is not indexed.

        For each slice of `texts`, `hasher` returns arrays of equal length: the `row` in the slice,
        the `position` in its text, the `hash`, and whether it is `indexed` or only a probe.
        `max_entries` is an upper bound on the number of indexed hashes and sets the bucket count.

        `texts` must come directly from a scan or be sorted within partitions, so that a retried
        task produces the same slices and sends each bucket the same data as its first attempt.
        """
        buckets = max(
            get_shuffle_partitions(texts), math.ceil(max_entries / BUCKET_ENTRIES)
        )

        def emit_messages(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                yield from self._messages(batch, hasher(batch), buckets)

        messages = _partition_by_bucket(
            map_batches(texts, emit_messages, _schema(self._entry)), buckets
        )
        probe_bucket = partial(self._match, buckets=buckets)
        hits = map_batches(
            messages.sortWithinPartitions("role"), probe_bucket, _schema(self._place)
        )
        output_schema = ", ".join(
            [*(f"{name} long" for name in self.owner), "positions array<int>"]
        )
        with default_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize(
                map_batches(
                    _partition_by_bucket(hits, buckets), self._gather, output_schema
                )
            )

    @property
    def _place(self) -> dict[str, str]:
        return {"position": "<i4"} | dict.fromkeys(self.owner, "<i8")

    @property
    def _entry(self) -> dict[str, str]:
        return {"key": self.key_type} | self._place

    def _messages(self, batch: pa.RecordBatch, hashed: Arrays, buckets: int) -> Batches:
        """Route the hashes of one slice to their buckets.

        A hash that repeats within the slice is already a hit, so only one representative is sent
        for matching. This keeps a very common passage, say in a third of all texts, from skewing
        its bucket.
        """
        hash_parts = hashed["hash"].view([("route", "<u4"), ("key", self.key_type)])
        entries = {
            "key": hash_parts["key"],
            "position": hashed["position"].astype("<i4"),
        }
        entries |= {name: batch[name].to_numpy()[hashed["row"]] for name in self.owner}

        _, group_ids, counts = np.unique(
            hashed["hash"], return_inverse=True, return_counts=True
        )
        indices = np.arange(len(group_ids))
        representatives = np.empty(len(counts), np.int64)
        representatives[group_ids] = indices
        is_representative = representatives[group_ids] == indices
        in_index = (
            np.bincount(group_ids[hashed["indexed"]], minlength=len(counts)) > 0
        )[group_ids]

        bucket_ids = hash_parts["route"] % buckets
        yield _build_bucket_batch(
            _INDEXED, entries, is_representative & in_index, bucket_ids
        )
        yield _build_bucket_batch(
            _PROBES, entries, is_representative & ~in_index, bucket_ids
        )
        keyless = entries | {"key": np.zeros_like(entries["key"])}
        yield _build_bucket_batch(
            _KNOWN_HITS,
            keyless,
            counts[group_ids] > 1,
            entries[self.owner[0]] % buckets,
        )

    def _match(self, batches: Batches, buckets: int) -> Iterator[pa.RecordBatch]:
        """Load one index bucket, probe it, and route the hits from both sides to their owners."""

        def build_hit_batch(
            entries: Arrays, is_hit: np.ndarray | slice
        ) -> pa.RecordBatch:
            hits = {name: entries[name][is_hit] for name in self._place}
            owner_buckets = hits[self.owner[0]] % buckets
            return _build_bucket_batch(
                _KNOWN_HITS, hits, np.ones(len(owner_buckets), bool), owner_buckets
            )

        chunks = _iter_entries_by_role(batches, self._entry)
        index_chunks = []
        role, entries = next(chunks, (None, None))
        while role == _INDEXED:
            index_chunks.append(entries)
            role, entries = next(chunks, (None, None))
        index = _concat_arrays(index_chunks, self._entry)
        keys, index_slots, counts = np.unique(
            index["key"], return_inverse=True, return_counts=True
        )
        is_hit = counts > 1
        while role is not None:
            if role == _KNOWN_HITS:
                yield build_hit_batch(entries, slice(None))
            elif len(keys):
                probe_slots = np.searchsorted(keys, entries["key"]).clip(
                    max=len(keys) - 1
                )
                is_match = keys[probe_slots] == entries["key"]
                is_hit[probe_slots[is_match]] = True
                yield build_hit_batch(entries, is_match)
            role, entries = next(chunks, (None, None))
        yield build_hit_batch(index, is_hit[index_slots])

    def _gather(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge a partition's hits from all buckets into a sorted, deduplicated list per owner."""
        hits = _concat_arrays([], self._place)
        for _, new_hits in _iter_entries_by_role(batches, self._place):
            hits = _concat_arrays([hits, new_hits], self._place)
            order = np.lexsort(tuple(hits.values()))
            distinct = order[
                find_run_boundaries(*(values[order] for values in hits.values()))[:-1]
            ]
            hits = {name: values[distinct] for name, values in hits.items()}
        bounds = find_run_boundaries(*(hits[name] for name in self.owner))
        owners = {name: hits[name][bounds[:-1]] for name in self.owner}
        positions = pa.ListArray.from_arrays(bounds.astype(np.int32), hits["position"])
        yield pa.record_batch(owners | {"positions": positions})


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(["bucket int", "role int", *(f"{name} binary" for name in fields)])


def _partition_by_bucket(messages: DataFrame, buckets: int) -> DataFrame:
    return messages.repartitionById(buckets, "bucket")


def _iter_entries_by_role(
    batches: Batches, fields: dict[str, str]
) -> Iterator[tuple[int, Arrays]]:
    """Yield the role and unpacked entries for each run of consecutive rows with the same role."""
    for batch in filter(len, batches):
        roles = batch["role"].to_numpy()
        bounds = find_run_boundaries(roles)
        for start, end in zip(bounds, bounds[1:]):
            rows = batch.slice(start, end - start)
            yield roles[start], {
                name: unpack_binary_column(rows[name], dtype)
                for name, dtype in fields.items()
            }


def _concat_arrays(chunks: list[Arrays], fields: dict[str, str]) -> Arrays:
    """Concatenate `chunks` field by field, emptying them in place to free memory."""
    return {
        name: np.concatenate(
            [np.empty(0, dtype), *(chunk.pop(name) for chunk in chunks)]
        )
        for name, dtype in fields.items()
    }


def _build_bucket_batch(
    role: int, entries: Arrays, mask: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the entries selected by `mask` into one row per bucket.

    Entries stay in text order, which compresses well.
    """
    indices = np.flatnonzero(mask)
    # Downcast to the smallest dtype so that NumPy can use radix sort.
    sort_keys = bucket_ids[indices].astype(
        np.min_scalar_type(bucket_ids.max(initial=0))
    )
    indices = indices[np.argsort(sort_keys, kind="stable")]
    bounds = find_run_boundaries(bucket_ids[indices])
    target_buckets = bucket_ids[indices[bounds[:-1]]].astype(np.int32)
    arrays = {
        name: pack_binary_column(values[indices], bounds)
        for name, values in entries.items()
    }
    return pa.record_batch(
        {"bucket": target_buckets, "role": np.full_like(target_buckets, role)} | arrays
    )
