"""Per-task step of the grouped prefix join: filter pairs of groups, then verify their members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pawtally.llm.batches import (
    encode_bitsets,
    concat_ranges,
    find_run_starts,
    lengths_to_offsets,
)
from pawtally.llm.memory import Batches

EDGE_SCHEMA = pa.schema(dict.fromkeys(("a", "b", "n_common", "n_union"), pa.int64()))


def join_blocks(batches: Batches, min_percent: int, every_link: bool) -> Batches:
    """Yield similarity edges among each row's ``members``, as `EDGE_SCHEMA` batches.

    Unless ``every_link`` is set, emit only enough edges to form the same connected components.
    """
    for batch in batches:
        for members in batch["members"]:
            if edges := list(_Block(members.values, min_percent).links(every_link)):
                yield pa.record_batch(
                    list(np.concatenate(edges, axis=1)), schema=EDGE_SCHEMA
                )


class _Block:
    """Documents sorted by group, with their shared shingles encoded as bitsets.

    ``room`` has a row for each group and a column for each prefix shingle. It holds a member's
    suffix length from that shingle on, inclusive, or 0 if the shingle is not in the group's prefix.
    """

    def __init__(self, members: pa.StructArray, min_percent: int) -> None:
        members = members.take(
            np.lexsort([members.field("doc_id"), members.field("group")])
        )
        self.min_percent = min_percent
        self.doc_id, self.size, self.component, group = (
            np.array(members.field(name))
            for name in ("doc_id", "n_shingles", "component", "group")
        )
        self.firsts = find_run_starts(group)
        self.group_sizes = np.diff(self.firsts, append=len(members))

        shared = members.field("shared")
        self.bits = encode_bitsets(shared)
        lengths = pc.list_value_length(shared).to_numpy()

        positions = members.field("places").take(self.firsts)
        group_idx = pc.list_parent_indices(positions).to_numpy()
        pos = positions.flatten().to_numpy()
        prefix_shingles = shared.flatten().take(
            lengths_to_offsets(lengths)[self.firsts[group_idx]] + pos
        )
        shingle_idx = prefix_shingles.dictionary_encode().indices.to_numpy()
        self.room = np.zeros((len(self.firsts), shingle_idx.max() + 1), np.int32)
        self.room[group_idx, shingle_idx] = lengths[self.firsts[group_idx]] - pos

    def links(self, every_link: bool) -> Iterator[np.ndarray]:
        for group, (start, group_size) in enumerate(zip(self.firsts, self.group_sizes)):
            if (self.component[start:] == self.component[start]).all():
                return
            candidate_groups = self._partner_groups(group)
            candidates = concat_ranges(
                self.firsts[candidate_groups], self.group_sizes[candidate_groups]
            )
            for row in range(start, start + group_size):
                is_disconnected = self.component[candidates] != self.component[row]
                matches, overlap = self._verified(
                    row, candidates[is_disconnected & (candidates > row)]
                )
                if not len(matches):
                    continue
                if not every_link:
                    components, first_idx = np.unique(
                        self.component[matches], return_index=True
                    )
                    self.component[np.isin(self.component, components)] = (
                        self.component[row]
                    )
                    matches = matches[first_idx]
                    overlap = overlap[first_idx]
                endpoints = self.doc_id[row], self.doc_id[matches]
                union = self.size[row] + self.size[matches] - overlap
                yield np.stack(
                    [np.minimum(*endpoints), np.maximum(*endpoints), overlap, union]
                )

    def _partner_groups(self, group: int) -> np.ndarray:
        """Return the groups from ``group`` onwards that pass the prefix, length and position filters.

        Two sets have no overlap before their first common shingle, so the shorter suffix from that
        shingle is an upper bound on their overlap.
        """
        prefix_idx = np.flatnonzero(self.room[group])
        max_overlap = np.minimum(
            self.room[group:, prefix_idx], self.room[group, prefix_idx]
        ).max(axis=1)
        passed = self._suffices(
            max_overlap.astype(np.int64), self.firsts[group], self.firsts[group:]
        )
        return group + np.flatnonzero(passed)

    def _verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nonzero_words = np.flatnonzero(self.bits[row])
        intersection = (
            self.bits[np.ix_(candidates, nonzero_words)] & self.bits[row, nonzero_words]
        )
        overlap = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        is_similar = self._suffices(overlap, row, candidates)
        return candidates[is_similar], overlap[is_similar]

    def _suffices(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (
            self.size[row] + self.size[candidates] - overlap
        )
