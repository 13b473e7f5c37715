"""The exact Jaccard join inside one tile of sets.

The filters are those of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). All sets list
their tokens in one order, rarest first. Tokens that no other set has come first and are left out, so a set's ``size``
may exceed the length of its list. At each token, ``remaining`` counts that token and those after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyard.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)

_SUFFIX_PIVOTS = 8

_Counts = TypeVar("_Counts", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardThreshold:
    """A least Jaccard similarity of ``shared / union``. Its tests use whole numbers, in columns or arrays alike."""

    shared: int
    union: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def met_by(self, overlap: _Counts, size: _Counts, other_size: _Counts) -> _Counts:
        """Whether sets of these sizes link if they have this many tokens in common."""
        return overlap * self.union >= (size + other_size - overlap) * self.shared

    def within_reach(self, overlap: _Counts, size: _Counts) -> _Counts:
        """Whether this many common tokens are enough for a link with a set of any size."""
        return overlap * self.union >= size * self.shared


class Tile:
    """Rows of ``set_id``, ``size``, ``tokens``, ``component``, ``tried`` (sets already compared) and ``side``.

    The sets of one side are joined with those of the other. If the side is null, all are joined with each other.
    """

    def __init__(self, rows: pa.Table, threshold: JaccardThreshold) -> None:
        rows = rows.sort_by([("size", "ascending"), ("set_id", "ascending")])
        self._threshold, self._rows = threshold, rows
        self._ids = rows["set_id"].to_numpy()
        self._sizes = rows["size"].to_numpy()
        self._sides = rows["side"]
        self._components = rows["component"].to_numpy().copy()
        self._tried = [set(others) for others in rows["tried"].to_pylist()]

        tokens, self._offsets = from_list_array(rows["tokens"])
        distinct, self._tokens = np.unique(tokens, return_inverse=True)
        self._owners = offsets_to_parent_indices(self._offsets)
        self._remaining = self._offsets[self._owners + 1] - np.arange(len(tokens))
        self._marked = np.zeros(len(distinct), bool)
        self._ascending = self._owners * len(distinct) + self._tokens

    def pairs(self) -> Iterator[tuple[int, int, int]]:
        """Every pair of linked sets from different components, with their number of common tokens."""
        for probe, others, overlaps in self._matches():
            yield from zip(repeat(self._ids[probe]), self._ids[others], overlaps)

    def links(self) -> Iterator[tuple[int, int]]:
        """Enough pairs of components to connect all that are linked. Sets already connected are not compared."""
        for probe, others, _ in self._matches():
            for component in set(self._components[others].tolist()):
                yield int(self._components[probe]), component
                self._components[self._components == self._components[probe]] = (
                    component
                )

    def tallies(self) -> Iterator[tuple[int, int, int]]:
        """Per linked set, the smallest id connected with it, and the summed ``copies`` of the sets it links with."""
        copies = self._rows["copies"].to_numpy()
        smallest = self._ids.copy()
        reached = np.zeros(len(copies), np.int64)
        for probe, others, _ in self._matches():
            reached[probe] += copies[others].sum()
            reached[others] += copies[probe]
            if (smallest[others] != smallest[probe]).any():
                merged = np.append(smallest[others], smallest[probe])
                smallest[np.isin(smallest, merged)] = merged.min()
        return zip(self._ids[reached > 0], smallest[reached > 0], reached[reached > 0])

    def _matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per set, the shorter sets that it links with and its overlap with each."""
        left = self._sides.fill_null(True).to_numpy()[self._owners]
        for probing, indexed in (
            [(left, left)] if self._sides.null_count else [(left, ~left), (~left, left)]
        ):
            for probe, others, mine, theirs in self._candidates(probing, indexed):
                passed = others[
                    self._suffixes_allow(probe, others, mine, theirs)
                ].tolist()
                untried = np.array(
                    [
                        other
                        for other in passed
                        if not self._were_compared(probe, other)
                    ],
                    np.int64,
                )
                overlaps = self._overlaps(probe, untried)
                linked = self._threshold.met_by(
                    overlaps, *self._sizes_of(probe, untried)
                )
                yield probe, untried[linked], overlaps[linked]

    def _candidates(self, probing: np.ndarray, indexed: np.ndarray) -> Iterator[tuple]:
        """Per set, the shorter ones that pass the prefix, length and positional filters.

        With them come the places of the first common token in the set and in each of them.
        """
        threshold = self._threshold
        sizes = self._sizes[self._owners]
        # A set is only looked up by longer ones, so its indexed prefix is shorter than the one that it probes with.
        index = np.flatnonzero(
            indexed & threshold.met_by(self._remaining, sizes, sizes)
        )
        index = index[np.argsort(self._tokens[index], kind="stable")]
        probes = np.flatnonzero(
            probing & threshold.within_reach(self._remaining, sizes)
        )
        in_index = self._tokens[index] * len(self._ids) + self._owners[index]
        wanted = self._tokens[probes] * len(self._ids)
        starts = np.searchsorted(in_index, wanted)
        counts = np.searchsorted(in_index, wanted + self._owners[probes]) - starts
        probes = probes[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]

        sets, firsts, lengths = np.unique(
            self._owners[probes], return_index=True, return_counts=True
        )
        for probe, own in zip(sets, map(slice, firsts, firsts + lengths)):
            mine = np.repeat(probes[own], counts[own])
            theirs = index[ranges(starts[own], counts[own])]
            others = self._owners[theirs]
            at_most = np.minimum(self._remaining[mine], self._remaining[theirs])
            passed = self._components[others] != self._components[probe]
            passed &= threshold.within_reach(self._sizes[others], self._sizes[probe])
            passed &= threshold.met_by(at_most, *self._sizes_of(probe, others))
            if passed.any():
                others, first = np.unique(others[passed], return_index=True)
                yield probe, others, mine[passed][first], theirs[passed][first]

    def _suffixes_allow(
        self, probe: int, others: np.ndarray, mine: np.ndarray, theirs: np.ndarray
    ) -> np.ndarray:
        """The suffix filter: pivots cut what follows into parts, and two parts share at most the smaller one."""
        start, end = mine.max(), self._offsets[probe + 1]
        my_cuts = start + (end - start) * np.arange(1, _SUFFIX_PIVOTS + 1) // (
            _SUFFIX_PIVOTS + 1
        )
        their_cuts = np.searchsorted(
            self._ascending, others[:, None] * len(self._marked) + self._tokens[my_cuts]
        )
        my_parts = np.diff(
            np.column_stack(
                [mine, np.broadcast_to([*my_cuts, end], (len(mine), len(my_cuts) + 1))]
            )
        )
        their_parts = np.diff(
            np.column_stack([theirs, their_cuts, self._offsets[others + 1]])
        )
        return self._threshold.met_by(
            np.minimum(my_parts, their_parts).sum(axis=1),
            *self._sizes_of(probe, others),
        )

    def _overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        own = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        lengths = self._offsets[others + 1] - self._offsets[others]
        self._marked[own] = True
        overlaps = list_sums(
            self._marked[self._tokens[ranges(self._offsets[others], lengths)]],
            lengths_to_offsets(lengths),
        )
        self._marked[own] = False
        return overlaps

    def _sizes_of(self, probe: int, others: np.ndarray) -> tuple[int, np.ndarray]:
        return self._sizes[probe], self._sizes[others]

    def _were_compared(self, a: int, b: int) -> bool:
        return self._ids[a] in self._tried[b] or self._ids[b] in self._tried[a]
