"""A static, interleaved range asymmetric numeral system (rANS) coder.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Symbol ``i`` goes to
lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit words, so one numpy
operation advances them all.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tallyard.llm.arrays import lengths_to_offsets

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 512  # keeps the stored states to about 1% of a block


class FrequencyTable:
    """Symbol frequencies that sum to a power of two, with the rANS encoder and decoder that use them."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies).astype(np.uint64)
        self._bits = int(self._starts[-1]).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalise the counts, at least one of which must be positive. Observed symbols keep a non-zero frequency."""
        is_present = counts > 0
        total = 1 << (int(is_present.sum()).bit_length() + 6)
        frequencies = is_present + (
            counts / counts.sum() * (total - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the symbols and return the final state of each lane and the word stream."""
        lanes = min(_MAX_LANES, 1 + len(symbols) // _SYMBOLS_PER_LANE)
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("A symbol is missing from the frequency table")
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted = [np.zeros(0, np.uint32)]
        # rANS is last-in, first-out, so encode in reverse for the decoder to produce the original order.
        for offset in reversed(range(0, len(symbols), lanes)):
            frequency = frequencies[offset : offset + lanes]
            state = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(state >= frequency << (63 - self._bits))
            emitted.append(state[overflow_lanes].astype(np.uint32))
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + starts[offset : offset + lanes]
            )
        return states, np.concatenate(emitted[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by :meth:`encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, np.uint32)
        words_read = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & ((1 << self._bits) - 1)
            symbol = symbols[offset : offset + len(state)] = self._symbol_of_slot[
                slot.view(np.int64)
            ]
            state[:] = (
                self.frequencies[symbol] * (state >> self._bits)
                + slot
                - self._starts[symbol]
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (state[underflow_lanes] << _WORD_BITS) | words[
                words_read : words_read + len(underflow_lanes)
            ]
            words_read += len(underflow_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The stream does not decode to its initial state")
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32),
            self.frequencies.astype(np.int64),
        )
