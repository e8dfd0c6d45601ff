"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001), memory-mapped for lookup.

Each arc consumes one byte and may emit token ids. Outputs common to all words below an arc are pushed towards the start
state, and states with identical arcs are merged. Words thus share prefixes, as well as suffixes that emit the same ids.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from lapsewise.llm.ragged import concat_lists, lengths_to_offsets, unpack_binary_array

# Terminator appended to every word so that there is a single final state. This byte never occurs in UTF-8.
_END_OF_WORD = 0xFF

_ARC_SCHEMA = pa.schema(
    {"state_and_byte": pa.int64(), "target": pa.int32(), "ids": pa.list_(pa.int32())}
)

_TokenIds = tuple[int, ...]


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct words and their token ids into an Arrow IPC file of sorted arcs.

    State 0 is the final state, and the highest-numbered state is the start state.
    """
    states: dict[tuple[tuple[int, int, _TokenIds], ...], int] = {(): 0}

    def build_arcs(
        words: list[tuple[bytes, _TokenIds]], depth: int
    ) -> list[tuple[int, int, _TokenIds]]:
        groups = (
            (byte, list(group))
            for byte, group in groupby(words, lambda entry: entry[0][depth])
        )
        return [
            (
                (byte, 0, group[0][1])
                if byte == _END_OF_WORD
                else (byte, *build_state(group, depth + 1))
            )
            for byte, group in groups
        ]

    def build_state(
        words: list[tuple[bytes, _TokenIds]], depth: int
    ) -> tuple[int, _TokenIds]:
        arcs = build_arcs(words, depth)
        output_prefix = (
            arcs[0][2] if len(arcs) == 1 else commonprefix([ids for _, _, ids in arcs])
        )
        residual_arcs = tuple(
            (byte, target, ids[len(output_prefix) :]) for byte, target, ids in arcs
        )
        return states.setdefault(residual_arcs, len(states)), output_prefix

    terminated_words = {
        word + bytes([_END_OF_WORD]): tuple(ids) for word, ids in [(b"", ()), *entries]
    }
    start_arcs = build_arcs(sorted(terminated_words.items()), 0)
    rows = [
        (state_id << 8 | byte, *rest)
        for state_id, arcs in enumerate([*states, start_arcs])
        for byte, *rest in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.record_batch(list(zip(*rows)), _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Transducer:
    """Reader for `compile_transducer` output. The file is memory-mapped, so all workers on a host share its pages."""

    def __init__(self, path: str) -> None:
        keys, targets, self._ids = (
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
        )
        self._keys = keys.to_numpy()
        self._targets = targets.to_numpy()

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self._keys[-1] >> 8) + 1

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and each word's token ids (empty if unknown), vectorized across words."""
        offsets, data = unpack_binary_array(words)
        data = np.insert(data, offsets[1:], _END_OF_WORD)
        is_known = np.zeros(len(words), bool)
        word_indices = np.arange(len(words))
        states = np.full(len(words), self.n_states - 1)
        positions = offsets[:-1] + word_indices
        transitions = [(word_indices[:0], word_indices[:0])]
        while len(word_indices):
            search_keys = states.astype(np.int64) << 8 | data[positions]
            arcs = np.searchsorted(self._keys[:-1], search_keys)
            has_arc = self._keys[arcs] == search_keys
            at_end = data[positions] == _END_OF_WORD
            transitions.append((word_indices[has_arc], arcs[has_arc]))
            is_known[word_indices[has_arc & at_end]] = True
            is_active = has_arc & ~at_end
            word_indices = word_indices[is_active]
            states = self._targets[arcs[is_active]]
            positions = positions[is_active] + 1

        word_indices, arcs = map(np.concatenate, zip(*transitions))
        id_offsets = self._ids.offsets.to_numpy()
        has_output = is_known[word_indices] & (id_offsets[arcs + 1] > id_offsets[arcs])
        word_indices = word_indices[has_output]
        arcs = arcs[has_output]
        outputs = self._ids.take(arcs[np.argsort(word_indices, kind="stable")])
        return is_known, concat_lists(
            outputs, lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        )
