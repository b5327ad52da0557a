"""Vectorised execution of a token-counting transducer over the chunks of many texts.

Each chunk defines a map from an entry state to an exit state and an emitted token count.
These maps compose associatively, so chunks are processed independently and combined with a
prefix scan in a logarithmic number of steps.
"""

import marshal
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np

CHUNK_SYMBOLS = 128
# State depends mostly on recent input, so this many trailing symbols nearly always determine a chunk's exit state.
LOOK_BACK = 16
START_STATE = 0
COUNT_BITS = 10
MAX_STATES = 150_000
# The last marshal format version in which equal values always serialise to identical bytes.
MARSHAL_VERSION = 2


class Transducer:
    """A transition table in which each transition records the number of tokens it emits.

    A vocabulary allows far more states than any corpus visits, so transitions are compiled lazily
    from ``step``, and the table grows as new states and symbols are encountered. States are numbers,
    bytes or plain tuples of these. They are stored marshalled, which takes a fifth of the memory.
    """

    def __init__(
        self, start: Any, step: Callable[[Any, int], tuple[Any, int]], n_symbols: int
    ):
        self._start = marshal.dumps(start, MARSHAL_VERSION)
        self._step = step
        self._n_symbols = n_symbols
        self._clear()

    @property
    def n_states(self) -> int:
        """The number of compiled states."""
        return len(self._states)

    def trim(self, max_states: int = MAX_STATES) -> None:
        """Reset the table if it exceeds ``max_states``, invalidating existing state ids."""
        if self.n_states > max_states:
            self._clear()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its entry state and return the exit states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for columns in self._columns_of(chunks.T):
            transitions = self._table[states, columns]
            if transitions.min() < 0:
                self._compile(states[transitions < 0], columns[transitions < 0])
                transitions = self._table[states, columns]
            states = transitions >> COUNT_BITS
            counts += transitions & ((1 << COUNT_BITS) - 1)
        return states, counts

    def _clear(self) -> None:
        self._states, self._numbers = [self._start], {self._start: START_STATE}
        self._symbols, self._columns = [], np.full(self._n_symbols, -1, np.int16)
        self._table = np.empty((1, 0), np.int32)

    def _columns_of(self, symbols: np.ndarray) -> np.ndarray:
        columns = self._columns.take(symbols)
        if columns.min() >= 0:
            return columns
        new_symbols = np.unique(symbols[columns < 0])
        self._columns[new_symbols] = len(self._symbols) + np.arange(len(new_symbols))
        self._symbols += new_symbols.tolist()
        self._table = np.pad(
            self._table, ((0, 0), (0, len(new_symbols))), constant_values=-1
        )
        return self._columns.take(symbols)

    def _compile(self, states: np.ndarray, columns: np.ndarray) -> None:
        for state, column in set(zip(states.tolist(), columns.tolist())):
            target, n_tokens = self._step(
                marshal.loads(self._states[state]), self._symbols[column]
            )
            target = marshal.dumps(target, MARSHAL_VERSION)
            target_id = self._numbers.setdefault(target, self.n_states)
            if target_id == self.n_states:
                self._states.append(target)
            self._table[state, column] = target_id << COUNT_BITS | n_tokens
        if self.n_states > (n_rows := len(self._table)):
            self._table.resize(
                (self.n_states * 9 // 8, len(self._symbols)), refcheck=False
            )
            self._table[n_rows:] = -1


class StateMaps(NamedTuple):
    """State maps with one row per chunk and entry state; row ``i`` is chunk ``i`` in its predicted entry state.

    An exit state is stored as the row index of that state in the next chunk's map, or -1 at the end of a text.
    """

    successors: np.ndarray
    counts: np.ndarray


def count_emitted_tokens(
    transducer: Transducer, chunks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the tokens emitted per text. Consecutive ``offsets`` delimit each text's chunks (at least one)."""
    transducer.trim()
    return compose_state_maps(build_state_maps(transducer, chunks, offsets))[
        offsets[:-1]
    ]


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray, offsets: np.ndarray
) -> StateMaps:
    """Build each chunk's map for its predicted entry state and any other exit state of the previous chunk."""
    n_chunks = len(chunks)
    is_text_start = np.zeros(n_chunks + 1, bool)
    is_text_start[offsets] = True
    predicted_states = np.append(
        START_STATE,
        transducer.run(np.full(n_chunks, START_STATE), chunks[:, -LOOK_BACK:])[0],
    )
    predicted_states[is_text_start] = START_STATE

    extra_rows: dict[tuple[int, int], int] = {}
    all_successors, all_counts = [], []
    chunk_ids = np.arange(n_chunks)
    entry_states = predicted_states[:-1]
    while len(chunk_ids):
        exit_states, counts = transducer.run(entry_states, chunks[chunk_ids])
        successors = np.where(is_text_start[chunk_ids + 1], -1, chunk_ids + 1)
        pending = []
        for row in np.flatnonzero(
            (successors >= 0) & (exit_states != predicted_states[chunk_ids + 1])
        ):
            entry = int(successors[row]), int(exit_states[row])
            if entry not in extra_rows:
                extra_rows[entry] = n_chunks + len(extra_rows)
                pending.append(entry)
            successors[row] = extra_rows[entry]
        all_successors.append(successors)
        all_counts.append(counts)
        chunk_ids, entry_states = np.array(pending, np.int64).reshape(-1, 2).T
    return StateMaps(np.concatenate(all_successors), np.concatenate(all_counts))


def compose_state_maps(maps: StateMaps) -> np.ndarray:
    """Sum counts from each row to the end of its text by pointer jumping; after k steps a row covers 2^k chunks."""
    # Append a sentinel row at index -1 that points to itself and emits no tokens.
    successors = np.append(maps.successors, -1)
    counts = np.append(maps.counts, 0)
    while successors.max() >= 0:
        successors, counts = successors[successors], counts + counts[successors]
    return counts[:-1]
