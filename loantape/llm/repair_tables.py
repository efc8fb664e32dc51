"""Minimum-cost edits that make conversation roles alternate, using Four Russians lookup tables.

A valid conversation is either empty or an optional system message followed by user/assistant
message pairs. A four-state automaton recognizes this. A cost vector holds, for each state, the
cost of repairing the rest of the conversation from that state. After subtracting the minimum there
are only a few dozen distinct vectors, so the transition for every vector and four-message block is
precomputed (Arlazarov et al., "On Economical Construction of the Transitive Closure of a Directed
Graph", 1970).

A backward pass looks up the vectors block by block, from the last message to the first. Each block
is then expanded backward from the vector at its end. This gives the exact cost of every choice at
each message, so breaking ties by edit code yields the lexicographically smallest optimal edit
script.
"""

from functools import cache
from math import inf
from typing import NamedTuple

import numpy as np

from loantape.llm import ragged

# Costs to delete, insert, keep or change the role of a message, and to retain a truncated one.
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5

# Each message is encoded as one digit. Starting at `FIRST_SOUND`, there are two symbols for each of
# `ROLE_INITIALS` and two for any other role. The second of each pair marks truncated text.
PADDING, UNUSABLE, FIRST_SOUND = 0, 1, 2
ROLE_INITIALS = "sua"
NUM_SYMBOLS = 10
BLOCK_SIZE = 4

START, OPENED, ASKED, ANSWERED = STATES = range(4)
# Per state: the state after the expected user or assistant message, and the insertions needed to
# end the conversation.
_NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)
_CLOSING_EDITS = ("", "II", "I", "")
_KEEP_TRANSITIONS = {(START, "s"): OPENED} | {
    (state, "ua"[state == ASKED]): _NEXT_STATE[state] for state in STATES
}

# ID of the cost vector after a conversation's last message.
END_VECTOR_ID = 0

CostVector = tuple[int, ...]


class Repairs(NamedTuple):
    """Concatenated edit scripts for a batch of message sequences."""

    letters: np.ndarray
    bounds: np.ndarray
    # Per edit: whether an inserted or relabeled message would get the assistant role.
    is_answer: np.ndarray
    # Total edit cost per sequence.
    costs: np.ndarray


def _find_best_transition(
    state: int, symbol: int, suffix_costs: CostVector, max_insertions: int = 2
) -> tuple[float, str, int]:
    """Return the total cost, edits and next state of the cheapest transition for one message."""
    if symbol == PADDING:
        return suffix_costs[state], "", state
    candidates = [(EDIT_COSTS["D"] + suffix_costs[state], "D", state)]
    if max_insertions:
        cost, edits, next_state = _find_best_transition(
            _NEXT_STATE[state], symbol, suffix_costs, max_insertions - 1
        )
        candidates.append((EDIT_COSTS["I"] + cost, "I" + edits, next_state))
    if symbol != UNUSABLE:
        role, is_truncated = divmod(symbol - FIRST_SOUND, 2)
        keep_state = _KEEP_TRANSITIONS.get((state, ROLE_INITIALS[role : role + 1]))
        for edit, next_state in (("K", keep_state), ("R", _NEXT_STATE[state])):
            remaining_cost = inf if next_state is None else suffix_costs[next_state]
            candidates.append(
                (
                    EDIT_COSTS[edit] + is_truncated * TRUNCATION_COST + remaining_cost,
                    edit,
                    next_state,
                )
            )
    return min(candidates)


class RepairTables:
    """Lookup tables indexed by the following cost vector, symbol or block, and entry state."""

    def __init__(self):
        vectors = [tuple(EDIT_COSTS["I"] * len(edits) for edits in _CLOSING_EDITS)]
        prev_vector_ids = []
        cost_offsets = []
        edits = []
        exit_states = []
        # Breadth-first search: `vectors` grows during iteration until no new vector is reachable.
        for suffix_costs in vectors:
            for symbol in range(NUM_SYMBOLS):
                costs, edit_codes, states = zip(
                    *(
                        _find_best_transition(state, symbol, suffix_costs)
                        for state in STATES
                    )
                )
                vector = tuple(cost - min(costs) for cost in costs)
                if vector not in vectors:
                    vectors.append(vector)
                prev_vector_ids.append(vectors.index(vector))
                cost_offsets.append(min(costs))
                edits.append(edit_codes)
                exit_states.append(states)

        self.vectors = np.array(vectors)
        self._before, self._gain = np.array(
            [prev_vector_ids, cost_offsets], np.int16
        ).reshape(2, -1, NUM_SYMBOLS)
        self._exit = np.array(exit_states, np.int8).reshape(
            -1, NUM_SYMBOLS, len(STATES)
        )
        self._edits = np.array(edits, "S3").reshape(self._exit.shape)

        end_vector_ids, blocks = np.indices(
            (len(vectors), NUM_SYMBOLS**BLOCK_SIZE), np.int16
        )
        steps = self._expanded(end_vector_ids, blocks)
        self._block_before = self._before[steps[0]]
        self._block_gain = sum(self._gain[step] for step in steps)
        self._block_exit = np.arange(len(STATES), dtype=np.int8)
        for vector, symbol in steps:
            self._block_exit = self._exit[
                vector[..., None], symbol[..., None], self._block_exit
            ]

    def repair(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        entry_states: np.ndarray,
        end_vector_ids: np.ndarray,
        is_last: np.ndarray,
    ) -> Repairs:
        """Compute minimum-cost edits for each sequence from its entry state and end cost vector.

        Sequences flagged `is_last` also get the insertions needed to complete their conversation.
        """
        blocks, block_bounds = _encode_symbol_blocks(symbols, bounds)
        block_end_vector_ids, block_entry_states = np.zeros((2, len(blocks)), np.int16)
        vector_ids = end_vector_ids.copy()
        state = entry_states.copy()
        cost_offsets = np.zeros(len(entry_states), np.int64)
        rounds = _schedule_block_rounds(block_bounds)
        for seq_idx, block_idx in reversed(rounds):
            block_end_vector_ids[block_idx] = vector_ids[seq_idx]
            cost_offsets[seq_idx] += self._block_gain[
                vector_ids[seq_idx], blocks[block_idx]
            ]
            vector_ids[seq_idx] = self._block_before[
                vector_ids[seq_idx], blocks[block_idx]
            ]
        for seq_idx, block_idx in rounds:
            block_entry_states[block_idx] = state[seq_idx]
            state[seq_idx] = self._block_exit[
                block_end_vector_ids[block_idx], blocks[block_idx], state[seq_idx]
            ]
        suffix_costs = np.where(is_last, 0, self.vectors[end_vector_ids, state])
        costs = cost_offsets + self.vectors[vector_ids, entry_states] - suffix_costs

        states, edits = [block_entry_states], []
        for step in self._expanded(block_end_vector_ids, blocks):
            edits.append(self._edits[*step, states[-1]])
            states.append(self._exit[*step, states[-1]])
        closing_edits = np.array(_CLOSING_EDITS, "S3")[np.where(is_last, state, START)]
        edits = np.insert(
            np.ravel(edits, "F"), BLOCK_SIZE * block_bounds[1:], closing_edits
        )
        states = np.insert(
            np.ravel(states[:-1], "F"), BLOCK_SIZE * block_bounds[1:], state
        )
        return _expand_edits(
            edits,
            states,
            BLOCK_SIZE * block_bounds + np.arange(len(block_bounds)),
            costs,
        )

    def effects(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a transition table for each sequence, indexed by end vector ID.

        Each entry holds the exit state for every entry state, followed by the start vector ID.
        This allows the parts of a conversation to be composed without reading their messages.
        """
        blocks, block_bounds = _encode_symbol_blocks(symbols, bounds)
        shape = (len(block_bounds) - 1, len(self.vectors), len(STATES))
        _, vector_ids, exit_states = np.indices(shape, np.int16)
        vector_ids = vector_ids[..., 0]
        for seq_idx, block_idx in reversed(_schedule_block_rounds(block_bounds)):
            step = vector_ids[seq_idx], blocks[block_idx, None]
            exit_states[seq_idx] = np.take_along_axis(
                exit_states[seq_idx], self._block_exit[step], axis=2
            )
            vector_ids[seq_idx] = self._block_before[step]
        return np.dstack([exit_states, vector_ids])

    def _expanded(
        self, end_vector_ids: np.ndarray, blocks: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the following vector ID and the symbol at each position within the blocks."""
        steps = []
        for _ in range(BLOCK_SIZE):
            blocks, symbol = np.divmod(blocks, NUM_SYMBOLS)
            steps.append((end_vector_ids, symbol))
            end_vector_ids = self._before[end_vector_ids, symbol]
        return steps[::-1]


@cache
def repair_tables() -> RepairTables:
    """Return the lookup tables, built once per worker and cached."""
    return RepairTables()


def resolve_part_boundaries(transitions: np.ndarray) -> tuple[list[int], list[int]]:
    """Resolve each conversation part's entry state and end vector ID from its `effects` table."""
    end_vector_ids = [END_VECTOR_ID]
    entry_states = [START]
    for transition in transitions[:0:-1]:
        end_vector_ids.append(transition[end_vector_ids[-1], -1])
    end_vector_ids.reverse()
    for transition, vector_id in zip(transitions[:-1], end_vector_ids):
        entry_states.append(transition[vector_id, entry_states[-1]])
    return entry_states, end_vector_ids


def _encode_symbol_blocks(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each sequence to a multiple of `BLOCK_SIZE` and return the block codes and bounds."""
    pad_lengths = -np.diff(bounds) % BLOCK_SIZE
    padded = np.insert(symbols, np.repeat(bounds[1:], pad_lengths), PADDING).reshape(
        -1, BLOCK_SIZE
    )
    block_codes = padded @ NUM_SYMBOLS ** np.arange(BLOCK_SIZE)[::-1]
    return block_codes, ragged.lengths_to_bounds(
        (np.diff(bounds) + pad_lengths) // BLOCK_SIZE
    )


def _schedule_block_rounds(
    block_bounds: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each round i, return the sequences that have an i-th block and that block's index."""
    lengths = np.diff(block_bounds)
    active_sequences = (
        np.flatnonzero(lengths > i) for i in range(lengths.max(initial=0))
    )
    return [
        (seq_idx, block_bounds[seq_idx] + i)
        for i, seq_idx in enumerate(active_sequences)
    ]


def _expand_edits(
    edits: np.ndarray, states: np.ndarray, message_bounds: np.ndarray, costs: np.ndarray
) -> Repairs:
    """Flatten each message's edits. All but the last are insertions with alternating roles."""
    edit_codes = edits.view(np.uint8).reshape(-1, edits.itemsize)
    is_assistant = (states[:, None] == ASKED) ^ (np.arange(edits.itemsize) % 2 == 1)
    is_edit = edit_codes != 0
    bounds = ragged.lengths_to_bounds(is_edit.sum(axis=1))[message_bounds]
    return Repairs(edit_codes[is_edit], bounds, is_assistant[is_edit], costs)
