"""Block lookup tables for the minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

A four-state automaton validates the roles. A *cost vector* holds the cost of repairing the remaining rows from each
state. Once normalized by subtracting the minimum, there are only a few distinct vectors, so the effect of any block of
rows on any vector can be precomputed (the Method of Four Russians). A conversation's cost is then computed block by
block from the end. To trace the edits, each block is expanded backward into per-row vectors. Since the remaining cost
is known at every row, choosing the lexicographically first minimum-cost transition breaks ties globally.

Rows are encoded as decimal digits, so a block's integer value is its index in the lookup tables.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT, OTHER = range(4)
# A row's digit is its role, plus TRUNCATED if it is truncated; or UNUSABLE if it must be deleted.
TRUNCATED, UNUSABLE, _PADDING = 4, 8, 9
BLOCK_ROWS = 4

# The initial state, and the id of the cost vector after the last row. The state after a role is that role plus one.
OPENING = CLOSING = 0
_EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
_MISSING_AT_END = (0, 2, 1, 0)
_STATES, _DIGITS = range(4), range(10)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if not {self.rerole, self.delete, self.insert, self.truncated or 1} <= set(
            range(1, 10)
        ):
            raise ValueError(
                "costs must be whole numbers from 1 to 9, which keeps the tables small"
            )


def _iter_transitions(
    digit: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost, edit codes, next state) for each way to consume one row. A third insertion would only cycle."""
    if digit == _PADDING:
        yield 0, "", state
        return
    is_truncated, role = divmod(digit, TRUNCATED)
    for insertions in ("", "I", "II"):
        cost = len(insertions) * costs.insert
        yield cost + costs.delete, insertions + "D", state
        if digit != UNUSABLE:
            cost += is_truncated * costs.truncated
            yield cost + costs.rerole, insertions + "R", _EXPECTED_ROLE[state] + 1
            if role == _EXPECTED_ROLE[state] or (role, state) == (SYSTEM, OPENING):
                yield cost, insertions + "K", role + 1
        state = _EXPECTED_ROLE[state] + 1


class RepairTables:
    """Precomputed repair tables, with cost vectors referenced by id. The *transfer table* of a row sequence maps each
    suffix vector (the one after the rows) to the vector before them, followed by the end state for each start state.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self.vectors = [
            tuple(num_missing * costs.insert for num_missing in _MISSING_AT_END)
        ]
        self._insert_cost = costs.insert
        self._initials = {}
        transfers, offsets = [], []
        for suffix_vector_id, suffix_costs in enumerate(self.vectors):
            for digit in _DIGITS:
                best_transitions = [
                    min(
                        (cost + suffix_costs[end_state], edits, end_state)
                        for cost, edits, end_state in _iter_transitions(
                            digit, state, costs
                        )
                    )
                    for state in _STATES
                ]
                totals, self._initials[digit, suffix_vector_id], end_states = zip(
                    *best_transitions
                )
                if (
                    normalized_costs := tuple(total - min(totals) for total in totals)
                ) not in self.vectors:
                    self.vectors.append(normalized_costs)
                transfers.append((self.vectors.index(normalized_costs), *end_states))
                offsets.append(min(totals))
        num_vectors = len(self.vectors)
        self._rows = (
            np.array(transfers, np.int16)
            .reshape(num_vectors, len(_DIGITS), -1)
            .swapaxes(0, 1)
        )
        row_offsets = np.array(offsets, np.int16).reshape(num_vectors, -1).T

        self._blocks = self._rows
        self._offsets = row_offsets
        for _ in range(BLOCK_ROWS - 1):
            self._offsets = np.concatenate(
                [self._offsets + row[self._blocks[..., 0]] for row in row_offsets]
            )
            self._blocks = np.concatenate(
                [_compose_transfers(row, self._blocks) for row in self._rows]
            )
        self._traced = cache(self._trace)

    def repair(
        self, digits: str, suffix_vector_id: int, state: int, is_last: bool
    ) -> tuple[int, str, list, list]:
        """Return the repair cost, the edit script, and each output message's source row and new role (or None)."""
        blocks = _split_into_blocks(digits)
        vector_ids = [suffix_vector_id]
        cost = 0
        for block in reversed(blocks):
            cost += self._offsets.item(block, vector_ids[-1])
            vector_ids.append(self._blocks.item(block, vector_ids[-1], 0))
        cost += self.vectors[vector_ids.pop()][state]
        edit_script, end_state = "", state
        for block in blocks:
            edits, end_state = self._traced(block, vector_ids.pop(), end_state)
            edit_script += edits
        num_missing = _MISSING_AT_END[end_state] if is_last else 0
        edit_script += "I" * num_missing
        return (
            cost
            - self.vectors[suffix_vector_id][end_state]
            + num_missing * self._insert_cost,
            edit_script,
            *_reconstruct_messages(digits, edit_script, state),
        )

    def transfer_of_rows(self, digits: str) -> bytes:
        return self._chained(self._blocks[_split_into_blocks(digits)])

    def transfer_of_parts(self, transfers: Sequence[bytes]) -> bytes:
        return self._chained(self._unpacked(transfers))

    def contexts_of_parts(
        self, transfers: Sequence[bytes], suffix_vector_id: int, state: int
    ) -> list[tuple[int, int]]:
        """Return the suffix vector id and start state of each consecutive part, given those of the full sequence."""
        parts = self._unpacked(transfers)
        vector_ids = [suffix_vector_id]
        contexts = []
        for part in parts[:0:-1]:
            vector_ids.append(part.item(vector_ids[-1], 0))
        for part, suffix_vector_id in zip(parts, reversed(vector_ids)):
            contexts.append((suffix_vector_id, state))
            state = part.item(suffix_vector_id, 1 + state)
        return contexts

    def _trace(self, block: int, suffix_vector_id: int, state: int) -> tuple[str, int]:
        row_keys = []
        for _ in range(BLOCK_ROWS):
            block, digit = divmod(block, len(_DIGITS))
            row_keys.append((digit, suffix_vector_id))
            suffix_vector_id = self._rows.item(digit, suffix_vector_id, 0)
        edits = ""
        for row_key in reversed(row_keys):
            edits += self._initials[row_key][state]
            state = self._rows.item(*row_key, 1 + state)
        return edits, state

    def _chained(self, transfers: np.ndarray) -> bytes:
        composed = self._rows[_PADDING]
        for transfer in transfers[::-1]:
            composed = _compose_transfers(transfer, composed)
        return composed.tobytes()

    def _unpacked(self, transfers: Sequence[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(transfers), np.int16).reshape(
            len(transfers), len(self.vectors), -1
        )


def _compose_transfers(prefix: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compose the ``prefix`` transfer table with one suffix table, or with each table in a batch."""
    entries = prefix[suffixes[..., 0]]
    return np.concatenate(
        [entries[..., :1], np.take_along_axis(suffixes, 1 + entries[..., 1:], axis=-1)],
        axis=-1,
    )


def _split_into_blocks(digits: str) -> list[int]:
    padded = digits + str(_PADDING) * (-len(digits) % BLOCK_ROWS)
    return [
        int(padded[start : start + BLOCK_ROWS])
        for start in range(0, len(padded), BLOCK_ROWS)
    ]


def _reconstruct_messages(
    digits: str, edit_script: str, state: int
) -> tuple[list, list]:
    row_indices = iter(range(len(digits)))
    source_rows = []
    new_roles = []
    for edit in edit_script:
        row_idx = None if edit == "I" else next(row_indices)
        if edit != "D":
            role = (
                int(digits[row_idx]) % TRUNCATED
                if edit == "K"
                else _EXPECTED_ROLE[state]
            )
            source_rows.append(row_idx)
            new_roles.append(None if edit == "K" else ROLES[role])
            state = role + 1
    return source_rows, new_roles
