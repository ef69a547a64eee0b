"""Find the minimum-cost edits that make message roles alternate, using dynamic programming.

A message sequence is encoded as a string with one *role code* per message. A *cost vector* holds, for each state of
the role state machine, the minimum cost of completing the conversation from a given message.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# States of the pattern (s?(ua)+)? and their transitions, keyed by role code.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
# Code for any role other than system (s), user (u) or assistant (a). Uppercase codes mark truncated messages.
OTHER_ROLE = "o"
# Code for a message that can only be deleted.
UNUSABLE_MESSAGE = "-"

Vector = Sequence[float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free; ``truncated`` is added for each truncated message not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no edit may have a negative cost, and an insertion must cost something"
            )

    @property
    def ending(self) -> Vector:
        """The terminal cost vector: the cost of completing an unfinished exchange after the last message."""
        return (0, 2 * self.insert, self.insert, 0)


class Edit(NamedTuple):
    """An edit identified by its ``initial`` (Delete, Insert, Keep or Rerole), with its assigned ``role`` and next ``state``."""

    initial: str
    cost: int
    role: str | None
    state: int


class EditPlanner:
    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        role_codes = f"sua{OTHER_ROLE}"
        self._choices = {
            code: [sorted(self._edits_of(code, state)) for state in STATES]
            for code in role_codes + role_codes.upper() + UNUSABLE_MESSAGE
        }

    def transfer(self, role_codes: str) -> list[Vector]:
        """Return the transfer matrix used to chain segments: for each end state, the cost vector before ``role_codes``."""
        return [
            self._rewind(
                role_codes, [0 if state == end_state else math.inf for state in STATES]
            )
            for end_state in STATES
        ]

    def walk(
        self, role_codes: str, state: int, suffix_costs: Vector | None = None
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits starting from ``state``, breaking ties lexicographically by edit initials.

        ``suffix_costs`` is the cost vector after ``role_codes``; if omitted, the conversation ends there. For n
        messages, the backward pass checkpoints only every sqrt(n)-th cost vector. The forward pass recomputes the
        others one block at a time and picks the first edit that stays on an optimal path.
        """
        block_size = math.isqrt(len(role_codes)) + 1
        blocks = [
            role_codes[start : start + block_size]
            for start in range(0, len(role_codes), block_size)
        ]
        checkpoints = [suffix_costs or self._costs.ending]
        for block in reversed(blocks[1:]):
            checkpoints.append(self._rewind(block, checkpoints[-1]))

        for block in blocks:
            cost_vectors = [checkpoints.pop()]
            for code in reversed(block):
                cost_vectors.append(self._rewind(code, cost_vectors[-1]))
            for code in block:
                current_costs, next_costs, edit = (
                    cost_vectors.pop(),
                    cost_vectors[-1],
                    None,
                )
                while edit is None or edit.initial == "I":
                    edit = next(
                        edit
                        for edit in self._choices[code][state]
                        if edit.cost
                        + (current_costs if edit.initial == "I" else next_costs)[
                            edit.state
                        ]
                        == current_costs[state]
                    )
                    state = edit.state
                    yield edit
        while suffix_costs is None and self._costs.ending[state]:
            edit = self._insertion(state)
            state = edit.state
            yield edit

    def _rewind(self, role_codes: str, cost_vector: Vector) -> Vector:
        """Compute the cost vector before ``role_codes`` from the one after it (backward pass)."""
        insert_cost = self._costs.insert
        for code in reversed(role_codes):
            start, system, user, assistant = (
                min(
                    edit.cost + cost_vector[edit.state]
                    for edit in edits
                    if edit.initial != "I"
                )
                for edits in self._choices[code]
            )
            user = min(user, insert_cost + assistant)
            cost_vector = (
                min(start, insert_cost + user),
                min(system, insert_cost + user),
                user,
                min(assistant, insert_cost + user),
            )
        return cost_vector

    def _insertion(self, state: int) -> Edit:
        return Edit(
            "I",
            self._costs.insert,
            _EXPECTED_ROLES[state],
            _TRANSITIONS[state][_EXPECTED_ROLES[state][0]],
        )

    def _edits_of(self, code: str, state: int) -> Iterator[Edit]:
        yield Edit("D", self._costs.delete, None, state)
        yield self._insertion(state)
        if code != UNUSABLE_MESSAGE:
            penalty = self._costs.truncated * code.isupper()
            yield self._insertion(state)._replace(
                initial="R", cost=self._costs.rerole + penalty
            )
            if code.lower() in _TRANSITIONS[state]:
                yield Edit("K", penalty, None, _TRANSITIONS[state][code.lower()])
