"""Deriving a change log from a snapshot of final states."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.business_time import MICROS_PER_HOUR


@dataclass(frozen=True)
class Milestone:
    """A state in a record's lifecycle.

    Attributes:
        state: The name of the state.
        after: The base timestamp column used to compute when the state was entered.
        hours: The offset from the base timestamp.
        implied_by: The final states that imply this one was reached; ``None`` for all records.
        knows: Columns populated in this state and set to null in states that don't list them.
    """

    state: str
    after: str
    hours: int = 0
    implied_by: tuple[str, ...] | None = None
    knows: tuple[str, ...] = ()


def states_reached(milestones: Sequence[Milestone], state: str) -> Column:
    """Return the array of states that a record has passed through, given its final ``state``."""
    reached = (
        (
            F.lit(milestone.state)
            if milestone.implied_by is None
            else F.when(F.col(state).isin(*milestone.implied_by), milestone.state)
        )
        for milestone in milestones
    )
    return F.array_except(F.array(*reached), F.array(F.lit(None).cast("string")))


def expand_milestones(
    snapshot: DataFrame, milestones: Sequence[Milestone], state: str, time: str
) -> DataFrame:
    """Emit one full row image per milestone each record reached, in one scan with no shuffle.

    ``state`` is set to the milestone's state, and the new ``time`` column to when it was entered.
    ``time`` is null if the milestone's base timestamp is null.
    """
    current_state = F.col(state)
    entry_times = [
        F.when(
            current_state == milestone.state,
            F.unix_micros(milestone.after) + milestone.hours * MICROS_PER_HOUR,
        )
        for milestone in milestones
    ]
    column_updates = {time: F.timestamp_micros(F.coalesce(*entry_times))}
    for column in {column for milestone in milestones for column in milestone.knows}:
        populated_states = [
            milestone.state for milestone in milestones if column in milestone.knows
        ]
        column_updates[column] = F.when(
            current_state.isin(populated_states), F.col(column)
        )
    versions = snapshot.withColumn(state, F.explode(states_reached(milestones, state)))
    return versions.withColumns(column_updates)
