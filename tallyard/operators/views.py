"""Changing a table through a view of some of its columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyard.operators import changes


class HiddenColumnError(Exception):
    """A change through a view names a column that the view does not show."""


@dataclass(frozen=True)
class ColumnView:
    """Some columns of a base table, through which the table can be changed without seeing the others."""

    base: DataFrame
    visible: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.base.select(*self.visible)

    def update(self, assignments: Mapping[str, object], where: Column) -> DataFrame:
        """The base table after an update that reads and sets visible columns only."""
        self._require_visible(
            where, *map(col, assignments), *map(lit, assignments.values())
        )
        return changes.update(self.base, assignments, where)

    def delete(self, where: Column) -> DataFrame:
        """The base table without the whole rows that a condition on visible columns picks."""
        self._require_visible(where)
        return changes.delete(self.base, where)

    def _require_visible(self, *expressions: Column) -> None:
        # A filter would reach through the projection for a column that it lacks; a further select does not.
        try:
            self.rows.select(*expressions)
        except AnalysisException as error:
            if (error.getCondition() or "").startswith(
                ("UNRESOLVED_COLUMN", "MISSING_ATTRIBUTES")
            ):
                raise HiddenColumnError(
                    f"The view shows only: {', '.join(self.visible)}"
                ) from error
            raise
