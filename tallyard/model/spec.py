"""Dataclasses for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        type: Spark SQL type of the stored column.
        offered_as: type of the column in raw input, if different from ``type``.
        required: whether the column has a NOT NULL constraint.
        max_length: maximum string length in characters (Unicode code points).
        padded: whether trailing spaces are padding, which is trimmed and does not count toward the length.
        unsigned: whether values must fit in an unsigned 32-bit integer.
        generated: whether the value is auto-generated when the input does not provide one.
        default: value to use when the input omits this column.
        parent: table that this column references as a foreign key.
    """

    name: str
    type: str = "string"
    offered_as: str | None = None
    required: bool = True
    max_length: int | None = None
    padded: bool = False
    unsigned: bool = False
    generated: bool = False
    default: str | int | bool | None = None
    parent: TableSpec | None = None

    @property
    def offered_type(self) -> str:
        return self.offered_as or self.type


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints, which are enforced by the constraint operators rather than by storage.

    Attributes:
        key: the primary key, which may be duplicated or null in raw input.
        row_id: a unique, non-null column that identifies a raw row and defines arrival order.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    row_id: str | None = None

    def __post_init__(self) -> None:
        for column in (self.key, self.row_id):
            if column is not None and column not in self.columns:
                raise ValueError(f"{self.name} has no column {column!r}")

    def with_key_rules_only(self) -> TableSpec:
        """Return a copy with only the primary key and foreign key constraints, and NOT NULL on those columns."""
        fields = (
            Field(
                field.name,
                field.offered_type,
                required=field.name == self.key or field.parent is not None,
                parent=field.parent and field.parent.with_key_rules_only(),
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """All columns except the primary key and the row id."""
        return [
            column for column in self.columns if column not in (self.key, self.row_id)
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key_may_repeat(self) -> bool:
        """Whether the table has a primary key other than the row id, which therefore needs a uniqueness check."""
        return self.key not in (None, self.row_id)

    @property
    def generates_key(self) -> bool:
        return any(field.generated and field.name == self.key for field in self.fields)

    @property
    def schema(self) -> str:
        """DDL schema of the stored table."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def offered_schema(self) -> str:
        """DDL schema of the table's raw input."""
        return ", ".join(
            f"`{field.name}` {field.offered_type}" for field in self.fields
        )
