"""A job's pending changes to the stored tables, held as uncommitted DataFrames."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratebook.tables import Tables
from ratebook.toolkit.combine import append_rows, union_all, upsert_rows, anti_join


class Upsert(NamedTuple):
    """Rows that replace all stored rows with the same key. Key columns must not contain nulls.

    removed: additional keys whose stored rows are deleted.
    Draft elements and params carry their card ID in an extra `owner` column.
    """

    rows: DataFrame
    key: list[str]
    removed: DataFrame | None = None

    def applied_to(self, target: DataFrame) -> DataFrame:
        remaining_rows = (
            target
            if self.removed is None
            else anti_join(target, self.removed, self.key)
        )
        return upsert_rows(remaining_rows, self.rows.drop("owner"), self.key)


@dataclass(frozen=True)
class Changes:
    """Changes by table name. Upserts apply before appends; a replaced table cannot be upserted.

    final: the tables whose appended rows are immutable, such as those of published versions.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    upsert: dict[str, Upsert] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    final: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        if conflicts := self.replace.keys() & self.upsert.keys():
            raise ValueError(
                f"{', '.join(sorted(conflicts))} cannot be replaced and upserted at once."
            )

    @classmethod
    def publishing(
        cls,
        appends: dict[str, DataFrame],
        draft_upserts: dict[str, Upsert] | None = None,
    ) -> "Changes":
        """Build a change set that appends immutable rows and optionally upserts drafts."""
        return cls(upsert=draft_upserts or {}, append=appends, final=frozenset(appends))

    @property
    def appended(self) -> Tables:
        """Only the appended rows, keyed by table name."""
        return Tables(self.append.__getitem__)

    def applied_to(self, tables: Tables) -> Tables:
        """Return the tables as they would be after committing these changes."""

        def read_table(name: str) -> DataFrame:
            df = self.replace[name] if name in self.replace else tables[name]
            if name in self.upsert:
                df = self.upsert[name].applied_to(df)
            return append_rows(df, self.append[name]) if name in self.append else df

        return Tables(read_table)

    def then(self, other: "Changes") -> "Changes":
        """Chain `other` after these changes as one change set. Neither may replace or delete rows."""
        upserts = [*self.upsert.values(), *other.upsert.values()]
        if (
            self.replace
            or other.replace
            or any(op.removed is not None for op in upserts)
        ):
            raise ValueError("Only plain upserts and appends can be chained.")
        upsert = dict(self.upsert)
        append = dict(self.append)
        for name, (df, key, _) in other.upsert.items():
            merged = upsert_rows(upsert[name].rows, df, key) if name in upsert else df
            upsert[name] = Upsert(merged, key)
            if name in append and name not in self.final:
                append[name] = anti_join(append[name], df, key)
        for name, df in other.append.items():
            append[name] = union_all([append[name], df]) if name in append else df
        mutable_tables = (self.append.keys() - self.final) | (
            other.append.keys() - other.final
        )
        return Changes(
            upsert=upsert, append=append, final=frozenset(append) - mutable_tables
        )
