"""Read a snapshot of the six star schema tables and aggregate usage by any of their attributes."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import rules
from carrel.concurrency import run_concurrently
from carrel.operators.frames import union_all
from carrel.operators.joins import JoinKey, broadcast_if_small, lookup
from carrel.schema import (
    ALL_DIMENSIONS,
    DAILY_GRAIN,
    DAILY_TOTALS,
    FACT_TYPE_FLAGS,
    FACTS,
    LOAD_AUDIT,
    QUARANTINED_ROWS,
    STAR_TABLES,
    TIME_SLOTS,
    Dimension,
    Table,
    get_dimension_for_table,
    get_dimension_for_attribute,
)
from carrel.sources.scratch import materialize
from carrel.sources.store import BASE_PART, Snapshot, TableStore

LAST_LOAD_ID_KEY = "warehouse.last_load_id"

_LOAD_PART_PREFIX = "load-"


def load_part_name(load_id: int) -> str:
    """Return the name of the part that holds a load's rows in the fact, quarantine and audit tables."""
    return f"{_LOAD_PART_PREFIX}{load_id}"


def totals_part_name(fact_path: str) -> str:
    """Return the ``DAILY_TOTALS`` part name for a fact directory.

    Rewritten facts get a new directory, so stored totals never go stale.
    """
    return "/".join(fact_path.split("/")[-2:])


def build_fact_type_flags() -> dict[str, Column]:
    """Build the fact type flags. A booking's purpose is free text, so it can also count as a loan or session."""
    return {
        "is_loan": F.col("purpose") == rules.LOAN_PURPOSE,
        "is_session": F.col("purpose") == rules.SESSION_PURPOSE,
        "is_booking": F.col("room_key").isNotNull(),
    }


def _facts_to_totals(facts: DataFrame) -> DataFrame:
    """Add type flags and measures so that each fact can be treated as a single-row aggregate."""
    measures = {
        "facts": F.lit(1),
        "minutes": F.col("duration_minutes"),
        "min_quantity": F.col("quantity"),
        "max_quantity": F.col("quantity"),
    }
    return facts.withColumns({**build_fact_type_flags(), **measures})


def _group_by_dimension(attributes: Iterable[str]) -> dict[Dimension, list[str]]:
    grouped: dict[Dimension, list[str]] = {}
    for name in dict.fromkeys(attributes):
        grouped.setdefault(get_dimension_for_attribute(name), []).append(name)
    return grouped


class Warehouse:
    """A snapshot of the fact table and its five dimensions."""

    def __init__(
        self,
        snapshot: Snapshot,
        facts: DataFrame | None = None,
        summaries: Mapping[frozenset[str], DataFrame] | None = None,
    ) -> None:
        self.snapshot = snapshot
        self.spark = snapshot.spark
        self._other_facts = facts
        self._summaries = summaries or {}

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``location`` as of ``version``, defaulting to the latest."""
        snapshot = TableStore(spark, location).snapshot(version)
        if not any(map(snapshot.has, STAR_TABLES)):
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return cls(snapshot)

    def with_facts(self, facts: DataFrame) -> "Warehouse":
        """Return a warehouse with the same dimensions and the given facts, such as a subset or newly arrived rows."""
        return Warehouse(self.snapshot, facts)

    def summarized(self, *grains: Sequence[str]) -> "Warehouse":
        """Return a copy with totals materialized at each grain, for reuse by queries at that grain or a coarser one."""
        summaries = run_concurrently(
            self.spark, *(partial(materialize, self.totals(*grain)) for grain in grains)
        )
        return Warehouse(
            self.snapshot,
            self._other_facts,
            dict(zip(map(frozenset, grains), summaries)),
        )

    def create_views(self) -> None:
        """Register this snapshot's tables as temporary views of the same name for ``spark.sql``."""
        for table in (*STAR_TABLES, TIME_SLOTS, QUARANTINED_ROWS, LOAD_AUDIT):
            df = self.facts if table is FACTS else self.snapshot.read(table)
            df.createOrReplaceTempView(table.name)

    @cached_property
    def facts(self) -> DataFrame:
        return (
            self._facts_in(self.snapshot.parts(FACTS))
            if self._other_facts is None
            else self._other_facts
        )

    @property
    def separate_loads(self) -> list[int]:
        """IDs of the loads stored in their own part. All other loads share the base part."""
        parts = self.snapshot.parts(FACTS)
        return [
            int(part.removeprefix(_LOAD_PART_PREFIX))
            for part in parts
            if part != BASE_PART
        ]

    @property
    def is_separate_load(self) -> Column:
        """Whether ``load_id`` is in ``separate_loads``.

        The longest run of consecutive IDs, such as those written by a stream, becomes a range predicate.
        """
        groups = groupby(
            enumerate(sorted(self.separate_loads)), lambda entry: entry[1] - entry[0]
        )
        runs = [[load_id for _, load_id in run] for _, run in groups] or [[]]
        longest_run, *other_runs = sorted(runs, key=len, reverse=True)
        in_other_runs = F.col("load_id").isin(
            [load_id for run in other_runs for load_id in run]
        )
        return (
            F.col("load_id").between(longest_run[0], longest_run[-1]) | in_other_runs
            if longest_run
            else in_other_runs
        )

    @property
    def base_facts(self) -> DataFrame:
        return self._facts_in([BASE_PART])

    def facts_of(self, load_id: int) -> DataFrame:
        """Return the facts for one load, scanning only its own part if it has one."""
        if load_id in self.separate_loads:
            return self._facts_in([load_part_name(load_id)])
        return self.base_facts.where(F.col("load_id") == load_id)

    def last_load_id(self) -> int:
        """Return the highest load ID, or 0 if there is none. Scans the facts only if no load has recorded it yet."""
        last_known_id = self.snapshot.marks.get(LAST_LOAD_ID_KEY)
        if last_known_id is None:
            last_known_id = self.base_facts.agg(F.max("load_id")).first()[0]
        return max(
            self.separate_loads + ([] if last_known_id is None else [last_known_id]),
            default=0,
        )

    def dimension(self, table: Table) -> DataFrame:
        """Read a dimension table. Raise if it is missing, since joins would otherwise silently return no rows."""
        if not self.snapshot.has(table):
            raise FileNotFoundError(f"The warehouse has no table {table.name}")
        return self.snapshot.read(table)

    def members(self, table: Table, *attributes: str) -> DataFrame:
        """Select a dimension's key, aliased to the fact table's foreign key, and the given attributes."""
        dimension = get_dimension_for_table(table)
        return self.dimension(table).select(
            F.col(dimension.key).alias(dimension.fact_key), *attributes
        )

    def facts_with(self, *attributes: str, optional: Sequence[str] = ()) -> DataFrame:
        """Join the given dimension attributes onto the facts, for queries that ``usage`` cannot answer.

        Dimensions for ``attributes`` are inner-joined, which drops unmatched facts. Dimensions needed only for
        ``optional`` are left-joined, which yields nulls instead.
        """
        required = _group_by_dimension(attributes)
        requested = _group_by_dimension([*attributes, *optional])
        df = self.facts
        # The room and student joins may need a shuffle, so run them first, while the rows are still narrow.
        for dimension in reversed(ALL_DIMENSIONS):
            if dimension in requested:
                members = self.members(dimension.table, *requested[dimension])
                how = "inner" if dimension in required else "left"
                df = lookup(df, members, JoinKey(self.facts, dimension.fact_key), how)
        return df

    def totals(self, *grain: str) -> DataFrame:
        """Aggregate the facts by the given keys and fact type flags.

        The measures are ``facts`` (a count), ``quantity`` and ``minutes`` (sums), ``min_quantity`` and
        ``max_quantity``. Spark prunes unused measures and pushes filters on the grain down to the scan.
        """
        grouped = self._smallest_source(set(grain)).groupBy(*grain)
        return grouped.agg(
            F.sum("facts").alias("facts"),
            F.sum("quantity").alias("quantity"),
            F.sum("minutes").alias("minutes"),
            F.min("min_quantity").alias("min_quantity"),
            F.max("max_quantity").alias("max_quantity"),
        )

    def usage(self, *columns: str, **filters: object) -> DataFrame:
        """Return ``totals`` joined with dimension attributes, ready to be grouped by them.

        ``columns`` are dimension attributes or fact type flags; ``filters`` are equality filters on
        attributes. Only the dimensions with a requested attribute are joined, and facts with no match in
        them are dropped. Aggregating before the joins avoids skew: a student or day with a third of the
        facts is reduced to a few rows.
        """
        type_flags = [name for name in columns if name in FACT_TYPE_FLAGS]
        attributes = _group_by_dimension(
            name for name in [*columns, *filters] if name not in type_flags
        )
        usage = self.totals(
            *type_flags, *(dimension.fact_key for dimension in attributes)
        )
        for dimension, names in attributes.items():
            members = self.members(dimension.table, *names)
            if conditions := [
                F.col(name) == filters[name] for name in names if name in filters
            ]:
                members = members.where(reduce(and_, conditions))
            if conditions and dimension.fact_key == FACTS.filed_by:
                # The join implies this filter, but only an explicit filter lets the fact scan skip row groups.
                # With min and max, Spark would merge both bounds into one subquery that cannot be pushed down.
                keys = members.select(dimension.fact_key)
                bounds = (
                    keys.orderBy(order(dimension.fact_key)).limit(1).scalar()
                    for order in (F.asc, F.desc)
                )
                usage = usage.where(F.col(dimension.fact_key).between(*bounds))
            usage = usage.join(broadcast_if_small(members), dimension.fact_key)
        return usage

    def _smallest_source(self, grain: set[str]) -> DataFrame:
        """Choose a source that rolls up to ``grain``, preferring a summary, then stored totals, then raw facts."""
        for summary_grain, summary in self._summaries.items():
            if grain <= summary_grain:
                return summary
        totals_parts = {
            part: totals_part_name(path)
            for part, path in self.snapshot.parts(FACTS).items()
        }
        stored_parts = {
            part: name
            for part, name in totals_parts.items()
            if name in self.snapshot.parts(DAILY_TOTALS)
        }
        if stored_parts and grain <= set(DAILY_GRAIN) and self._other_facts is None:
            unaggregated_facts = self._facts_in(
                totals_parts.keys() - stored_parts.keys()
            )
            return union_all(
                [
                    self._current_rows(DAILY_TOTALS, stored_parts),
                    _facts_to_totals(unaggregated_facts),
                ]
            )
        return _facts_to_totals(self.facts)

    def _facts_in(self, parts: Iterable[str]) -> DataFrame:
        return self._current_rows(FACTS, {part: part for part in parts})

    def _current_rows(self, table: Table, part_mapping: Mapping[str, str]) -> DataFrame:
        """Read parts of ``table``, given a mapping from fact parts to the corresponding parts of ``table``.

        If a load in the base part has been rerun, its own part supersedes its rows in the base part.
        """
        if BASE_PART not in part_mapping or not self.separate_loads:
            return self.snapshot.read(table, part_mapping.values())
        base_df = self.snapshot.read(table, [part_mapping[BASE_PART]])
        separate_loads_df = self.snapshot.read(
            table, (name for part, name in part_mapping.items() if part != BASE_PART)
        )
        return base_df.where(~self.is_separate_load).unionByName(separate_loads_df)
