"""Keep a materialized daily dashboard in sync with a warehouse as loads are added, replaced or dropped.

Each committed fact directory is read once, as a separate stream. Its daily totals are stored alongside the
dashboard, so when the directory is dropped from the warehouse, metrics are recomputed without rescanning facts.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame

from carrel.reports.dashboards import DAILY_DASHBOARD, daily_kpis, merge_days
from carrel.schema import DAILY_TOTALS, DATES, FACTS, Table
from carrel.sources.parquet import is_plain_table, stream_folder
from carrel.sources.scratch import materialize
from carrel.sources.store import BASE_PART, TableStore, Transaction, new_part_name
from carrel.streaming.sink import start_stream
from carrel.warehouse import Warehouse

MERGED_TOTALS = Table("merged_totals", DAILY_TOTALS.schema)

_GRAIN = ("load_id", "date_key", "is_session", "is_booking")
_CALENDAR_VERSION_KEY = "daily_dashboard.calendar"


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:15]


def _get_calendar_version(warehouse: Warehouse) -> int:
    return int(_digest(*sorted(warehouse.snapshot.parts(DATES).values())), 16)


def _update_daily_metrics(
    changes: Transaction, warehouse: Warehouse, totals_df: DataFrame
) -> None:
    merge_days(
        changes,
        daily_kpis(
            Warehouse(warehouse.snapshot, summaries={frozenset(_GRAIN): totals_df})
        ),
    )
    changes.marks[_CALENDAR_VERSION_KEY] = _get_calendar_version(warehouse)


def _merge_batch(
    warehouse: Warehouse, part: str, changes: Transaction, batch: DataFrame
) -> None:
    totals_df = materialize(warehouse.with_facts(batch).totals(*_GRAIN))
    changes.put(
        MERGED_TOTALS,
        f"{_digest(warehouse.snapshot.parts(FACTS)[part])} {new_part_name()}",
        totals_df,
    )
    _update_daily_metrics(
        changes,
        warehouse,
        (
            totals_df.where(~warehouse.is_separate_load)
            if part == BASE_PART
            else totals_df
        ),
    )


def _recompute_if_stale(changes: Transaction, warehouse: Warehouse) -> None:
    """Recompute daily metrics if previously merged facts were removed or the date dimension has changed."""
    fact_parts = {
        _digest(path): part for part, path in warehouse.snapshot.parts(FACTS).items()
    }
    source_parts = {
        name: fact_parts.get(name.split()[0]) for name in changes.parts(MERGED_TOTALS)
    }
    base_df = changes.read(
        MERGED_TOTALS,
        (name for name, part in source_parts.items() if part == BASE_PART),
    )
    incremental_df = changes.read(
        MERGED_TOTALS,
        (name for name, part in source_parts.items() if part not in (BASE_PART, None)),
    )
    calendar_version = _get_calendar_version(warehouse)
    has_removed_facts = (
        None in source_parts.values()
        or not base_df.where(warehouse.is_separate_load).isEmpty()
    )
    if (
        has_removed_facts
        or changes.marks.get(_CALENDAR_VERSION_KEY, calendar_version)
        != calendar_version
    ):
        changes.keep(MERGED_TOTALS, set(filter(source_parts.get, source_parts)))
        changes.clear(DAILY_DASHBOARD)
        _update_daily_metrics(
            changes,
            warehouse,
            base_df.where(~warehouse.is_separate_load).unionByName(incremental_df),
        )


def refresh_dashboard(
    warehouse: Warehouse, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream unprocessed facts into the dashboard at ``location`` and return it. Call this after each load.

    An interrupted refresh resumes on the next call. Facts from uncommitted loads are never read.
    """
    store = TableStore(warehouse.spark, location)
    with store.transaction() as changes:
        _recompute_if_stale(changes, warehouse)
    for part, path in warehouse.snapshot.parts(FACTS).items():
        stream_name = f"facts-{_digest(path)}"
        # Store parts are immutable, but a plain table may receive new files.
        if (
            is_plain_table(FACTS, path)
            or f"{stream_name}.finished" not in changes.marks
        ):
            facts_df = stream_folder(warehouse.spark, FACTS, path, files_per_batch)
            projected_df = facts_df.select(
                "load_id",
                "date_key",
                "room_key",
                "duration_minutes",
                "quantity",
                "purpose",
            )
            start_stream(
                projected_df,
                location,
                stream_name,
                partial(_merge_batch, warehouse, part),
                every=None,
            ).awaitTermination()
            with store.transaction() as changes:
                changes.marks[f"{stream_name}.finished"] = 1
    return changes.read(DAILY_DASHBOARD)
