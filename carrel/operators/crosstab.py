"""Wide cross-tabs with pivot columns derived from the data."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from carrel.sources.scratch import materialize


def _make_safe_column_names(labels: list[object]) -> list[str]:
    """Return positional column names, since labels may contain dots or backticks or differ only in case."""
    return [f"column_{index}" for index in range(len(labels))]


@dataclass(frozen=True)
class CrossTab:
    """A pivot table. ``wide`` has the row label, then one column per ``across`` value in ``labels``."""

    wide: DataFrame
    across: StructField
    labels: list[object]

    def cells(self, value_column: str) -> DataFrame:
        """Unpivot to one row per combination of row label and column label."""
        row_label = self.wide.columns[0]
        columns = _make_safe_column_names(self.labels)
        labels = F.lit(self.labels).cast(ArrayType(self.across.dataType))
        values_by_label = F.map_from_arrays(
            labels, F.array(*columns).cast("array<bigint>")
        )
        renamed = self.wide.toDF(row_label, *columns)
        return renamed.select(
            row_label, F.explode(values_by_label).alias(self.across.name, value_column)
        )

    def summary(self) -> DataFrame:
        """Return one row with the table's dimensions, zero-cell count, grand total and maximum cell value."""
        cell = F.col("cell")
        return self.cells("cell").agg(
            (F.count("*") / max(len(self.labels), 1)).cast("bigint").alias("row_count"),
            F.lit(len(self.labels)).cast("bigint").alias("column_count"),
            F.count_if(cell == 0).alias("zero_cells"),
            F.coalesce(F.sum(cell), F.lit(0)).alias("grand_total"),
            F.max(cell).alias("largest_cell"),
        )


def deduplicate_column_names(labels: Iterable[object]) -> list[str]:
    """Return unique column names. Spark is case-insensitive, so ``law`` after ``Law`` becomes ``law (2)``."""
    used_names, names = {""}, []
    for label in map(str, labels):
        candidates = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if candidate.upper().lower() not in used_names
        )
        used_names.add(name.upper().lower())
        names.append(name)
    return names


def crosstab(
    df: DataFrame, index_column: str, pivot_column: str, value_column: str
) -> CrossTab:
    """Sum the integers in ``value_column`` by ``index_column`` and ``pivot_column``, sorting both axes.

    Rows with a null label are dropped and empty cells are 0. Pivot values define the schema, so they are
    collected to the driver; exceeding ``spark.sql.pivotMaxValues`` raises an error instead of truncating.
    """
    sums = materialize(
        df.dropna(subset=[index_column, pivot_column])
        .groupBy(index_column, pivot_column)
        .agg(F.sum(value_column).alias(value_column))
    )
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(
        row[0] for row in sums.select(pivot_column).distinct().take(max_values + 1)
    )
    if len(labels) > max_values:
        raise ValueError(
            f"{pivot_column} has more than {max_values} values; raise spark.sql.pivotMaxValues for a wider table"
        )
    pivoted = (
        sums.groupBy(index_column).pivot(pivot_column, labels).sum(value_column)
        if labels
        else sums.select(index_column)
    )
    wide = (
        pivoted.toDF(index_column, *_make_safe_column_names(labels))
        .fillna(0)
        .orderBy(index_column)
    )
    return CrossTab(
        wide.toDF(*deduplicate_column_names([index_column, *labels])),
        sums.schema[pivot_column],
        labels,
    )
