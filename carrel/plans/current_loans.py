"""Maintain the latest state of each loan. The source sends a loan again when it is returned."""

from pyspark.sql import DataFrame

from carrel.operators.upsert import PartitionGranularity, TimePartitionedTable
from carrel.schema import LOANS, Table
from carrel.sources.store import TableStore

CURRENT_LOANS = Table("current_loans", LOANS.schema)

# Prefer the latest record, then one with a return date. The other columns are only deterministic tie-breakers.
_PRECEDENCE_COLUMNS = (
    "recorded_at",
    "return_date",
    "student_id",
    "book_isbn",
    "checkout_date",
    "department",
    "book_category",
)


def merge_loans(
    loans: DataFrame,
    location: str,
    granularity: PartitionGranularity = PartitionGranularity.MONTH,
) -> DataFrame:
    """Upsert a batch of loan records into the table at ``location`` and return the updated table."""
    with TableStore(loans.sparkSession, location).transaction() as transaction:
        TimePartitionedTable(CURRENT_LOANS, "recorded_at", granularity).upsert(
            transaction, loans, "transaction_id", _PRECEDENCE_COLUMNS
        )
    return transaction.read(CURRENT_LOANS)
