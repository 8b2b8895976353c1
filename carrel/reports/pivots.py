"""Cross-tabs of quantity over two dimension attributes."""

from dataclasses import dataclass

from carrel.operators.crosstab import CrossTab, crosstab
from carrel.warehouse import Warehouse


@dataclass(frozen=True)
class Pivot:
    """A named cross-tab with ``down`` as the row attribute and ``across`` as the column attribute."""

    name: str
    down: str
    across: str

    def of(self, warehouse: Warehouse) -> CrossTab:
        return crosstab(
            warehouse.usage(self.down, self.across), self.down, self.across, "quantity"
        )


RESOURCE_BY_YEAR = Pivot("resource_by_year", "resource_type", "year")
DEPARTMENT_BY_RESOURCE = Pivot(
    "department_by_resource", "department_name", "resource_type"
)
STUDENT_BY_CATEGORY = Pivot("student_by_category", "student_type", "resource_category")
MONTH_BY_DEPARTMENT = Pivot("month_by_department", "month_name", "department_name")
STANDARD_PIVOTS = (
    RESOURCE_BY_YEAR,
    DEPARTMENT_BY_RESOURCE,
    STUDENT_BY_CATEGORY,
    MONTH_BY_DEPARTMENT,
)
