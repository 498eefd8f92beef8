"""The data model: raw sales, the four dimensions and the fact table."""

from __future__ import annotations

from dataclasses import dataclass

SALES_SCHEMA = (
    "sale_id bigint, branch_id bigint, branch_name string, dealer_id bigint, dealer_name string, "
    "model_id string, date_id date, sale_year int, units_sold int, revenue decimal(14,2), "
    "channel string, remarks string, ingested_at timestamp"
)

# Sentinel values that source systems send when the sale date is unknown.
PLACEHOLDER_DAYS = ("1970-01-01", "2099-12-31")


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from silver rows.

    ``attribute`` describes a member and is overwritten on change (SCD Type 1). ``renameable`` means
    rows with the same natural key can have conflicting values, which are resolved by ingestion time.
    """

    name: str
    natural_key: str
    attribute: str | None = None
    renameable: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def attributes(self) -> list[str]:
        return [self.attribute] if self.attribute else []

    @property
    def columns(self) -> list[str]:
        return [self.natural_key, *self.attributes, self.key]


DEALER = Dimension("dealer", "dealer_id", "dealer_name", renameable=True)
BRANCH = Dimension("branch", "branch_id", "branch_name", renameable=True)
MODEL = Dimension("model", "model_id", "model_category")
DATE = Dimension("date", "date_id")

# Listed in load order.
DIMENSIONS = (MODEL, BRANCH, DEALER, DATE)

NATURAL_KEYS = tuple(dimension.natural_key for dimension in DIMENSIONS)

FACT_TABLE = "fact_sales"
FACT_KEYS = (DEALER.key, BRANCH.key, MODEL.key, DATE.key)
FACT_MEASURES = ("revenue", "units_sold", "unit_price")
FACT_COLUMNS = (*FACT_KEYS, *FACT_MEASURES)

# Partition column for large tables; see functions.dates.period_of.
PERIOD = "period"

# Partial loads partition a dimension by surrogate key range, with this many keys per range.
KEY_RANGE, KEYS_PER_RANGE = "key_range", 1 << 20
