"""Business rules shared by all tables and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Date range of the extract. Tenure and recency are measured as of the snapshot date, never the current date.
CALENDAR_START = date(2010, 1, 1)
SNAPSHOT_DATE = date(2019, 10, 31)
DAYS_PER_YEAR = 365.25

# The only label value that indicates fraud.
FRAUD_LABEL = "Yes"

# The card-not-present and chip-read channels.
ONLINE_CHANNEL = "Online"
CHIP_CHANNEL = "Chip"

# Raw columns containing PII, secrets or corrupted data. Their values must never be stored or displayed.
SENSITIVE_COLUMNS = ("card_number", "cvv", "address", "latitude", "longitude", "zip")


@dataclass(frozen=True)
class Banding:
    """Binning rule for a column: a value gets the label of the first exclusive upper bound it falls below."""

    source: str
    below: dict[int, str]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        return [*self.below.values(), self.otherwise]


# Customer segments. Missing values fall into the last band; the credit bands are the standard FICO ranges.
CUSTOMER_BANDS = {
    "age_band": Banding(
        source="current_age",
        below={25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"},
        otherwise="65+",
    ),
    "income_band": Banding(
        source="yearly_income",
        below={30000: "<$30K", 50000: "$30-50K", 75000: "$50-75K", 100000: "$75-100K"},
        otherwise="$100K+",
    ),
    "credit_band": Banding(
        source="credit_score",
        below={
            580: "Poor (<580)",
            670: "Fair (580-669)",
            740: "Good (670-739)",
            800: "Very Good (740-799)",
        },
        otherwise="Excellent (800+)",
    ),
}

# Transaction amount bands. Unlike the customer bands, a missing or unparseable value gets no band.
AMOUNT_BANDS = Banding(
    source="amount",
    below={0: "Refund", 10: "<$10", 50: "$10-50", 250: "$50-250", 1000: "$250-1K"},
    otherwise="$1K+",
)

# Merchant category groups. Individual codes take precedence over ranges; range bounds are inclusive.
MCC_GROUP_CODES = {
    "Transport & Travel": (3722, 3771, 3775),
    "Dining": (5812, 5813, 5814),
}
MCC_GROUP_RANGES = {
    "Industrial & Manufacturing": (3000, 3999),
    "Transport & Travel": (4000, 4799),
    "Utilities & Telecom": (4800, 4999),
    "Retail & Grocery": (5000, 5499),
    "Automotive": (5500, 5599),
    "Clothing": (5600, 5699),
    "Specialty Retail": (5700, 5999),
    "Financial Services": (6000, 6299),
    "Personal Services": (7000, 7299),
    "Business & Entertainment": (7300, 7999),
    "Health & Professional": (8000, 8999),
}
OTHER_MCC_GROUP = "Other"
MCC_GROUPS = tuple(
    dict.fromkeys([*MCC_GROUP_RANGES, *MCC_GROUP_CODES, OTHER_MCC_GROUP])
)
