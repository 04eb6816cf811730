"""Billing system codes and the default fiscal year for reports."""

from dataclasses import dataclass

DEFAULT_YEAR = 2024

# Date formats for years 1753 to 9999, as (regex, replacement) pairs that normalise to year-month-day order.
_YEAR = r"(175[3-9]|17[6-9]\d|1[89]\d\d|[2-9]\d{3})"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DAY_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}( {_TIME})?", "$3-$2-$1$4"
MONTH_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}( {_TIME})?", "$3-$1-$2$4"
ISO = rf"{_YEAR}-\d\d-\d\d([ T]{_TIME})?", "$0"
COMPACT = rf"{_YEAR}(\d\d)(\d\d)", "$1-$2-$3"


@dataclass(frozen=True)
class Codes:
    """Installation-specific ids, date formats and labels used by the billing system."""

    # Document types.
    order_type: int = 1400002
    invoice_type: int = 1400004
    credit_note_type: int = 1400049

    # An order with any other non-null status is live.
    superseded_status: int = 1400029
    abandoned_status: int = 1405149

    # Custom fields: activity domain, start date, end date and contract amount.
    domain_field: int = 33
    start_field: int = 34
    end_field: int = 35
    contract_field: int = 43
    date_spellings: tuple[tuple[str, str], ...] = (DAY_FIRST, ISO, COMPACT)

    # Report labels.
    unregistered_category: str = "5"
    third_party_yes: str = "Oui"
    third_party_no: str = "Non"

    @property
    def date_fields(self) -> tuple[int, int]:
        """Ids of the custom fields that hold an order's training period."""
        return self.start_field, self.end_field

    @property
    def report_fields(self) -> tuple[int, int, int, int]:
        """Ids of the custom fields included in the report."""
        return self.domain_field, self.start_field, self.end_field, self.contract_field
