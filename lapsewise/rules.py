"""Business rules and column mappings that must be consistent across all jobs in a study."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date

from lapsewise.functions.text import quoted


@dataclass(frozen=True)
class StudyRules:
    """Parameters that define subscriptions, churn and positive labels.

    Attributes:
        expiry_floor: transactions that expire on or before this date are ignored.
        study_end: the end of the observation period; sessions still active on this date are censored.
        churn_threshold_days: a membership gap longer than this many days counts as churn.
        horizon_days: an observation is positive if its session churns in fewer days than this.
    """

    expiry_floor: date = date(2015, 1, 1)
    study_end: date = date(2017, 3, 1)
    churn_threshold_days: int = 30
    horizon_days: int = 30

    def __post_init__(self) -> None:
        if self.churn_threshold_days < 0:
            raise ValueError("churn_threshold_days must not be negative")
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be positive")

    def as_text(self) -> dict[str, str]:
        """Serialize the rules to strings keyed by field name, for storing as table metadata."""
        return {name: str(value) for name, value in asdict(self).items()}

    @classmethod
    def from_text(cls, rules: Mapping[str, str]) -> "StudyRules":
        """Parse rules from ISO date and integer strings keyed by field name, using defaults for missing keys."""
        parsers = {
            field.name: date.fromisoformat if field.type is date else int
            for field in fields(cls)
        }
        return cls(**{name: parsers[name](text) for name, text in rules.items()})


@dataclass(frozen=True)
class TransactionColumns:
    """Names of the transaction columns used for sessionization. Other columns pass through.

    Transactions with the same user and date are ordered by `tie_breakers`, then by expiry, then by the
    remaining columns in schema order, so sessions never depend on the input row order.
    """

    user: str = "msno"
    date: str = "transaction_date"
    expiry: str = "membership_expire_date"
    tie_breakers: tuple[str, ...] = ()

    @property
    def in_sql(self) -> tuple[str, str, str]:
        """The user, date and expiry column names as quoted SQL identifiers."""
        return quoted(self.user), quoted(self.date), quoted(self.expiry)

    def same_day_order(self, columns: list[str]) -> list[str]:
        """Return `columns` in tie-breaking order, excluding the user and date columns."""
        ordered_columns = dict.fromkeys([*self.tie_breakers, self.expiry, *columns])
        return [name for name in ordered_columns if name not in (self.user, self.date)]


DEFAULT_RULES = StudyRules()
DEFAULT_COLUMNS = TransactionColumns()
