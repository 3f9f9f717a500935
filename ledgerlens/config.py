"""Audit configuration."""

from dataclasses import dataclass
from typing import Literal, get_args

from ledgerlens.functions.times import TimeWindow

FuzzyScope = Literal["missing_id", "unmatched_id", "off"]
DigitRule = Literal["significant", "integer_part"]
Basis = Literal["counts", "proportions"]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_choice(name: str, value: str, choices: object) -> None:
    _require(
        value in get_args(choices),
        f"{name} must be one of {get_args(choices)}: {value!r}",
    )


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching ledger rows to bank rows.

    Attributes:
        null_ids_match: Compare IDs with null-safe equality, so that rows without an ID match
            each other.
        fuzzy_scope: Which rows are fuzzy-matched by description: those without an ID, those with
            an unmatched ID, or none.
        min_score: Similarity threshold, 0 to 100. A match must score strictly above it.
        window_days: Maximum number of whole days between a ledger row and a bank row.
        within: Blocking keys, such as ``account_id``. Descriptions are compared only between rows
            with equal values in these columns, which avoids most comparisons on very dense books.
    """

    null_ids_match: bool = False
    fuzzy_scope: FuzzyScope = "missing_id"
    min_score: int = 80
    window_days: int = 2
    within: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require_choice("fuzzy_scope", self.fuzzy_scope, FuzzyScope)
        _require(0 <= self.min_score <= 100, "min_score must lie between 0 and 100")
        _require(self.window_days >= 0, "window_days must not be negative")
        _require(
            not (self.null_ids_match and self.fuzzy_scope == "missing_id"),
            "rows without an ID are matched either with each other or by description, not both",
        )

    @property
    def window(self) -> TimeWindow:
        return TimeWindow.whole_days(self.window_days)


@dataclass(frozen=True)
class BenfordSettings:
    """Settings for the Benford's law test on leading digits.

    Attributes:
        digit_rule: ``significant`` uses the first non-zero digit. ``integer_part`` uses the
            first digit of the integer part, so amounts below 1 fall into no digit bucket.
        basis: ``counts`` is Pearson's chi-square test. ``proportions`` ignores the row count, so
            it flags only large deviations.
        min_rows: Minimum number of amounts required to run the test.
        alpha: Significance level. A p-value below it is flagged as an anomaly.
    """

    digit_rule: DigitRule = "significant"
    basis: Basis = "counts"
    min_rows: int = 30
    alpha: float = 0.05

    def __post_init__(self) -> None:
        _require_choice("digit_rule", self.digit_rule, DigitRule)
        _require_choice("basis", self.basis, Basis)
        _require(self.min_rows >= 1, "min_rows must be at least 1")
        _require(0 < self.alpha < 1, "alpha must lie between 0 and 1")


@dataclass(frozen=True)
class RiskSettings:
    """Isolation forest hyperparameters, including the fraction of rows to flag."""

    contamination: float = 0.05
    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.contamination <= 0.5, "contamination must lie in (0, 0.5]")
        _require(self.trees >= 1, "trees must be at least 1")
        _require(self.sample_size >= 2, "sample_size must be at least 2")


@dataclass(frozen=True)
class AuditConfig:
    """Top-level audit settings. ``enforce_id_format`` treats a malformed ID as an input error."""

    enforce_id_format: bool = True
    matching: MatchSettings = MatchSettings()
    benford: BenfordSettings = BenfordSettings()
    risk: RiskSettings = RiskSettings()


# Default preset with all checks fully enabled.
THOROUGH = AuditConfig()

# Preset for small, manually maintained books: accepts any ID format, matches by ID only, and
# flags only large deviations in the Benford test.
LENIENT = AuditConfig(
    enforce_id_format=False,
    matching=MatchSettings(null_ids_match=True, fuzzy_scope="off"),
    benford=BenfordSettings(digit_rule="integer_part", basis="proportions"),
)
