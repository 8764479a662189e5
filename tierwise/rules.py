"""Global business rules. Segment-specific rules are stored in the ``segment_policy`` table."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Rules:
    """Configuration for qualifying orders, active reps and monetary reporting.

    Attributes:
        confirmed_states: Order states that count as a sale, matched exactly.
        selling_companies: Companies whose orders and exchange rates are included.
        employing_companies: Companies whose open contracts make a rep active.
        currency: Code of the currency that all amounts are converted to.
        currency_symbol: Prefix for formatted amounts.
        spend_quantile: Quantile of a rep's portfolio at or above which spend counts as high.
        repeats_add_money: Whether duplicate order rows each contribute to total spend.
            An order counts once towards frequency either way.
    """

    confirmed_states: tuple[str, ...] = ("sale", "done")
    selling_companies: tuple[int, ...] = (1, 5)
    employing_companies: tuple[int, ...] = (1, 5, 7)
    currency: str = "GTQ"
    currency_symbol: str = "Q"
    spend_quantile: float = 0.6
    repeats_add_money: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.spend_quantile <= 1:
            raise ValueError(
                f"spend_quantile must be from 0 to 1, not {self.spend_quantile}"
            )

    @classmethod
    def from_toml(cls, path: str) -> Rules:
        """Load rules from a local TOML file, using the defaults for missing keys."""
        overrides = tomllib.loads(Path(path).read_text("utf-8"))
        return cls(
            **{
                key: tuple(v) if isinstance(v, list) else v
                for key, v in overrides.items()
            }
        )


DEFAULT_RULES = Rules()
