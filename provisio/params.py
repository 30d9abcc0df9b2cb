"""Run parameters shared by every step of the credit-loss pipeline.

The numbers here are business choices (snapshot date, sample split, scenario
weights and shocks, overlay factors, floors).  Ladders that map a value to a
band live next to the operator that uses them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

AS_OF = dt.date(2025, 6, 30)

# Scenario names as stored after normalisation, in reporting order.
SCENARIOS = ("baseline", "adverse", "severely_adverse")

# Probability weights of the three macro scenarios, matched by name.
SCENARIO_WEIGHTS = {"baseline": 0.60, "adverse": 0.30, "severely_adverse": 0.10}

# Canonical product codes.
PRODUCTS = ("MORTGAGE", "HELOC", "AUTO_LOAN", "CREDIT_CARD", "PERSONAL_LOAN", "OTHER")

# Valid Canadian province and territory codes.
PROVINCES = ("AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE", "QC", "SK", "YT")


@dataclass(frozen=True)
class RunParams:
    """Parameters of one month-end run."""

    as_of: dt.date = AS_OF
    train_end: dt.date = dt.date(2023, 12, 31)
    validate_end: dt.date = dt.date(2024, 6, 30)
    weights: dict = field(default_factory=lambda: dict(SCENARIO_WEIGHTS))
    # Exposure formula for mortgages: 'annuity' (outstanding balance) or
    # 'as_written' (principal repaid, the original formula).
    mortgage_exposure: str = "annuity"
    # Lifetime ECL survival weighting: 'as_written' applies survival on top of
    # marginal PDs that already include it; 'once' applies it once.
    survival: str = "as_written"
    # Clamp LTV to [0, 1] during cleaning.
    clamp_ltv: bool = True
    # Seed of the hash-based uniform number attached to each loan.
    seed: int = 42


DEFAULT_PARAMS = RunParams()
