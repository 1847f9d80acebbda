"""Market constants used as defaults by the jobs.

Every value here is a default parameter, never a hard-coded rule: each operator
that uses one accepts an argument to override it.
"""

from dataclasses import dataclass

# Resource-type code of battery storage in the disclosure reports.
STORAGE_TYPE = "PWRSTR"

# Hub used when a resource's own settlement point has no real-time price.
FALLBACK_HUB = "HB_COASTAL"

# Hub that stands for the whole market in basis and index calculations.
MARKET_HUB = "HB_HUBAVG"

# Length of one dispatch run and of one real-time settlement interval, in minutes.
DISPATCH_MINUTES = 5
RT_INTERVAL_MINUTES = 15

# Reserve services settled from the day-ahead disclosure, in output order.
DAM_SERVICES = ("REGUP", "REGDOWN", "RRS", "ECRS", "NONSPIN")

# Products of the day-ahead ancillary-service clearing price report, in column order.
AS_PRICE_PRODUCTS = ("REGUP", "REGDN", "RRSPFR", "RRSUFR", "RRSFFR", "NSPIN", "ECRS", "ECRSM", "ECRSS")

# Keywords that mark a storage-looking name, matched case-insensitively.
STORAGE_NAME_TOKENS = ("bess", "battery", "storage", "esr")


@dataclass(frozen=True)
class BatteryConfig:
    """Battery used by the arbitrage valuations: power, hours of storage and efficiency."""

    power_mw: float = 100.0
    duration_hours: float = 2.0
    round_trip_efficiency: float = 0.85
    min_spread: float = 5.0

    @property
    def capacity_mwh(self) -> float:
        return self.power_mw * self.duration_hours
