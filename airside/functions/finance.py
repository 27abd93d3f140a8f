"""The life-cycle cost formula as column expressions.

A component fails ``failures`` times per year. Each failure incurs a replacement cost, which
escalates from the second year on, and an interruption cost, which is constant. All costs, including
those of the first year, use end-of-year discounting.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, lit, log1p, struct, try_divide, when


def geometric_sum(growth: Column, terms: Column) -> Column:
    """Compute ``1 + (1 + growth) + ... + (1 + growth) ** (terms - 1)``.

    Uses ``expm1`` and ``log1p`` because the usual closed form loses precision as ``growth`` nears 0.
    """
    return (
        when(growth == 0, terms)
        .when(growth > -1, expm1(terms * log1p(growth)) / growth)
        .otherwise((F.pow(growth + 1, terms) - 1) / growth)
    )


@dataclass(frozen=True, eq=False)
class CostModel:
    """Cost assumptions for one scenario. ``escalation`` is an annual rate, as a fraction."""

    years: Column
    failures: Column
    unit_price: Column
    escalation: Column
    interruption_cost: Column

    @classmethod
    def of_scenario(cls, escalation_shift_pct: Column | int = 0) -> "CostModel":
        """Build a model from a scenario row, optionally shifting escalation by percentage points."""

        def as_double(name: str) -> Column:
            return col(name).cast("double")

        return cls(
            years=col("horizon_years"),
            failures=try_divide(as_double("annual_fh"), as_double("fh_per_failure")),
            unit_price=as_double("base_unit_price"),
            escalation=(as_double("annual_esc_pct") + escalation_shift_pct) / 100,
            interruption_cost=as_double("interrupt_cost_per_event"),
        )

    @classmethod
    def of_struct(cls, name: str) -> "CostModel":
        """Build a model from a struct column created by :meth:`as_struct`."""
        return cls(*(col(f"{name}.{field.name}") for field in fields(cls)))

    def as_struct(self) -> Column:
        """Pack the model into a struct column so that one row can hold two models."""
        return struct(
            *(getattr(self, field.name).alias(field.name) for field in fields(self))
        )

    def unit_price_in(self, year: Column) -> Column:
        """Return the escalated price of one replacement in the given year."""
        return self.unit_price * F.pow(self.escalation + 1, year - 1)

    def cost_in(self, year: Column) -> Column:
        """Return the undiscounted cost for the given year."""
        return self.failures * (self.unit_price_in(year) + self.interruption_cost)

    def present_value(self, rate: Column) -> Column:
        """Return the total discounted cost over the horizon, or null if ``rate`` is -1.

        Both cost streams are geometric series with a closed form, so no explode or shuffle is
        needed, regardless of the horizon.
        """
        discount = try_divide(lit(1.0), rate + 1)
        material = self.unit_price * geometric_sum(
            (self.escalation - rate) * discount, self.years
        )
        interruptions = self.interruption_cost * geometric_sum(
            -rate * discount, self.years
        )
        return self.failures * discount * (material + interruptions)
