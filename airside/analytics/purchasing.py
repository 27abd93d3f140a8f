"""Contract price, purchase order and supplier analytics. Amounts are not currency-converted."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    isnull,
    last_day,
    least,
    lit,
    log,
    max_by,
    min_by,
    regr_slope,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from airside.functions.columns import zero_if_null, all_not_null, safe_divide, share
from airside.functions.times import month_index
from airside.operators.joins import as_of_join
from airside.operators.spans import join_points_to_spans
from airside.operators.windows import (
    WindowMeasure,
    following,
    max_before,
    sum_before,
    with_window_measures,
)
from airside.sources.scratch import materialize

PRICE_LIST_KEY = ("contract_id", "part_id")
OFFER_KEY = ("part_id", "supplier_id", "currency")
DAYS_PER_YEAR = 365.25
# Epoch day used as the end of an open-ended price period.
OPEN_END_SENTINEL = 2**31


def total_value(amount: Column | None = None) -> Column:
    """Return the exact decimal sum of ``amount`` (default: line value), or 0 if all are null."""
    return zero_if_null(F.sum(line_value() if amount is None else amount)).cast(
        "decimal(38,6)"
    )


def line_value() -> Column:
    """Return the value of an order line, which is negative for returned goods."""
    return col("quantity") * col("unit_price")


def is_cancelled() -> Column:
    """Return a null-safe condition that is true for lines of cancelled orders."""
    return col("status").eqNullSafe("CANCELLED")


def active_order_lines(lines: DataFrame) -> DataFrame:
    """Return the order lines that have an order date and are not cancelled."""
    return lines.filter(all_not_null("po_date") & ~is_cancelled())


def _purchase_lines(lines: DataFrame) -> DataFrame:
    return active_order_lines(lines).filter("supplier_id IS NOT NULL AND quantity > 0")


def mean_prices(prices: DataFrame) -> DataFrame:
    """Compute the unweighted mean price per part and supplier, ignoring dates and currency."""
    return prices.groupBy("part_id", "supplier_id").agg(
        count("*").alias("price_rows"),
        safe_divide(F.sum("unit_price"), count("unit_price")).alias("avg_price"),
    )


def price_escalation(prices: DataFrame, min_days: int = 365) -> DataFrame:
    """Estimate the annual price growth factor per part, supplier and currency by log-linear fit.

    Price histories shorter than ``min_days`` are excluded because the fit would be unreliable.
    """
    slope = regr_slope(log("unit_price"), unix_date("effective_from") / DAYS_PER_YEAR)
    return (
        prices.filter(all_not_null("part_id", "supplier_id") & (col("unit_price") > 0))
        .groupBy("part_id", "supplier_id", "currency")
        .agg(
            count("*").alias("price_rows"),
            exp(slope).alias("annual_factor"),
            datediff(F.max("effective_from"), F.min("effective_from")).alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def current_offers(prices: DataFrame, day: date) -> DataFrame:
    """Return the ``base_unit_price`` effective on ``day`` per part, supplier and currency.

    Only positive prices are considered. If several apply, the latest start date takes precedence,
    then the highest id.
    """
    is_not_expired = isnull("effective_to") | (col("effective_to") >= day)
    latest_price = max_by("unit_price", struct("effective_from", "contract_price_id"))
    return (
        prices.filter(all_not_null(*OFFER_KEY) & (col("unit_price") > 0))
        .filter((col("effective_from") <= day) & is_not_expired)
        .groupBy(*OFFER_KEY)
        .agg(latest_price.alias("base_unit_price"))
    )


def _price_periods(prices: DataFrame) -> DataFrame:
    """Drop rows with null keys and add validity periods as epoch days ``[from_day, until_day)``."""
    return prices.filter(all_not_null(*PRICE_LIST_KEY)).withColumns(
        {
            "from_day": unix_date("effective_from").cast("long"),
            "until_day": coalesce(
                unix_date("effective_to").cast("long") + 1, lit(OPEN_END_SENTINEL)
            ),
        }
    )


def _with_previous_max_end(
    periods: DataFrame, *tie_break: str, **measures: WindowMeasure
) -> DataFrame:
    """Drop reversed periods and add ``covered_until``, the maximum end of all preceding periods.

    Each price list is ordered by start, id and ``tie_break``. Additional ``measures`` are computed
    in the same pass.
    """
    return with_window_measures(
        periods.filter("until_day > from_day"),
        PRICE_LIST_KEY,
        ["from_day", "contract_price_id", *tie_break],
        {"covered_until": max_before("until_day"), **measures},
    )


def find_price_period_issues(prices: DataFrame) -> DataFrame:
    """Return price rows whose period is REVERSED, OVERLAPs an earlier one or follows a GAP."""
    id_columns = ("contract_price_id", *PRICE_LIST_KEY, "effective_from")
    periods = _price_periods(prices)
    gap = col("from_day") - col("covered_until")
    gaps_and_overlaps = (
        _with_previous_max_end(periods)
        .filter(gap != 0)
        .select(
            *id_columns,
            when(gap > 0, "GAP").otherwise("OVERLAP").alias("fault"),
            when(gap > 0, gap.cast("int")).alias("gap_days"),
        )
    )
    reversed_periods = periods.filter("until_day <= from_day").select(
        *id_columns, lit("REVERSED").alias("fault")
    )
    return gaps_and_overlaps.unionByName(reversed_periods, allowMissingColumns=True)


def _resumed_periods(periods: DataFrame) -> DataFrame:
    """Return the effective period on each day (``since_day``) on which a nested period ends.

    Any period containing such a day overlaps another, so only overlapping periods are searched.
    """
    span_columns = ("from_day", "until_day")
    price_columns = ("unit_price", "currency")
    ranked = _with_previous_max_end(
        periods,
        "until_day",
        *price_columns,
        next_from_day=following("from_day"),
        rank=sum_before(lit(1)),
    )
    overlapping = materialize(
        ranked.filter("from_day < covered_until OR next_from_day < until_day").select(
            *PRICE_LIST_KEY,
            *span_columns,
            "contract_price_id",
            *price_columns,
            "covered_until",
            "rank",
        )
    )
    nested_ends = (
        overlapping.filter("until_day < covered_until")
        .select(*PRICE_LIST_KEY, col("until_day").alias("since_day"))
        .distinct()
    )
    (last_end,) = nested_ends.agg(zero_if_null(F.max("since_day"))).first()

    # The highest rank takes precedence. Aggregating the rank instead of the full row avoids a sort.
    max_rank = F.max("rank").alias("rank")
    distinct_periods = overlapping.groupBy(*PRICE_LIST_KEY, *span_columns).agg(max_rank)
    matches = join_points_to_spans(
        nested_ends,
        distinct_periods,
        PRICE_LIST_KEY,
        "since_day",
        span_columns,
        cell=365,
        last=last_end,
    )
    effective_ranks = matches.groupBy(*PRICE_LIST_KEY, "since_day").agg(max_rank)
    return effective_ranks.join(overlapping, [*PRICE_LIST_KEY, "rank"])


def _price_timeline(prices: DataFrame) -> DataFrame:
    """Return each day (``since_day``) on which a price takes effect in its list, with that price.

    A price takes effect on its start date, and again when a later, shorter period that overrode it
    ends. Only those few end dates require a lookup of the price that resumes.
    """
    periods = _price_periods(prices).filter("until_day > from_day")
    price = struct(
        "from_day",
        "contract_price_id",
        "until_day",
        col("unit_price").alias("contract_price"),
        col("currency").alias("contract_currency"),
    )
    starts = periods.select(
        *PRICE_LIST_KEY, col("from_day").alias("since_day"), price.alias("price")
    )
    resumptions = _resumed_periods(periods).select(
        *PRICE_LIST_KEY, "since_day", price.alias("price")
    )
    timeline = starts.unionByName(materialize(resumptions))
    return timeline.select(*PRICE_LIST_KEY, "since_day", "price.*").drop("from_day")


def with_contract_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the contract price effective on each line's order date, with its id and currency.

    If several apply, the latest start date takes precedence, then the highest id. ``lines`` must
    include the line id.
    """
    joined = as_of_join(
        lines.withColumn("order_day", unix_date("po_date").cast("long")),
        _price_timeline(prices),
        PRICE_LIST_KEY,
        "order_day",
        "since_day",
        tie_break="contract_price_id",
    )
    is_effective = col("order_day") < col("until_day")
    price_columns = ("contract_price_id", "contract_price", "contract_currency")
    return joined.select(
        *lines.columns,
        *(when(is_effective, col(name)).alias(name) for name in price_columns),
    )


def price_leakage(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute spend with no contract price, and overpayment, per supplier, year and currency."""
    purchases = _purchase_lines(lines).select(
        "po_line_id",
        *PRICE_LIST_KEY,
        "po_date",
        "supplier_id",
        "currency",
        "quantity",
        "unit_price",
    )
    contract_price = when(
        col("contract_currency") == col("currency"), col("contract_price")
    )
    price_variance = col("unit_price") - contract_price
    return (
        with_contract_price(purchases, prices)
        .groupBy("supplier_id", year("po_date").alias("year"), "currency")
        .agg(
            total_value().alias("spend"),
            total_value(when(contract_price.isNull(), line_value())).alias(
                "unpriced_spend"
            ),
            total_value(
                when(price_variance > 0, col("quantity") * price_variance)
            ).alias("overpaid"),
        )
    )


def supplier_performance(lines: DataFrame) -> DataFrame:
    """Compute spend and on-time delivery metrics per supplier and currency.

    Early deliveries count as 0 days late.
    """
    days_late = datediff("delivered_date", "promised_date")
    return (
        lines.filter(all_not_null("supplier_id"))
        .groupBy("supplier_id", "currency")
        .agg(
            count("*").alias("lines"),
            total_value().alias("spend"),
            share(days_late <= 0).alias("on_time_rate"),
            avg(when(days_late < 0, 0).otherwise(days_late)).alias("avg_days_late"),
        )
    )


def open_order_backlog(
    lines: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Summarize each supplier's open and overdue lines at every month end in a range.

    A line is open from its order month through the month before delivery, and is exploded into
    only those months.
    """
    first_index = month_index(lit(first_month))
    last_index = month_index(lit(last_month))
    first_open_month = greatest(month_index("po_date"), first_index)
    last_open_month = least(month_index("delivered_date") - 1, last_index)
    return (
        _purchase_lines(lines)
        .filter(first_open_month <= last_open_month)
        .withColumn(
            "months_in",
            explode(
                sequence(first_open_month - first_index, last_open_month - first_index)
            ),
        )
        .withColumn("month_end", last_day(add_months(lit(first_month), "months_in")))
        .groupBy("supplier_id", "currency", "month_end")
        .agg(
            count("*").alias("open_lines"),
            total_value().alias("open_value"),
            count_if(col("promised_date") < col("month_end")).alias("overdue_lines"),
        )
    )


def supplier_concentration(lines: DataFrame) -> DataFrame:
    """Compute the supplier concentration of each part by purchased quantity.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a single
    supplier and ``1 / n`` for ``n`` equal ones. Ties for main supplier are broken by lowest id.
    """
    quantity = col("bought").cast("double")
    total_quantity = F.sum("bought").cast("double")
    return (
        _purchase_lines(lines)
        .filter(all_not_null("part_id"))
        .groupBy("part_id", "supplier_id")
        .agg(F.sum("quantity").alias("bought"))
        .groupBy("part_id")
        .agg(
            count("*").alias("suppliers"),
            min_by("supplier_id", struct(-quantity, "supplier_id")).alias(
                "main_supplier_id"
            ),
            (F.max(quantity) / total_quantity).alias("main_share"),
            (F.sum(quantity * quantity) / (total_quantity * total_quantity)).alias(
                "concentration"
            ),
        )
    )
