"""Root cause detectors. Each returns findings as ``(break_id, cause, evidence, residual)``."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tieout.diagnosis.causes import CAUSES, TOLERANCE
from tieout.diagnosis.evidence import (
    LINE_LOCATION_KEY,
    BookTotals,
    find_offsetting_pairs,
    normalized_field_label,
    duplicate_mapping_balances,
    with_balances,
    with_line_locations,
)
from tieout.diagnosis.explanations import measure_value, with_measure
from tieout.fields import EXCLUDED_FIELDS
from tieout.functions.amounts import fill_missing, magnitude_difference
from tieout.functions.keys import fold_case
from tieout.operators.filters import filter_not_null
from tieout.operators.layout import union_by_name
from tieout.operators.scaling import broadcast_if_small
from tieout.plans.breaks import SERIES_KEY
from tieout.plans.comparisons import PORTFOLIO_PERIOD
from tieout.plans.quality import is_field_variant
from tieout.schemas import CENTS, TOTAL
from tieout.sources.workspace import materialize

# Single-line posting errors, each with the multiplier that corrects the amount.
MISPOSTINGS = (
    ("wrong_sign", Decimal("-1")),
    ("decimal_slip", Decimal("0.01")),
    ("decimal_slip", Decimal("0.1")),
    ("decimal_slip", Decimal("10")),
    ("decimal_slip", Decimal("100")),
    ("unsupported_line", Decimal("0")),
)

# Up to this many lines per location, testing each against a break is cheaper than an amount lookup.
FEW_LINES = 32

GAP_COLUMNS = ["break_id", "ledger_total", "position_total", "difference"]


def classify_by_totals(breaks: DataFrame) -> DataFrame:
    """Classify breaks without row-level detail, defaulting to ``unexplained`` so none is dropped."""
    is_rounding = F.abs("difference") <= TOLERANCE
    has_lines = col("ledger_total") != 0
    is_misspelled = has_lines & is_field_variant()
    has_no_measure = col("measure").isNull()
    occurrence_count = count("*").over(Window.partitionBy(*SERIES_KEY, "difference"))
    cause = (
        when(is_rounding, "rounding")
        .when(is_misspelled, "misspelled_field")
        .when(has_no_measure, "field_without_holdings")
        .when(~has_lines, "nothing_booked")
        .when(col("position_total") == 0, "nothing_held")
        .when(occurrence_count > 1, "standing_adjustment")
        .otherwise("unexplained")
    )
    # If spelled correctly, an excluded field would be filtered out of the comparison.
    is_excluded = normalized_field_label().isin(
        [field.lower() for field in EXCLUDED_FIELDS]
    )
    is_resolved = is_rounding | is_excluded | (has_no_measure & ~is_misspelled)
    return to_findings(breaks, cause, residual=when(is_resolved, 0))


def detect_transfers(breaks: DataFrame) -> DataFrame:
    """Detect pairs of breaks that a single transfer between their portfolios would clear."""
    return to_findings(
        find_offsetting_pairs(breaks), "posted_to_other_portfolio", col("names"), lit(0)
    )


def detect_misspelled_fields(totals: BookTotals, breaks: DataFrame) -> DataFrame:
    """Detect breaks that are reduced by summing all spelling variants of their field."""
    variant = when(is_field_variant(), col("financial_field"))
    break_products = totals.stakes(
        with_measure(breaks.withColumn("financial_field", normalized_field_label()))
    )
    merged_balances = (
        with_balances(
            break_products, totals.latest_subtotals(), normalized_field_label()
        )
        .groupBy("break_id", "difference", "measure", *PORTFOLIO_PERIOD)
        .agg(_mapping_weighted_total(), F.min(variant).alias("variant"))
    )
    residual = magnitude_difference("balance", measure_value())
    reduced_breaks = (
        filter_not_null(merged_balances, "variant", "measure")
        .join(totals.holdings, list(PORTFOLIO_PERIOD), "left")
        .filter(reduces_gap(residual))
    )
    return to_findings(
        reduced_breaks,
        "misspelled_field",
        format_string("field '%s'", "variant"),
        residual,
    )


def detect_line_errors(
    totals: BookTotals, lines: DataFrame, break_products: DataFrame
) -> DataFrame:
    """Detect ledger lines that are duplicated, omitted or posted with the wrong amount."""
    break_locations = with_line_locations(break_products)
    fixes = [
        _invalid_line_fixes(lines, break_locations),
        _detect_misposted_lines(lines, break_locations),
        _duplicate_mapping_fixes(totals, break_products),
    ]
    aligned_fixes = (
        df.select(*GAP_COLUMNS, "cause", "fix", "evidence") for df in fixes
    )
    return _evaluate_fixes(union_by_name(aligned_fixes), "ledger_total")


def detect_lot_errors(lots: DataFrame, portfolio_breaks: DataFrame) -> DataFrame:
    """Detect lots that are duplicated, omitted or not yet reflected in the ledger."""
    live_count = col("live_count")
    is_absent = col("row_count") == 0
    live_total, latest_live, latest_non_live = (
        measure_value(within=name)
        for name in ("live_total", "newest_live", "newest_other")
    )
    duplicate_amount = fill_missing(live_total) - fill_missing(latest_live)
    restatement = live_total - latest_non_live
    is_held_before_and_after = col("was_held") & col("is_held_next")
    fix = (
        when(
            is_absent,
            when(is_held_before_and_after, _fix_struct("missing_lot", lit(None))),
        )
        .when(
            col("is_stray"), _fix_struct("mistyped_portfolio", fill_missing(live_total))
        )
        .when(
            live_count == 0,
            _fix_struct("lost_live_flag", fill_missing(latest_non_live)),
        )
        .when(live_count > 1, _fix_struct("doubled_lot", -duplicate_amount))
        .when(
            _would_tie(holdings_fix=-restatement),
            _fix_struct("restated_lot", -restatement),
        )
        .when(
            _would_tie(holdings_fix=-live_total),
            _fix_struct("unbooked_lot", -live_total),
        )
    )
    fixes = lots.join(portfolio_breaks, list(PORTFOLIO_PERIOD)).select(
        *GAP_COLUMNS,
        inline(array(fix)),
        format_string("lot %d", "lot_id").alias("evidence")
    )
    return _evaluate_fixes(fixes, "position_total")


def detect_reload_regressions(
    totals: BookTotals, break_products: DataFrame
) -> DataFrame:
    """Detect breaks that tied out in a superseded run of the same period."""
    label = fold_case("financial_field")
    breaks_with_holdings = break_products.filter(col("position_total") != 0).withColumn(
        "financial_field", label
    )
    residual = magnitude_difference("balance", "position_total")
    reconciled_runs = (
        with_balances(breaks_with_holdings, totals.superseded_subtotals(), label)
        .groupBy("break_id", "position_total", "run_id")
        .agg(_mapping_weighted_total())
        .filter(F.abs(residual) <= TOLERANCE)
    )
    return to_findings(
        reconciled_runs, "broken_by_reload", format_string("run %d", "run_id"), residual
    )


def reduces_gap(residual: Column) -> Column:
    """Return whether the residual is within tolerance or at most half of the original difference."""
    return (F.abs(residual) <= TOLERANCE) | (2 * F.abs(residual) <= F.abs("difference"))


def to_findings(
    df: DataFrame,
    cause: Column | str,
    evidence: Column | None = None,
    residual: Column | None = None,
) -> DataFrame:
    """Project each row to the findings schema."""
    return df.select(
        "break_id",
        lit(cause).alias("cause"),
        lit(evidence).cast("string").alias("evidence"),
        lit(residual).cast(CENTS).alias("residual"),
    )


def _invalid_line_fixes(lines: DataFrame, break_locations: DataFrame) -> DataFrame:
    """Build fixes for null or duplicated lines, aggregated once per product for all its portfolios."""
    amount = col("amount")
    copies = col("copies")
    account_rows = col("account_rows")
    cause = (
        when(amount.isNull(), "missing_balance")
        .when(account_rows > 1, "repeated_mapping")
        .when(copies > 1, "doubled_line")
    )
    line_fixes = (
        filter_not_null(lines.filter("is_counted").withColumn("cause", cause), "cause")
        .groupBy(*LINE_LOCATION_KEY, "cause")
        .agg(
            F.sum(amount * (1 - copies * account_rows)).alias("fix"),
            F.min(_describe_line()).alias("evidence"),
        )
    )
    # Duplicate portfolio mappings are fixed along with duplicate accounts, but not duplicate lines.
    multiplier = when(col("cause") == "doubled_line", col("listing_rows")).otherwise(1)
    return break_locations.join(line_fixes, LINE_LOCATION_KEY).withColumn(
        "fix", (col("fix") * multiplier).cast(TOTAL)
    )


def _duplicate_mapping_fixes(
    totals: BookTotals, break_products: DataFrame
) -> DataFrame:
    return duplicate_mapping_balances(totals, break_products).withColumns(
        {
            "cause": lit("repeated_mapping"),
            "fix": (fill_missing("balance") * (1 - col("listing_rows"))).cast(TOTAL),
            "evidence": format_string("product %s", "major_product"),
        }
    )


def _detect_misposted_lines(lines: DataFrame, break_locations: DataFrame) -> DataFrame:
    """Test each possible correction of a line against the breaks at the same location.

    For locations with more than ``FEW_LINES`` lines, compute the amounts that a misposted line
    would need to explain each break, and use their integer buckets as an extra join key.
    """

    def build_corrections(*options: tuple[str | None, Decimal]) -> Column:
        structs = array(
            *[struct(lit(cause), lit(delta_factor)) for cause, delta_factor in options]
        )
        return structs.cast("array<struct<slip: string, gain: decimal(5, 2)>>")

    mispostings = build_corrections(
        *[(cause, factor - 1) for cause, factor in MISPOSTINGS]
    )
    corrections = when(col("is_counted"), mispostings).otherwise(
        build_corrections((None, Decimal(1)))
    )
    position_total = col("position_total")
    margin = 2 * float(TOLERANCE)

    def get_amount_buckets(correction: Column) -> Column:
        delta_factor = correction["gain"] * col("listing_rows")
        amounts = [
            (target - col("ledger_total")).cast("double") / delta_factor
            for target in (position_total, -position_total)
        ]
        return array(
            [
                floor(amount + offset)
                for amount in amounts
                for offset in (-margin, margin)
            ]
        )

    candidate_lines = lines.filter(
        ~col("is_counted") | (col("copies") * col("account_rows") == 1)
    )
    location_sizes = candidate_lines.groupBy(LINE_LOCATION_KEY).agg(
        (count("*") > FEW_LINES).alias("is_crowded")
    )
    hot_keys = broadcast_if_small(materialize(location_sizes.filter("is_crowded")))
    is_hot_key = col("is_crowded")
    buckets = when(
        is_hot_key, array_distinct(flatten(transform(corrections, get_amount_buckets)))
    )
    bucketed_breaks = (
        break_locations.filter((position_total != 0) | ~col("is_counted"))
        .join(hot_keys, LINE_LOCATION_KEY, "left")
        .withColumn("whole", explode(buckets.otherwise(array(lit(0)))))
        .select(*GAP_COLUMNS, *LINE_LOCATION_KEY, "listing_rows", "whole")
    )
    fix = (col("amount") * (col("gain") * col("listing_rows"))).cast(TOTAL)
    return (
        filter_not_null(candidate_lines, "amount")
        .join(hot_keys, LINE_LOCATION_KEY, "left")
        .withColumn(
            "whole", when(is_hot_key, floor("amount").cast("long")).otherwise(0)
        )
        .join(bucketed_breaks, [*LINE_LOCATION_KEY, "whole"])
        .select("*", inline(corrections))
        .filter(_would_tie(ledger_fix=fix))
        .withColumns(
            {
                "cause": coalesce("slip", "left_out"),
                "fix": fix,
                "evidence": _describe_line(),
            }
        )
    )


def _mapping_weighted_total() -> Column:
    return F.sum(col("balance") * col("listing_rows")).alias("balance")


def _describe_line() -> Column:
    return format_string("account %s, product %s", "account_number", "written")


def _fix_struct(cause: str, change: Column) -> Column:
    return struct(lit(cause).alias("cause"), change.cast(TOTAL).alias("fix"))


def _would_tie(ledger_fix: Column | int = 0, holdings_fix: Column | int = 0) -> Column:
    """Check in double precision whether the adjusted totals are within tolerance.

    This cheap prefilter rejects most rows. Residuals for the rest are computed exactly.
    """
    ledger = col("ledger_total").cast("double") + ledger_fix
    holdings = col("position_total").cast("double") + holdings_fix
    return F.abs(F.abs(ledger) - F.abs(holdings)) <= float(TOLERANCE)


def _evaluate_fixes(fixes: DataFrame, total_column: str) -> DataFrame:
    """Apply each cause's ``fix`` to ``total_column``, keeping those that reduce the gap or are null."""
    is_additive = col("cause").isin(
        [name for name, spec in CAUSES.items() if spec.adds_up]
    )
    remaining_difference = magnitude_difference("ledger_total", "position_total")
    residual = when(col("fix").isNotNull(), remaining_difference)
    accepted_fixes = (
        filter_not_null(fixes, "cause")
        .groupBy(*GAP_COLUMNS, "cause")
        .agg(
            when(is_additive, F.sum("fix")).otherwise(F.min("fix")).alias("fix"),
            F.min("evidence").alias("evidence"),
        )
        .withColumn(total_column, col(total_column).cast(TOTAL) + col("fix"))
        .filter(residual.isNull() | reduces_gap(residual))
    )
    return to_findings(accepted_fixes, col("cause"), col("evidence"), residual)
