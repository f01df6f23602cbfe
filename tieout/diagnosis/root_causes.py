"""Assign each break its likely root cause and the team responsible for it.

Every quantifiable finding proposes a fix to the ledger or holdings total, which is then evaluated.
A cause is ``confirmed`` if the break would tie out after the fix. It is ``suspected`` if the fix
removes at least half the difference, or if the finding has no amount to evaluate.

Portfolios that share products are also reconciled as a group. If the group ties out, their breaks
are attributed to the shared products. Otherwise, the group's difference is diagnosed like any other
break, and its members inherit the findings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    element_at,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)

from tieout.diagnosis import detectors
from tieout.diagnosis.causes import CAUSES, TOLERANCE
from tieout.diagnosis.evidence import BookTotals, find_related_lines, find_related_lots
from tieout.diagnosis.explanations import with_measure
from tieout.functions.amounts import fill_missing
from tieout.operators.filters import first_per_group, filter_not_null
from tieout.operators.layout import union_by_name
from tieout.operators.scaling import join_on_hot_key
from tieout.plans.breaks import BREAK_COLUMNS
from tieout.plans.comparisons import compare_fields
from tieout.plans.groups import GROUP_PERIOD, group_totals, assign_portfolio_groups
from tieout.sources.books import Books
from tieout.sources.workspace import materialize, run_concurrently


def break_root_causes(books: Books) -> DataFrame:
    """Return one row per break with its ``root_cause`` and that cause's ``category`` and ``team``.

    ``scope`` indicates whether the cause was found for the ``portfolio`` or for its ``group``.
    ``certainty`` is ``confirmed``, ``suspected`` or ``none``. ``evidence`` identifies the row to
    inspect first, and ``residual`` is the difference remaining after the fix, if it has an amount.
    """
    (totals, breaks, aggregate_findings), linked = run_concurrently(
        books.spark,
        lambda: _search_totals(books),
        lambda: _get_linked_mappings(books.portfolios),
    )
    groups = _compare_groups(totals, linked)
    members = linked.select("group_key", "portfolio_number").distinct()
    group_ids = groups.selectExpr(
        *GROUP_PERIOD,
        "financial_field",
        "break_id AS group_id",
        "difference AS group_gap",
    )
    member_breaks = breaks.join(members, "portfolio_number").join(
        group_ids, [*GROUP_PERIOD, "financial_field"]
    )
    group_gap = col("group_gap")
    group_label = format_string("group %s", "group_key")
    shared_findings = detectors.to_findings(
        member_breaks.filter(detectors.reduces_gap(group_gap)),
        "shared_product",
        group_label,
        group_gap,
    )

    row_findings = _search_rows(books, totals, breaks, groups, linked)
    inherited_findings = row_findings.withColumnRenamed("break_id", "group_id").join(
        member_breaks.select("group_id", "break_id"), "group_id"
    )
    group_findings = union_by_name(
        [shared_findings, inherited_findings.drop("group_id")]
    ).withColumn("scope", lit("group"))
    findings = union_by_name([aggregate_findings, row_findings, group_findings])
    return _select_best_causes(breaks, findings.fillna({"scope": "portfolio"}))


def _search_totals(books: Books) -> tuple[BookTotals, DataFrame, DataFrame]:
    """Return the totals, the breaks, and the findings that need no group or row-level data."""
    totals = BookTotals.of(books)
    breaks = totals.numbered_breaks()
    findings = [
        detectors.classify_by_totals(breaks),
        detectors.detect_transfers(breaks),
        detectors.detect_misspelled_fields(totals, breaks),
    ]
    return totals, breaks, materialize(union_by_name(findings))


def _get_linked_mappings(portfolios: DataFrame) -> DataFrame:
    """Return the mappings of the groups that have more than one portfolio."""
    mappings = assign_portfolio_groups(portfolios)
    multi_portfolio_groups = (
        mappings.filter("portfolio_number <> group_key").select("group_key").distinct()
    )
    return materialize(
        join_on_hot_key(mappings, multi_portfolio_groups, "group_key", how="left_semi")
    )


def _compare_groups(totals: BookTotals, linked: DataFrame) -> DataFrame:
    """Compare each group's reconciled fields and return them as break rows with negative IDs."""
    ledger_and_holdings = group_totals(
        linked, totals.latest_products(), totals.holdings
    )
    comparison = filter_not_null(
        with_measure(compare_fields(*ledger_and_holdings, GROUP_PERIOD)), "measure"
    )
    return materialize(
        comparison.withColumn("break_id", -1 - monotonically_increasing_id())
    )


def _search_rows(
    books: Books,
    totals: BookTotals,
    breaks: DataFrame,
    groups: DataFrame,
    linked: DataFrame,
) -> DataFrame:
    """Run the line, lot and reload detectors on both portfolio and group breaks."""
    is_open = col("measure").isNotNull() & (F.abs("difference") > TOLERANCE)

    def expand_group_breaks(member_column: str) -> DataFrame:
        members = linked.select("group_key", member_column).distinct()
        return groups.filter(is_open).join(members, "group_key")

    group_products = expand_group_breaks("major_product").withColumn(
        "listing_rows", lit(1)
    )
    break_products = materialize(
        union_by_name([totals.stakes(breaks.filter(is_open)), group_products])
    )
    portfolio_breaks = union_by_name(
        [breaks.filter(is_open), expand_group_breaks("portfolio_number")]
    )

    def search_lines() -> DataFrame:
        lines = materialize(find_related_lines(books, totals, break_products))
        return materialize(detectors.detect_line_errors(totals, lines, break_products))

    return union_by_name(
        run_concurrently(
            books.spark,
            search_lines,
            lambda: materialize(
                detectors.detect_lot_errors(
                    find_related_lots(books, totals, portfolio_breaks), portfolio_breaks
                )
            ),
            lambda: materialize(
                detectors.detect_reload_regressions(totals, break_products)
            ),
        )
    )


def _select_best_causes(breaks: DataFrame, findings: DataFrame) -> DataFrame:
    cause = col("cause")
    is_confirmed = fill_missing(F.abs("residual") <= TOLERANCE, False)
    cause_rank = array_position(lit(list(CAUSES)), cause).cast("int")
    categories = lit([spec.category for spec in CAUSES.values()])
    teams = lit([spec.team for spec in CAUSES.values()])
    certainty = (
        when(is_confirmed, "confirmed")
        .when(cause == "unexplained", "none")
        .otherwise("suspected")
    )
    is_inherited = (col("scope") == "group") & (cause != "shared_product")
    sort_keys = [~is_confirmed, is_confirmed & is_inherited, cause_rank, is_inherited]
    best_findings = first_per_group(
        findings, ["break_id"], [*sort_keys, asc_nulls_last("evidence")]
    )
    return breaks.join(best_findings, "break_id").select(
        *BREAK_COLUMNS,
        cause.alias("root_cause"),
        element_at(categories, cause_rank).alias("category"),
        element_at(teams, cause_rank).alias("team"),
        "scope",
        certainty.alias("certainty"),
        "evidence",
        "residual",
    )
