"""Build the candidate items to add to or remove from a break's totals, with evidence for each.

Each item belongs to a *location*: a product's field, a portfolio's measure, or a single break. It
is listed once, regardless of how many breaks map to that location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tieout.diagnosis.evidence import (
    BookTotals,
    find_related_lines,
    find_related_lots,
    find_offsetting_pairs,
    duplicate_mapping_balances,
    with_balances,
    with_line_locations,
)
from tieout.diagnosis.explanations import measure_value
from tieout.fields import COMPARED_MEASURES
from tieout.functions.amounts import fill_missing
from tieout.functions.keys import fold_case
from tieout.operators.layout import union_by_name
from tieout.schemas import TOTAL
from tieout.sources.books import Books
from tieout.sources.workspace import materialize, run_concurrently

LOCATION_KEY = ["holder", "period", "place_type", "field"]
ITEM_COLUMNS = [
    "item_type",
    "action",
    "account_number",
    "major_product",
    "lot_id",
    "amount",
]

# Marks a counted line with no sign of error. There are few per field, so they are candidates too.
NO_EVIDENCE = "none"


def candidate_items(
    books: Books, totals: BookTotals, breaks: DataFrame, all_breaks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the items by location, with their ``evidence``, and the break-to-location mapping."""
    break_products = materialize(totals.stakes(breaks))
    lines, lots = run_concurrently(
        books.spark,
        lambda: find_related_lines(books, totals, break_products),
        lambda: find_related_lots(books, totals, breaks),
    )
    items = union_by_name(
        [
            _line_items(lines),
            _lot_items(lots),
            _reload_items(totals, break_products),
            _duplicate_mapping_items(totals, break_products),
            _transfer_items(breaks.join(find_offsetting_pairs(all_breaks), "break_id")),
        ]
    )
    break_locations = [
        with_line_locations(break_products).withColumns(_line_location()),
        breaks.withColumns(_place("lots", "portfolio_number", col("measure"))),
        break_products.withColumns(
            _place("runs", "major_product", fold_case("financial_field"))
        ),
        breaks.withColumns(_place("break", "portfolio_number", col("financial_field"))),
    ]
    return run_concurrently(
        books.spark,
        lambda: materialize(
            items.filter("amount <> 0").select(*LOCATION_KEY, "evidence", *ITEM_COLUMNS)
        ),
        lambda: materialize(
            union_by_name(
                df.select("break_id", *LOCATION_KEY) for df in break_locations
            )
        ),
    )


def _line_items(lines: DataFrame) -> DataFrame:
    amount = col("amount")
    excess_amount = amount * (col("copies") * col("account_rows") - 1)
    item = (
        when(~col("is_counted"), _item_struct(col("left_out"), "line", "add", amount))
        .when(
            col("account_rows") > 1,
            _item_struct("repeated_mapping", "line", "remove", excess_amount),
        )
        .when(
            col("copies") > 1,
            _item_struct("doubled_line", "line", "remove", excess_amount),
        )
        .otherwise(_item_struct(NO_EVIDENCE, "line", "remove", amount))
    )
    product = col("written").alias("major_product")
    return _select_items(lines, _line_location(), item, "account_number", product)


def _lot_items(lots: DataFrame) -> DataFrame:
    """Build lot candidates, skipping lots that were held at the prior close and have one version."""
    live_count = col("live_count")
    is_misassigned = col("is_stray")
    live_total, latest_live, latest_non_live, prior_value = (
        fill_missing(measure_value(within=name))
        for name in ("live_total", "newest_live", "newest_other", "before")
    )
    is_restated = (col("row_count") > 1) & (latest_non_live != live_total)
    item = (
        when(
            col("row_count") == 0,
            when(~is_misassigned, _item_struct("gone_lot", "lot", "add", prior_value)),
        )
        .when(
            live_count == 0,
            _item_struct("lost_live_flag", "lot", "add", latest_non_live),
        )
        .when(
            is_misassigned,
            _item_struct("mistyped_portfolio", "lot", "add", latest_live),
        )
        .when(
            live_count > 1,
            _item_struct("doubled_lot", "lot", "remove", live_total - latest_live),
        )
        .when(
            is_restated,
            _item_struct("restated_lot", "lot", "remove", live_total - latest_non_live),
        )
        .when(~col("was_held"), _item_struct("new_lot", "lot", "remove", live_total))
    )
    suspect_lots = lots.filter(
        "is_stray OR NOT was_held OR row_count <> 1 OR live_count <> 1"
    )
    by_measure = suspect_lots.withColumn(
        "measure", explode(lit(list(COMPARED_MEASURES)))
    )
    return _select_items(
        by_measure, _place("lots", "portfolio_number", col("measure")), item, "lot_id"
    )


def _reload_items(totals: BookTotals, break_products: DataFrame) -> DataFrame:
    """Build candidates from the change in a product's total between earlier runs and the latest."""
    group_keys = ["major_product", "period", "label"]
    label = fold_case("financial_field")
    is_latest = col("run_id") == col("latest_run_id")
    lookup_keys = break_products.select(
        "major_product", "period", label.alias("financial_field")
    ).distinct()
    run_balances = (
        with_balances(lookup_keys, totals.subtotals, label)
        .withColumn("label", label)
        .groupBy(*group_keys, "run_id", "latest_run_id")
        .agg(fill_missing(F.sum("balance")).alias("balance"))
        .groupBy(group_keys)
        .agg(
            fill_missing(F.max(when(is_latest, col("balance")))).alias("latest"),
            collect_set(when(~is_latest, col("balance"))).alias("earlier"),
        )
        .withColumn("earlier", explode("earlier"))
    )
    item = _item_struct(
        "changed_by_reload", "line", "remove", col("latest") - col("earlier")
    )
    return _select_items(
        run_balances,
        _place("runs", "major_product", col("label")),
        item,
        "major_product",
    )


def _duplicate_mapping_items(
    totals: BookTotals, break_products: DataFrame
) -> DataFrame:
    excess_amount = col("balance") * (col("listing_rows") - 1)
    location = _place("break", "portfolio_number", col("financial_field"))
    item = _item_struct("repeated_mapping", "line", "remove", excess_amount)
    return _select_items(
        duplicate_mapping_balances(totals, break_products),
        location,
        item,
        "major_product",
    )


def _transfer_items(offsetting_breaks: DataFrame) -> DataFrame:
    location = _place("break", "portfolio_number", col("financial_field"))
    item = _item_struct("posted_to_other_portfolio", "line", "remove", col("gap"))
    return _select_items(offsetting_breaks, location, item)


def _line_location() -> dict[str, Column]:
    place_type = when(col("is_counted"), "counted lines").otherwise("left-out lines")
    return _place(place_type, "major_product", col("field"))


def _place(place_type: Column | str, holder: str, field: Column) -> dict[str, Column]:
    return {"place_type": lit(place_type), "holder": col(holder), "field": field}


def _item_struct(
    evidence: Column | str, item_type: str, action: str, amount: Column
) -> Column:
    return struct(
        lit(evidence).alias("evidence"),
        lit(item_type).alias("item_type"),
        lit(action).alias("action"),
        amount.cast(TOTAL).alias("amount"),
    )


def _select_items(
    df: DataFrame, location: dict[str, Column], item: Column, *extra_cols: Column | str
) -> DataFrame:
    return df.withColumns(location).select(
        *LOCATION_KEY, *extra_cols, inline(array(item))
    )
