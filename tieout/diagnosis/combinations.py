"""Run a subset-sum search to explain breaks that no single counted line or lot accounts for.

With enough amounts, some subset matches any gap, so a closing set (one that cancels the gap) is
significant only if the search space is small. The same rule applies to breaks of every size. Items
with the same evidence form a *bundle*, which is searched as a single *part*. Bundles are split into
one part per item, rarest evidence first, as long as a match to the cent would remain statistically
significant. All subsets of the parts, of any size, are then considered.

If some items remain bundled, small sets of them can still be significant. Single items, pairs and
every larger size for which a chance match is unlikely are then searched as well.

Both searches use meet-in-the-middle instead of enumerating complete sets. Subsets are enumerated
for each half of a break's parts, then equi-joined to the other half on the amount still needed to
close the gap. Likewise, the first half of a small set is joined to its second half.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    bool_and,
    call_function,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    expr,
    floor,
    getbit,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    shiftright,
    signum,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from tieout.diagnosis.candidates import (
    ITEM_COLUMNS,
    NO_EVIDENCE,
    LOCATION_KEY,
    candidate_items,
)
from tieout.diagnosis.causes import SIGNIFICANCE, TOLERANCE
from tieout.diagnosis.evidence import BookTotals
from tieout.diagnosis.explanations import find_single_causes
from tieout.functions.amounts import CENT, fill_missing
from tieout.functions.keys import fold_case
from tieout.operators.layout import union_by_name
from tieout.operators.scaling import join_on_hot_key
from tieout.plans.breaks import BREAK_COLUMNS, BREAK_KEY
from tieout.schemas import TOTAL
from tieout.sources.books import Books
from tieout.sources.workspace import materialize, run_concurrently

# Subset sums span roughly this multiple of a typical item amount, or more.
SPREAD_IN_ITEMS = 4

# Subsets are prefiltered in integer hundredths of a cent, with a modulus that keeps sums within 64
# bits. The filter has no false negatives, and the subsets that pass are then summed exactly.
UNITS_PER_AMOUNT = 10**TOTAL.scale
UNITS_PER_BUCKET = int(2 * TOLERANCE * UNITS_PER_AMOUNT)
AMOUNT_MODULUS = 10**14
UNITS_MODULUS = AMOUNT_MODULUS * UNITS_PER_AMOUNT

BUNDLE_KEY = ["break_id", "evidence", "item_type"]
BREAK_CONTEXT_COLUMNS = ["break_id", "gap", "ledger_total", "spread"]

# Columns summed over a small set's parts. loose_count counts items picked out of unsplit bundles.
SET_TOTALS = ["size", "shift", "ledger_change", "guesses", "item_count", "loose_count"]


def break_item_combinations(books: Books) -> DataFrame:
    """Return one row per item in each unexplained break's best set, or one null-item row if none.

    ``residual`` is the difference left after applying every item's ``action`` and ``amount``. The
    best set has the fewest parts, then the fewest parts without evidence. ``rival_sets`` counts
    the other closing sets of the same size, and ``chance`` estimates the probability that
    unrelated amounts would match as closely. ``status`` is the first of these that applies:

    - ``rounding``: the gap is within the rounding tolerance;
    - ``explained``, or ``ambiguous`` if there are alternative sets: only these two list items;
    - ``coincidence``: a set closes the gap, but the match is not statistically significant;
    - ``one_sided``: one side is zero, and zeroing the other would explain nothing;
    - ``shared_product``: the ledger total includes other portfolios' holdings;
    - ``too_many_candidates``: no set of parts closes the gap, nor does any set of items small
      enough to be significant, and larger sets would be inconclusive;
    - ``no_set``: no subset of the ``candidate_count`` items closes the gap.
    """
    totals = BookTotals.of(books)
    breaks = totals.numbered_breaks()
    unexplained = breaks.join(
        find_single_causes(books, breaks), list(BREAK_KEY), "left_anti"
    )
    remaining_breaks = materialize(_with_signed_gap(unexplained))
    is_rounding = F.abs("difference") <= TOLERANCE
    searchable_breaks = remaining_breaks.filter(
        ~is_rounding & col("measure").isNotNull()
    )

    items, break_locations = candidate_items(books, totals, searchable_breaks, breaks)
    contributions = materialize(_bundle_contributions(items, break_locations))
    claims = contributions.select(*BUNDLE_KEY, *LOCATION_KEY)
    bundles = materialize(_aggregate_bundles(contributions))
    search_stats = bundles.groupBy("break_id").agg(
        F.sum("item_count").alias("candidate_count"),
        bool_and("is_split").alias("is_exhaustive"),
        F.max("spread").alias("spread"),
    )

    def search_parts() -> tuple[DataFrame, DataFrame]:
        parts = materialize(_parts(bundles, items, claims))
        half_sets = materialize(_enumerate_half_sets(parts, searchable_breaks))
        return parts, _select_best_sets(_find_closing_sets(half_sets))

    def search_small_sets() -> tuple[DataFrame, DataFrame]:
        bundled_breaks = materialize(
            _find_bundled_breaks(search_stats, searchable_breaks)
        )
        ranked_items = materialize(_rank_items(bundled_breaks, bundles, items, claims))
        return ranked_items, _find_best_small_sets(ranked_items, bundled_breaks)

    (parts, ranked_items), search_results = zip(
        *run_concurrently(books.spark, search_parts, search_small_sets)
    )
    best_sets = materialize(_select_best_across_searches(union_by_name(search_results)))
    is_significant = col("chance") <= SIGNIFICANCE
    significant_sets = best_sets.filter(is_significant)
    members = [
        _get_set_members(significant_sets, parts, items, claims),
        _get_ranked_set_members(significant_sets, ranked_items),
    ]
    status = (
        when(is_rounding, "rounding")
        .when(is_significant & (col("rival_sets") == 0), "explained")
        .when(is_significant, "ambiguous")
        .when(col("chance").isNotNull(), "coincidence")
        .when((col("ledger_total") == 0) | (col("position_total") == 0), "one_sided")
        .when(col("is_sharing"), "shared_product")
        .when(~col("is_exhaustive"), "too_many_candidates")
        .otherwise("no_set")
    )
    return (
        remaining_breaks.join(
            _find_shared_product_portfolios(totals.portfolios),
            "portfolio_number",
            "left",
        )
        .join(search_stats, "break_id", "left")
        .join(best_sets, "break_id", "left")
        .join(union_by_name(members), "break_id", "left")
        .select(
            *BREAK_COLUMNS,
            status.alias("status"),
            fill_missing("candidate_count").alias("candidate_count"),
            fill_missing(when(is_significant, col("item_count"))).alias("item_count"),
            "rival_sets",
            "chance",
            "residual",
            "evidence",
            *ITEM_COLUMNS,
        )
    )


def _with_signed_gap(breaks: DataFrame) -> DataFrame:
    """Add ``holdings_sign`` and ``gap``, defined as the ledger total plus the signed holdings total."""
    ledger = col("ledger_total")
    holdings = col("position_total")
    # If either side is zero the sign cannot be inferred, so assume income is booked as a credit.
    sign_product = signum(ledger) * signum(holdings)
    is_opposite = (sign_product < 0) | (
        (sign_product == 0) & fold_case("financial_field").endswith("income")
    )
    sign = when(is_opposite, 1).otherwise(-1)
    gap = (ledger + sign * holdings).cast(TOTAL)
    return breaks.withColumns({"holdings_sign": sign, "gap": gap})


def _signed_change() -> Column:
    return when(col("action") == "add", col("amount")).otherwise(-col("amount"))


def _effect_columns() -> list[Column]:
    """Return columns for a part's effect on the gap and ledger total, plus a no-evidence flag."""
    is_line = col("item_type") == "line"
    change = col("change")
    return [
        when(is_line, change).otherwise(change * col("holdings_sign")).alias("shift"),
        when(is_line, change).otherwise(0).alias("ledger_change"),
        (col("evidence") == NO_EVIDENCE).cast("long").alias("guesses"),
    ]


def _amount_bucket(amount: Column) -> Column:
    return (floor(amount * int(1 / (2 * TOLERANCE))) % 2**62).cast("long")


def _explode_nearby_buckets(amount: Column) -> Column:
    """Explode into the two buckets that cover all values within the tolerance of ``amount``."""
    return explode(
        array(_amount_bucket(amount - TOLERANCE), _amount_bucket(amount + TOLERANCE))
    )


def _bundle_contributions(items: DataFrame, break_locations: DataFrame) -> DataFrame:
    """Aggregate each location's contribution to a break's bundles, omitting empty locations."""
    location_totals = items.groupBy(*LOCATION_KEY, "evidence", "item_type").agg(
        count("*").alias("item_count"),
        F.sum(_signed_change()).alias("change"),
        F.sum(log(F.abs("amount")).cast("decimal(12,6)")).alias("log_sizes"),
    )
    return join_on_hot_key(break_locations, location_totals, *LOCATION_KEY)


def _aggregate_bundles(contributions: DataFrame) -> DataFrame:
    """Aggregate each break's items by evidence. ``is_split`` flags bundles to search per item."""
    break_window = Window.partitionBy("break_id")
    rarity_window = break_window.orderBy(
        col("evidence") == NO_EVIDENCE, "item_count", "evidence"
    )
    geometric_mean = exp(
        F.sum("log_sizes").over(break_window) / F.sum("item_count").over(break_window)
    )
    part_count = count("*").over(break_window) + F.sum(col("item_count") - 1).over(
        rarity_window
    )
    is_significant = (
        _expected_false_matches(F.pow(2, part_count), lit(0)) <= SIGNIFICANCE
    )
    return (
        contributions.groupBy(BUNDLE_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("item_count", "change", "log_sizes")]
        )
        .withColumn("spread", SPREAD_IN_ITEMS * geometric_mean)
        .withColumn("is_split", (col("item_count") == 1) | is_significant)
    )


def _expected_false_matches(sets_tried: Column, residual: Column) -> Column:
    """Estimate how many of ``sets_tried`` random sums match within ``residual``, to the cent."""
    return sets_tried * (2 * residual + CENT).cast("double") / col("spread")


def _expand_bundles(
    bundles: DataFrame, items: DataFrame, claims: DataFrame
) -> DataFrame:
    return bundles.join(claims, BUNDLE_KEY).join(
        items, [*LOCATION_KEY, "evidence", "item_type"]
    )


def _parts(bundles: DataFrame, items: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each break's parts, indexed by ``bit``. Their count is logarithmic in the amounts."""
    item_parts = _expand_bundles(bundles.filter("is_split"), items, claims).withColumns(
        {"item_count": lit(1), "change": _signed_change()}
    )
    window = Window.partitionBy("break_id").orderBy("evidence", *ITEM_COLUMNS)
    parts = union_by_name(
        [item_parts.drop(*LOCATION_KEY), bundles.filter("NOT is_split")]
    )
    return parts.withColumn("bit", row_number().over(window) - 1)


def _enumerate_half_sets(parts: DataFrame, breaks: DataFrame) -> DataFrame:
    """Enumerate lower- and upper-half subsets that share a bucket (``band``) with the other half.

    Equivalent subsets are collapsed into one row, so equal amounts cannot cause join fan-out.
    """

    def sum_field(name: str, data_type: str) -> Column:
        def add(acc: Column, part: Column) -> Column:
            return (acc + part[name]).cast(data_type)

        return aggregate("chosen", lit(0).cast(data_type), add).alias(name)

    halves = stack(lit(3), lit(0), "lacking", lit(0), "lacking_next", lit(1), "offered")
    matching_buckets = array_intersect(concat("lacking", "lacking_next"), "offered")
    return (
        _subset_buckets(parts, breaks)
        .withColumn("meeting", matching_buckets)
        .select(
            *BREAK_CONTEXT_COLUMNS, "parts", "meeting", halves.alias("half", "bands")
        )
        .select("*", posexplode("bands").alias("subset", "band"))
        .filter(array_contains("meeting", col("band")))
        .withColumn(
            "bits", expr("shiftleft(bigint(subset), half * shiftright(size(parts), 1))")
        )
        .withColumn(
            "chosen", F.filter("parts", lambda part: getbit("bits", part["bit"]) == 1)
        )
        .select(
            *BREAK_CONTEXT_COLUMNS,
            "half",
            "band",
            F.size("parts").alias("part_count"),
            F.size("chosen").alias("size"),
            sum_field("shift", TOTAL.simpleString()),
            sum_field("ledger_change", TOTAL.simpleString()),
            struct(
                sum_field("guesses", "long"), sum_field("item_count", "long"), "bits"
            ).alias("set"),
        )
        .groupBy(
            *BREAK_CONTEXT_COLUMNS,
            "half",
            "band",
            "part_count",
            "size",
            "shift",
            "ledger_change",
        )
        .agg(count("*").alias("ways"), F.min("set").alias("set"))
    )


def _subset_buckets(parts: DataFrame, breaks: DataFrame) -> DataFrame:
    """Bucket each break's upper subset sums (``offered``) and lower subset shortfalls (``lacking``).

    Buckets are twice as wide as the tolerance, so a matching sum is in the same bucket or the next.
    """

    def to_units(amount: Column) -> Column:
        return (pmod(amount, lit(AMOUNT_MODULUS)) * UNITS_PER_AMOUNT).cast("long")

    def bucket_subset_sums(start: Column, shifts: Column) -> Column:
        def extend_sums(acc: Column, shift: Column) -> Column:
            return concat(
                acc, transform(acc, lambda total: (total + shift) % UNITS_MODULUS)
            )

        subset_sums = aggregate(
            transform(shifts, to_units), array(to_units(start)), extend_sums
        )
        return transform(
            subset_sums,
            lambda total: call_function("div", total, lit(UNITS_PER_BUCKET)),
        )

    part = struct("bit", *_effect_columns(), "item_count")
    midpoint = shiftright(F.size("parts"), 1)
    min_target = -col("gap") - TOLERANCE
    lower = transform(F.slice("parts.shift", 1, midpoint), lambda shift: -shift)
    upper = F.slice("parts.shift", midpoint + 1, F.size("parts"))
    bucket_count = UNITS_MODULUS // UNITS_PER_BUCKET
    return (
        parts.join(
            breaks.select("break_id", "gap", "ledger_total", "holdings_sign"),
            "break_id",
        )
        .groupBy(BREAK_CONTEXT_COLUMNS)
        .agg(sort_array(collect_list(part)).alias("parts"))
        .withColumn("offered", bucket_subset_sums(lit(0), upper))
        .withColumn("lacking", bucket_subset_sums(min_target, lower))
        .withColumn(
            "lacking_next",
            transform("lacking", lambda bucket: (bucket + 1) % bucket_count),
        )
    )


def _find_closing_sets(half_sets: DataFrame) -> DataFrame:
    """Find the pairs of half sets that close the gap without zeroing both sides."""

    def sum_halves(name: str) -> Column:
        return col(name) + col(f"upper.{name}")

    upper = struct("size", "shift", "ledger_change", "ways", "set").alias("upper")
    return (
        half_sets.filter("half = 0")
        .join(
            half_sets.filter("half = 1").select("break_id", "band", upper),
            ["break_id", "band"],
        )
        .filter(F.abs(col("ledger_total") + sum_halves("ledger_change")) > TOLERANCE)
        .select(
            "break_id",
            "spread",
            "part_count",
            sum_halves("size").alias("size"),
            F.abs(col("gap") + sum_halves("shift")).cast(TOTAL).alias("residual"),
            (col("ways") * col("upper.ways")).alias("ways"),
            *[
                sum_halves(f"set.{name}").alias(name)
                for name in ("guesses", "item_count", "bits")
            ],
        )
        .filter((col("residual") <= TOLERANCE) & (col("size") > 0))
    )


def _select_best_sets(sets: DataFrame) -> DataFrame:
    """Select each break's best set. ``chance`` ignores larger sets, which could not outrank it."""
    best_set = F.min(struct("guesses", "item_count", "residual", "bits")).alias("set")
    size = col("best.size")
    residual = col("best.set.residual")
    sets_tried = least(F.pow("part_count", size), F.pow(2, "part_count"))
    return (
        sets.groupBy("break_id", "spread", "part_count", "size")
        .agg(F.sum("ways").alias("ways"), best_set)
        .groupBy("break_id", "spread", "part_count")
        .agg(F.min(struct("size", "ways", "set")).alias("best"))
        .select(
            "break_id",
            "best.size",
            "best.ways",
            "best.set.*",
            least(_expected_false_matches(sets_tried, residual), lit(1.0)).alias(
                "chance"
            ),
        )
    )


def _find_bundled_breaks(search_stats: DataFrame, breaks: DataFrame) -> DataFrame:
    """Find breaks with unsplit bundles and the ``largest`` set size that could be significant."""
    max_sets = SIGNIFICANCE / _expected_false_matches(lit(1), lit(0))
    max_set_size = floor(try_divide(log(max_sets), log("candidate_count"))).alias(
        "largest"
    )
    return (
        search_stats.filter("NOT is_exhaustive")
        .join(breaks, "break_id")
        .select(
            *BREAK_CONTEXT_COLUMNS, "holdings_sign", "candidate_count", max_set_size
        )
        .filter("largest > 0")
    )


def _rank_items(
    bundled_breaks: DataFrame, bundles: DataFrame, items: DataFrame, claims: DataFrame
) -> DataFrame:
    """Rank the items eligible for a small set, giving each bundle consecutive ``rank`` values.

    If a break has so many candidates that only one item could be significant, look it up by amount.
    """
    bundles = bundles.select(*BUNDLE_KEY, "is_split")
    bundles = bundles.join(bundled_breaks, "break_id")
    items = items.withColumn("change", _signed_change())
    sign = when(col("item_type") == "line", 1).otherwise(col("holdings_sign"))
    amount_matches = (
        bundles.filter("largest = 1 AND NOT is_split")
        .withColumn("band", _explode_nearby_buckets(-col("gap") * sign))
        .join(claims, BUNDLE_KEY)
        .join(
            items.withColumn("band", _amount_bucket(_signed_change())),
            [*LOCATION_KEY, "evidence", "item_type", "band"],
        )
    )
    window = Window.partitionBy("break_id").orderBy("evidence", *ITEM_COLUMNS)
    rank = row_number().over(window).alias("rank")
    return union_by_name(
        [amount_matches, _expand_bundles(bundles.filter("largest > 1"), items, claims)]
    ).select(
        "break_id",
        "largest",
        "is_split",
        "evidence",
        *ITEM_COLUMNS,
        *_effect_columns(),
        rank,
    )


def _enumerate_small_half_sets(ranked_items: DataFrame) -> DataFrame:
    """Enumerate sets of up to half the ``largest`` size, rounded up, with parts in rank order.

    A part is a single item or a whole bundle, and spans the ranks from ``first`` to ``last``.
    """
    aggregations = [
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        *[F.sum(name).cast(TOTAL).alias(name) for name in ("shift", "ledger_change")],
        F.max("guesses").alias("guesses"),
        count("*").alias("item_count"),
    ]
    group_keys = ["break_id", "largest", "evidence", "item_type", "is_split"]
    item_parts = ranked_items.groupBy(*group_keys, "rank").agg(*aggregations)
    bundle_parts = (
        ranked_items.filter("largest > 1 AND NOT is_split")
        .groupBy(group_keys)
        .agg(*aggregations)
    )
    parts = materialize(
        union_by_name([item_parts, bundle_parts])
        .withColumn("size", lit(1))
        .withColumn(
            "loose_count", (~col("is_split") & col("rank").isNotNull()).cast("int")
        )
        .withColumn("ranks", array(struct("first", "last")))
        .select("break_id", "largest", "first", "last", "ranks", *SET_TOTALS)
    )
    next_parts = parts.select("break_id", struct("*").alias("upper"))
    sets_by_size = [parts]
    for size in range(1, ((parts.agg(F.max("largest")).first()[0] or 0) + 1) // 2):
        sets_by_size.append(
            sets_by_size[-1]
            .filter(col("largest") > 2 * size)
            .join(next_parts, "break_id")
            .filter(col("last") < col("upper.first"))
            .select(
                "break_id",
                "largest",
                "first",
                "upper.last",
                *_merge_upper_half_columns(),
            )
        )
    return union_by_name(sets_by_size)


def _merge_upper_half_columns() -> list[Column]:
    totals = [(col(name) + col(f"upper.{name}")).alias(name) for name in SET_TOTALS]
    return [concat("ranks", "upper.ranks").alias("ranks"), *totals]


def _find_best_small_sets(
    ranked_items: DataFrame, bundled_breaks: DataFrame
) -> DataFrame:
    """Find each break's best small closing set that uses an individual item of an unsplit bundle."""

    def deduplicate_sets(sets: DataFrame, boundary_col: str) -> DataFrame:
        best_set = F.min(struct("guesses", "item_count", "ranks")).alias("set")
        return (
            sets.groupBy(
                "break_id",
                boundary_col,
                "size",
                "shift",
                "ledger_change",
                "loose_count",
            )
            .agg(count("*").alias("ways"), best_set)
            .select("*", "set.*")
            .drop("set")
        )

    half_sets = _enumerate_small_half_sets(ranked_items)
    zero_cols = {name: lit(0) for name in ("last", *SET_TOTALS)}
    empty_sets = bundled_breaks.select("break_id").withColumns(
        zero_cols | {"ways": lit(1), "ranks": array()}
    )
    lower = union_by_name(
        [deduplicate_sets(half_sets.filter("2 * size <= largest"), "last"), empty_sets]
    )
    upper = deduplicate_sets(half_sets, "first").select(
        "break_id",
        _amount_bucket(col("shift")).alias("band"),
        struct("*").alias("upper"),
    )
    set_count = (col("ways") * col("upper.ways")).alias("ways")
    best_set = F.min(struct("guesses", "item_count", "residual", "ranks")).alias("set")
    false_matches = _expected_false_matches(
        F.pow("candidate_count", "size"), col("residual")
    )
    return (
        lower.join(bundled_breaks, "break_id")
        .withColumn("band", _explode_nearby_buckets(-col("gap") - col("shift")))
        .join(upper, ["break_id", "band"])
        .filter("last < upper.first AND upper.size - size IN (0, 1)")
        .select(*bundled_breaks.columns, set_count, *_merge_upper_half_columns())
        .withColumn("residual", F.abs(col("gap") + col("shift")).cast(TOTAL))
        .filter("size <= largest AND loose_count > 0")
        .filter(col("residual") <= TOLERANCE)
        .filter(F.abs(col("ledger_total") + col("ledger_change")) > TOLERANCE)
        .groupBy("break_id", "spread", "candidate_count", "size")
        .agg(F.sum("ways").alias("ways"), best_set)
        .groupBy("break_id", "spread", "candidate_count")
        .agg(F.min(struct("size", "ways", "set")).alias("best"))
        .select(
            "break_id",
            "spread",
            "candidate_count",
            "best.size",
            "best.ways",
            "best.set.*",
        )
        .withColumn("chance", least(false_matches, lit(1.0)))
    )


def _select_best_across_searches(sets: DataFrame) -> DataFrame:
    """Select each break's best set, preferring significant ones. The two searches are disjoint."""
    is_insignificant = (col("chance") > SIGNIFICANCE).alias("is_doubtful")
    set_struct = struct(
        is_insignificant, "guesses", "item_count", "residual", "chance", "bits", "ranks"
    )
    return (
        sets.groupBy("break_id", "size")
        .agg(F.sum("ways").alias("ways"), F.min(set_struct).alias("set"))
        .groupBy("break_id")
        .agg(F.min(struct("set.is_doubtful", "size", "ways", "set")).alias("best"))
        .select("break_id", "best.set.*", (col("best.ways") - 1).alias("rival_sets"))
    )


def _get_ranked_set_members(sets: DataFrame, ranked_items: DataFrame) -> DataFrame:
    items_with_ranges = ranked_items.join(
        sets.select("break_id", inline("ranks")), "break_id"
    )
    return items_with_ranges.filter("rank BETWEEN first AND last").select(
        "break_id", "evidence", *ITEM_COLUMNS
    )


def _get_set_members(
    sets: DataFrame, parts: DataFrame, items: DataFrame, claims: DataFrame
) -> DataFrame:
    selected_parts = parts.join(sets.select("break_id", "bits"), "break_id")
    selected_parts = selected_parts.filter(getbit("bits", col("bit")) == 1)
    bundled_items = _expand_bundles(
        selected_parts.filter("NOT is_split").drop(*ITEM_COLUMNS[1:]), items, claims
    )
    members = union_by_name([selected_parts.filter("is_split"), bundled_items])
    return members.select("break_id", "evidence", *ITEM_COLUMNS)


def _find_shared_product_portfolios(portfolios: DataFrame) -> DataFrame:
    portfolio_number = col("portfolio_number")
    is_shared = (F.min(portfolio_number) < F.max(portfolio_number)).alias("is_sharing")
    products = portfolios.groupBy("major_product").agg(is_shared)
    sharing_portfolios = join_on_hot_key(
        portfolios, products.filter("is_sharing"), "major_product"
    )
    return sharing_portfolios.select(portfolio_number, "is_sharing").distinct()
