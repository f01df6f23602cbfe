"""Find and mask credentials in text, by known shapes and by entropy, in native expressions."""

import math
import re
import string
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    col,
    concat,
    exists,
    expr,
    flatten,
    get,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tieout.llm.expressions import map_span_gaps, indices, let, match_spans, merge_spans

# Findings at the same place are listed in this order.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = f"""(?i)({KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# Strings worth measuring. Every access key and hex key lies inside one.
MIN_CANDIDATE_LENGTH = 20
CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}={{0,2}}"

# Candidates that may look random but are harmless.
ALLOW_LIST = (
    # Words, names, paths and numbers: no digit between letters, no two capitals after a small one.
    "^(?!.*(?:[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]{2}))",
    # UUIDs.
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Placeholders and recited alphabets.
    "(?i)example|placeholder|changeme|abcdefgh|12345678",
)

MASK = "[REDACTED]"

# Entropy sums are kept in whole millionths of a bit, so that sliding adds up no rounding error.
MICROBITS = 10**6


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` is random if some ``window`` of it has ``bits`` per character.

    A run that is long enough for a candidate but shorter than the window is measured whole. It
    must reach the same share of the highest entropy that its length allows.
    """

    alphabet: str
    window: int
    bits: float


# Each threshold lies about a third of a bit below what a random window of the class averages.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.digits + string.ascii_uppercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_lowercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 24, 3.95),
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: ``(kind, start, end, value_start)`` of every finding in ``text``.

    Findings are ordered by start and kind, and different kinds may overlap. Offsets are code points
    from 0, without the end. An ``assign`` starts at its keyword, ahead of its value. An ``entropy``
    finding is a whole candidate with a random run of some class in it; only these are suppressed by
    the ``allow_list`` of regular expressions.

    A null text has no findings. A column already named ``secrets`` is replaced. Every row is
    handled by itself, repeated or not, and nothing is shuffled.
    """

    def assigned(match: Column) -> Column:
        return match.withField(
            "value", regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2)
        )

    def is_long(assignment: Column) -> Column:
        return F.length(assignment["value"]) >= MIN_ASSIGNED_VALUE_LENGTH

    def is_random(candidate: Column) -> Column:
        allowed = reduce(or_, map(candidate["value"].rlike, allow_list), lit(False))
        random_runs = (_has_random_run(candidate["value"], kind) for kind in classes)
        return ~allowed & reduce(or_, random_runs, lit(False))

    text, candidates = col("text"), col("secrets")
    may_assign = when(text.contains(":") | text.contains("="), text)
    assignments = transform(match_spans(may_assign, ASSIGNMENT_PATTERN), assigned)
    found = concat(
        _to_sortable_findings("assign", F.filter(assignments, is_long)),
        _match_within_candidates("access", ACCESS_KEY_PATTERN, candidates),
        _match_within_candidates("hex", HEX_KEY_PATTERN, candidates),
        _to_sortable_findings("entropy", F.filter(candidates, is_random)),
    )
    in_order = transform(sort_array(found), lambda entry: entry["finding"])
    return docs.withColumn("secrets", match_spans(text, CANDIDATE_PATTERN)).withColumn(
        "secrets", in_order
    )


def mask_secrets(docs: DataFrame, mask: str = MASK, **options) -> DataFrame:
    """Mask the values that ``find_secrets`` finds, overlapping ones as one."""
    found = find_secrets(docs.select("text", struct("*").alias("row")), **options)
    spans = col("secrets")

    def around_spans(chars: Column) -> Column:
        return map_span_gaps(
            spans, size(chars), lambda at, n: array_join(F.slice(chars, at, n), "")
        )

    masked = array_join(let(split("text", ""), around_spans), mask)
    text = when(size(spans) > 0, masked).otherwise(col("text"))
    return found.withColumn("secrets", masking_edits(spans)).select(
        *[
            (text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def masking_edits(secrets: Column, mask: str = MASK) -> Column:
    """``(start, end, text)`` edits that put one mask over each stretch of secret values."""
    values = transform(
        secrets, lambda found: found.withField("start", found["value_start"])
    )
    return transform(
        merge_spans(values), lambda span: span.withField("text", lit(mask))
    )


def peak_entropy(run: Column, kind: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a run of one class.

    With counts c in a window of w, the entropy is log w - sum(c log c) / w. Sliding by a character
    changes two counts, and the sum by two terms. A run shorter than the window gives null.
    """
    terms = [
        round(MICROBITS * n * math.log2(max(n, 1))) for n in range(kind.window + 2)
    ]
    rises = ", ".join(f"{after - before}L" for before, after in zip(terms, terms[1:]))
    rise_from = expr(f"array({rises})")

    def lowest_sum(codes: Column) -> Column:
        def slide(state: Column, at: Column) -> Column:
            entering = codes[at]
            leaving = get(codes, at - kind.window)

            def leaves(code: Column) -> Column:
                return code.eqNullSafe(leaving).cast("int")

            counts = state["counts"]
            fall = when(leaving.isNotNull(), rise_from[counts[leaving] - 1]).otherwise(
                0
            )
            total = (
                state["total"] - fall + rise_from[counts[entering] - leaves(entering)]
            )
            moved = transform(
                counts, lambda n, i: n + (i == entering).cast("int") - leaves(i)
            )
            lowest = when(at >= kind.window - 1, least(state["lowest"], total))
            return struct(
                moved.alias("counts"), total.alias("total"), lowest.alias("lowest")
            )

        empty = struct(array_repeat(lit(0), len(kind.alphabet)), lit(0), lit(None))
        start = empty.cast("struct<counts: array<int>, total: long, lowest: long>")
        return aggregate(indices(size(codes)), start, slide)["lowest"]

    codes = transform(split(run, ""), lambda char: instr(lit(kind.alphabet), char) - 1)
    return math.log2(kind.window) - let(codes, lowest_sum) / (MICROBITS * kind.window)


def _has_random_run(candidate: Column, kind: CharacterClass) -> Column:
    def is_random(run: Column) -> Column:
        lowered = kind.bits * log2(F.length(run)) / math.log2(kind.window)
        if_short = when(F.length(run) < kind.window, _entropy(run) >= lowered)
        return if_short.otherwise(peak_entropy(run, kind) >= kind.bits)

    pattern = (
        f"[{re.escape(kind.alphabet)}]{{{min(kind.window, MIN_CANDIDATE_LENGTH)},}}"
    )
    return exists(regexp_extract_all(candidate, lit(pattern), 0), is_random)


def _entropy(run: Column) -> Column:
    """The Shannon entropy of a whole run, in bits per character."""
    length = F.length(run)

    def add(bits: Column, char: Column) -> Column:
        return bits + log2(length / (length - F.length(replace(run, char))))

    return aggregate(split(run, ""), lit(0.0), add) / length


def _match_within_candidates(kind: str, pattern: str, candidates: Column) -> Column:
    def matches(candidate: Column) -> Column:
        return _to_sortable_findings(
            kind, match_spans(candidate["value"], pattern), candidate["start"]
        )

    return flatten(transform(candidates, matches))


def _to_sortable_findings(kind: str, spans: Column, origin: Column | int = 0) -> Column:
    def entry(span: Column) -> Column:
        start, end = ((span[name] + origin).alias(name) for name in ("start", "end"))
        value_start = (end - F.length(span["value"])).alias("value_start")
        finding = struct(lit(kind).alias("kind"), start, end, value_start)
        return struct(
            start,
            lit(SECRET_KINDS.index(kind)).alias("order"),
            finding.alias("finding"),
        )

    return transform(spans, entry)
