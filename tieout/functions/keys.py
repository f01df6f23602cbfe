"""Key normalization for matching. Stored keys are never modified."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim, upper


def fold_case(text: Column | str) -> Column:
    """Lowercase the text for case-insensitive matching of ledger fields to holdings labels."""
    return lower(text)


def trim_key(key: Column | str) -> Column:
    """Trim leading and trailing spaces from the key. Tabs and non-breaking spaces are preserved."""
    return trim(key)


def normalize_key(key: Column | str) -> Column:
    """Normalize the key to uppercase ASCII alphanumerics without leading zeros, to tolerate typos.

    Return null if the result is empty, so that such keys never match each other.
    """
    cleaned_key = regexp_replace(key, r"\A[^A-Za-z1-9]+|[^A-Za-z0-9]+", "")
    return nullif(upper(cleaned_key), lit(""))
