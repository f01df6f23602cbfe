"""Parse trial balance extracts: ``period|run_id|account_number|major_product|balance``.

Fields are pipe-delimited, with no quote handling or trimming. Empty fields are parsed as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from tieout.functions.dates import strict_date
from tieout.schemas import LEDGER_LINE_SCHEMA

HEADER = "header"
LOADED = "loaded"

# Header line prefix, and patterns for run IDs and amounts that fit their types without rounding.
HEADER_PREFIX = "period|"
RUN_ID_PATTERN = r"\A[0-9]{1,18}\z"
BALANCE_PATTERN = r"\A-?[0-9]{1,14}(\.[0-9]{1,4})?\z"


def parse_ledger_extract(extract: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, if it is ``loaded``, its five typed ledger columns."""
    text, parts = col("line_text"), col("parts")
    raw_cols = {
        name: nullif(get(parts, index), lit(""))
        for index, name in enumerate(LEDGER_LINE_SCHEMA.names)
    }
    outcome = (
        when(text.startswith(HEADER_PREFIX), HEADER)
        .when(text.isNull() | (size(parts) != len(raw_cols)), "bad_field_count")
        .when(
            raw_cols["period"].isNotNull() & strict_date(raw_cols["period"]).isNull(),
            "bad_period",
        )
        .when(~raw_cols["run_id"].rlike(RUN_ID_PATTERN), "bad_run_id")
        .when(~raw_cols["balance"].rlike(BALANCE_PATTERN), "bad_balance")
        .otherwise(LOADED)
    )
    typed_cols = {
        field.name: when(
            col("outcome") == LOADED, raw_cols[field.name].try_cast(field.dataType)
        )
        for field in LEDGER_LINE_SCHEMA
    }
    return (
        extract.withColumn("parts", split(text, r"\|"))
        .withColumn("outcome", outcome)
        .withColumns(typed_cols)
        .drop("parts")
    )
