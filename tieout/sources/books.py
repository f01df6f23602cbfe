"""Container for the input tables of a reconciliation."""

import json
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tieout.schemas import INPUT_SCHEMAS
from tieout.sources.files import SharedPath
from tieout.sources.readers import Source, read_table, stream_table
from tieout.sources.workspace import run_concurrently

LEDGER_TABLES = ("ledger", "accounts", "portfolios")
MAIN_TABLES = (*LEDGER_TABLES, "positions")


class Books:
    """The ledger, holdings and related tables, each loaded lazily on first access.

    Each table can be given as a :class:`Source`, a location string, or a DataFrame that already
    has the declared columns.
    """

    def __init__(self, spark: SparkSession, **tables: Source | str | DataFrame):
        unknown = sorted(tables.keys() - INPUT_SCHEMAS.keys())
        if unknown:
            raise ValueError(f"Unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self._given = tables
        self._opened = {
            name: df for name, df in tables.items() if isinstance(df, DataFrame)
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open a directory of ``<table>.parquet`` entries, or a JSON file of sources by table."""
        if path.endswith(".json"):
            source_configs = json.loads(SharedPath(spark, path).read_text())
            return cls(
                spark,
                **{name: Source(**config) for name, config in source_configs.items()},
            )
        return cls(
            spark,
            **{name: f"{path.rstrip('/')}/{name}.parquet" for name in INPUT_SCHEMAS},
        )

    def preload(self, *names: str) -> Self:
        """Load and validate tables concurrently. Defaults to the four main tables."""
        run_concurrently(
            self.spark, *[partial(self.table, name) for name in names or MAIN_TABLES]
        )
        return self

    def replace(self, **tables: Source | str | DataFrame) -> Self:
        """Return a copy with the given tables replaced, e.g. for a snapshot or what-if analysis."""
        books = type(self)(self.spark, **{**self._given, **tables})
        books._opened |= {
            name: df for name, df in self._opened.items() if name not in tables
        }
        return books

    def source(self, name: str) -> Source:
        """Return the :class:`Source` that the table is read from."""
        source = self._given.get(name)
        if not isinstance(source, Source | str):
            raise ValueError(f"These books name no location for {name}")
        return Source(source) if isinstance(source, str) else source

    def table(self, name: str) -> DataFrame:
        """Return the table with its declared schema."""
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, name, self.source(name))
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        return stream_table(self.spark, name, self.source(name))

    @property
    def ledger(self) -> DataFrame:
        """Trial balance lines for every period and run."""
        return self.table("ledger")

    @property
    def positions(self) -> DataFrame:
        """Lot history: one row per lot, date and version."""
        return self.table("positions")

    @property
    def accounts(self) -> DataFrame:
        """The chart of accounts, which maps each account to its financial field."""
        return self.table("accounts")

    @property
    def portfolios(self) -> DataFrame:
        """The many-to-many mapping between portfolios and ledger products."""
        return self.table("portfolios")
