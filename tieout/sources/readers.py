"""Batch and streaming readers that conform input tables to their declared schemas."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tieout.schemas import INPUT_SCHEMAS, build_schema
from tieout.sources.files import SharedPath
from tieout.sources.store import Store, Table

# A file stream skips files much older than the newest it has seen. Effectively disable that
# limit so that late-arriving files are always processed.
MAX_FILE_AGE = "36500d"

# Maximum number of files per micro-batch, unless the source sets its own limit.
FILES_PER_BATCH = 10_000


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns from its declared schema."""


@dataclass(frozen=True)
class Source:
    """The location of an input table and its mapping to the declared schema.

    Attributes:
        location: A path if it contains a slash, else the name of a catalog table or view.
        format: For a path, any Spark file format, or ``store`` for a store written by a job.
        options: Spark reader options, such as ``header`` or ``maxBytesPerTrigger``.
        renames: Mapping from source column names to declared column names.
        without: Declared columns known to be absent from the source. Reports need neither
            ``loaded_at`` nor ``lot_id``; a job that requires one fails with an error naming it.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    without: Collection[str] = ()

    @property
    def is_path(self) -> bool:
        """Whether the location is a file system path rather than a catalog name."""
        return "/" in self.location

    def columns(self, table_name: str) -> dict[str, StructField]:
        """Return the table's declared fields, keyed by source column name."""
        source_names = {
            target_name: source_name
            for source_name, target_name in self.renames.items()
        }
        fields = (
            column
            for column in INPUT_SCHEMAS[table_name]
            if column.name not in self.without
        )
        return {source_names.get(column.name, column.name): column for column in fields}

    def select_list(self, table_name: str) -> list[str]:
        """Build SQL expressions that rename and cast the source columns. Values are not trimmed."""
        return [
            f"CAST({quote_identifier(name)} AS {column.dataType.simpleString()}) AS {column.name}"
            for name, column in self.columns(table_name).items()
        ]


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def read_table(spark: SparkSession, table_name: str, source: Source | str) -> DataFrame:
    """Read an input table with exactly its declared columns and types."""
    source = Source(source) if isinstance(source, str) else source
    if not source.is_path:
        df = spark.read.options(**source.options).table(source.location)
    elif source.format == "store":
        df = _read_from_store(spark, table_name, source.location)
    else:
        df = spark.read.load(source.location, source.format, **source.options)
    return _conform_to_schema(df, table_name, source)


def stream_table(
    spark: SparkSession, table_name: str, source: Source | str
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    source = Source(source) if isinstance(source, str) else source
    options = {"maxFileAge": MAX_FILE_AGE, **source.options}
    if "maxBytesPerTrigger" not in options:
        options.setdefault("maxFilesPerTrigger", str(FILES_PER_BATCH))
    reader = spark.readStream.options(**options)
    if not source.is_path:
        return _conform_to_schema(reader.table(source.location), table_name, source)
    _validate_source_columns(spark, table_name, source)
    path = source.location
    if SharedPath(spark, path).is_file():
        # A file stream requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir}/{{{filename}}}"
    types = {
        name: column.dataType for name, column in source.columns(table_name).items()
    }
    return _conform_to_schema(
        reader.load(path, source.format, build_schema(**types)), table_name, source
    )


def _validate_source_columns(
    spark: SparkSession, table_name: str, source: Source
) -> None:
    """Check any existing files for missing columns, which an explicit schema would read as null."""
    try:
        read_table(spark, table_name, source)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def _read_from_store(spark: SparkSession, table_name: str, store_dir: str) -> DataFrame:
    store = Store(spark, store_dir)
    table = Table(table_name, INPUT_SCHEMAS[table_name])
    if not store.has(table):
        raise FileNotFoundError(f"The store at {store_dir} has no table {table_name}")
    return store.read(table)


def _conform_to_schema(df: DataFrame, table_name: str, source: Source) -> DataFrame:
    actual_columns = {name.lower() for name in df.columns}
    missing = [
        name
        for name in source.columns(table_name)
        if name.lower() not in actual_columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{table_name} at {source.location} lacks: {', '.join(missing)}"
        )
    return df.selectExpr(source.select_list(table_name))
