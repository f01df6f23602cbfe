"""Read the tables in a corpus directory: ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.scaling import estimated_bytes

# Up to this many bytes per core, a shuffle costs less than leaving cores idle.
BYTES_PER_CORE = 2**27


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small corpus if it has fewer files than cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < cores
        and estimated_bytes(docs) <= cores * BYTES_PER_CORE
    )
    return docs.repartition(cores, "doc_id") if needs_repartition else docs
