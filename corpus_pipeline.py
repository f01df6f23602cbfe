"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the corpus directory containing ``documents``, ``labels`` and ``benchmark``. Every stage
but the last preserves its input columns, including any extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tieout.llm.corpus import read_corpus_table, read_documents
from tieout.llm.decontamination import drop_contaminated
from tieout.llm.jaccard_join import drop_near_duplicates
from tieout.llm.packing import pack_documents
from tieout.llm.quality import THRESHOLD, fit_quality_model, is_held_out, quality_score
from tieout.llm.secret_scan import mask_secrets
from tieout.llm.tokenizer import load_vocabulary
from tieout.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return docs.filter(
        quality_score("text", fit_quality_model(docs, labels)) >= THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with no words or a null id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. Empty documents are left unassigned."""
    return pack_documents(docs, load_vocabulary(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
