"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema; the last returns every chunk of every document with its token
ids, its sequence and its offset in that sequence. Each stage's output is materialised to limit
recomputation after an executor failure.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.llm.corpus import read_corpus_table, read_labels, store
from tallyshire.llm.decontamination import drop_contaminated
from tallyshire.llm.jaccard_join import drop_near_duplicates
from tallyshire.llm.queries import build_packed_tokens
from tallyshire.llm.secret_scan import redact_secrets
from tallyshire.llm.toxicity import drop_toxic
from tallyshire.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    return drop_toxic(docs, read_labels(spark, sf_dir, "toxic"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with token ids, into sequences."""
    return build_packed_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
