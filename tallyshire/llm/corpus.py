"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.lookup import prepare_lookup
from tallyshire.runtime import materialise_as_table
from tallyshire.sources.tables import table_path

# Ids may be null or duplicated, so findings are joined to documents on both id and text hash.
KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the key columns, the sanitised text and any ``extra_cols``.

    Also sets a small Arrow batch size on the session unless one is already configured. At the
    default of 64 MB, copies of a text batch use several hundred megabytes off-heap per JVM.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
        *extra_cols,
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which the operators use to size their shuffles."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_findings(
    texts_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join findings, which must be unique per key, to the output of `select_keyed_texts`."""
    findings_df = findings_df.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = F.expr("doc_id <=> found_id AND text_hash = found_hash")
    return texts_df.join(findings_df, join_condition, how).drop(
        "found_id", "found_hash"
    )


def filter_by_keys(docs: DataFrame, findings_df: DataFrame, how: str) -> DataFrame:
    """Return rows of ``docs`` whose key is (left_semi) or is not (left_anti) in ``findings_df``."""
    keys_df = prepare_lookup(
        findings_df.selectExpr("doc_id AS id", "text_hash AS hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(keys_df["id"]) & (
        F.xxhash64(docs["text"]) == keys_df["hash"]
    )
    return docs.join(keys_df, join_condition, how)


def store(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result to shared storage and let Spark free its shuffle files.

    Spark would otherwise retain them until the plan is garbage collected, so a job would need
    enough disk space for all its phases at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labels(
    texts_df: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_docs`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. If an id has conflicting labels, 1 takes precedence.
    """
    typed_labels_df = labels_df.select(
        F.col("doc_id").cast("bigint"), F.col("label").try_cast("int")
    )
    return (
        typed_labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )


def select_labelled_examples(keyed_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return one labelled row per id from `sample_labels`, without shuffling unsampled rows."""
    value_cols = [name for name in keyed_df.columns if name != "doc_id"]
    return (
        keyed_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by(F.struct(*value_cols), "text_hash").alias("row"))
        .select("doc_id", "label", "row.*")
    )
