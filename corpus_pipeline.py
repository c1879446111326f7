"""Build a sequence packing plan from raw documents in four materialized stages.

The stages filter toxic documents, keep one document per near-duplicate cluster, remove passages
repeated from earlier documents, and pack the remaining text into training sequences.

All stages handle edge cases the same way. Rows with a null ``doc_id`` cannot be referenced and are
dropped. Rows are deduplicated by id, keeping the text that sorts last. Null or empty text is
non-toxic, is never a duplicate, and is packed as just its end token. Extra columns pass through the
first three stages unchanged, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.llm.corpus import (
    deduplicate_by_id,
    prepare_corpus,
    checkpoint_lookup,
    text_or_empty,
)
from tallyward.llm.jaccard import cluster_by_jaccard
from tallyward.llm.queries import TOXICITY_THRESHOLD, packing_plan, toxicity_model
from tallyward.llm.repeats import remove_spans, find_repeated_spans
from tallyward.llm.toxicity import score_toxicity
from tallyward.runtime import releasing_shuffles
from tallyward.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5, using a model trained on ``labels`` in ``sf_dir``."""
    corpus = _pack_extra_columns(docs)
    scored = score_toxicity(corpus, toxicity_model(spark, corpus, sf_dir))
    return _unpack_extra_columns(
        scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    corpus = _pack_extra_columns(docs)
    clusters = cluster_by_jaccard(corpus, words=5, threshold=0.8, count_links=False)
    duplicates = clusters.filter("doc_id != component_id").select("doc_id")
    return _unpack_extra_columns(
        corpus.join(checkpoint_lookup(duplicates), "doc_id", "anti"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings also found in a document with a smaller id, and update ``n_chars``.

    Documents left with only whitespace after a removal are dropped. An ``n_chars`` column that is
    not int or bigint is not treated as a character count and passes through unchanged.
    """
    corpus = _pack_extra_columns(docs).withColumns(
        {"is_null": F.isnull("text"), "text": text_or_empty("text")}
    )
    cleaned = remove_spans(
        corpus, find_repeated_spans(corpus.select("doc_id", "text"), min_bytes=50)
    )
    changed = F.array_size("spans") > 0
    cleaned = cleaned.filter(~changed | F.col("text").rlike(r"\S"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = F.when(changed, F.char_length("text")).otherwise(
            F.col("others.n_chars")
        )
        cleaned = cleaned.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(
        cleaned.withColumn("text", F.when(~F.col("is_null"), F.col("text"))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence of up to 4,096 tokens."""
    return packing_plan(prepare_corpus(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared folder."""
    work_dir = new_work_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and nest non-text columns in ``others`` to avoid name collisions."""
    extra_cols = [as_column(name) for name in docs.columns if name != "text"]
    return deduplicate_by_id(
        prepare_corpus(docs).select(
            "doc_id", "text", F.struct(*extra_cols).alias("others")
        )
    )


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten the ``others`` struct and restore the column order of ``docs``."""
    return packed_df.select("text", "others.*").select(*map(as_column, docs.columns))
