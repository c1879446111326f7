"""Queries that run each corpus operator on a full table in a data directory, with production settings.

The operators return texts, ids and spans. These queries output digests of them, so that two runs or
two tools can be compared without storing another copy of the corpus.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.bpe import build_codec
from tallyward.llm.corpus import read_corpus, checkpoint_step, join_summary
from tallyward.llm.jaccard import cluster_by_jaccard
from tallyward.llm.language_model import score_texts, train_language_model
from tallyward.llm.neighbors import build_index, nearest_neighbors, tune_relaxation
from tallyward.llm.packing import pack_pieces, tokenize_into_pieces
from tallyward.llm.repeats import remove_repeats
from tallyward.llm.spelling import group_variants, extract_words
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.tokenizer_files import tokenizer_path
from tallyward.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyward.llm.urls import Rule, extract_host_links, classify_urls
from tallyward.llm.vector_codes import train_codebooks

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5
# Shorter words that differ by one letter are usually different words.
MIN_VARIANT_LENGTH = 7

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult and drug-selling sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "porn",
    "xxx",
    "pills",
    "viagra",
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding.

    The relaxation factor is tuned on a sample of the queries, and the sample recall is reported.
    """
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    relaxation, sample_recall = tune_relaxation(index, queries, 20)
    return nearest_neighbors(index, queries, 20, relaxation).withColumns(
        {"relaxation": F.lit(relaxation), "sample_recall": F.lit(sample_recall)}
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table in ``data_dir``, holding out one fifth."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return train_toxicity(docs, labels.filter(~_in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out of training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "abusive_matches",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word trigrams have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_corpus(spark, data_dir), words=3, threshold=0.9, count_links=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path(PIECE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence placement and token id checksum for each piece of ``docs``."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    pieces = tokenize_into_pieces(docs, tokenizer, CONTEXT_TOKENS, END_OF_DOCUMENT_ID)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, CONTEXT_TOKENS).placements


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a packing plan for the corpus that heuristically minimizes the sequence count."""
    return packing_plan(read_corpus(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    codec = build_codec(docs, tokenizer_path(WORD_TOKENIZER))
    return codec.decode(codec.encode(docs), text_col="decoded").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in earlier documents."""
    return remove_repeats(read_corpus(spark, data_dir), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to its host's links."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    urls = pages.select("page_id", "url")
    links = extract_host_links(pages)
    return classify_urls(urls, links, URL_RULES, blocked_words=BLOCKED_HOST_WORDS).drop(
        "url"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, reporting the error per vector and per label."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = train_codebooks(vectors, parts=16, size=64, rounds=2, scale=256)
    encoded = checkpoint_step(codebooks.encode(vectors))
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    components = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_summary(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants of the long words in the corpus under their most frequent spelling."""
    words = extract_words(read_corpus(spark, data_dir), MIN_VARIANT_LENGTH)
    return group_variants(words, MIN_VARIANT_LENGTH)
