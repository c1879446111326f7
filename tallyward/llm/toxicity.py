"""Score texts for toxicity based on the clauses matched by ``abuse_grammar``.

A text's *evidence* is the weighted sum of its matches, which a logistic function maps to a score.
The grammar handles English without training. With labelled data, the model also learns additional
insults in any language and fits the weights.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.llm.abuse_grammar import ClauseMatcher, TokenizedTexts
from tallyward.llm.arrays import flatten_lists, lists_from, lengths_to_row_indices
from tallyward.llm.batches import (
    Batches,
    append_columns,
    broadcast_value,
    iter_text_chunks,
)
from tallyward.llm.corpus import (
    select_keyed_texts,
    checkpoint_step,
    checkpoint_lookup,
    checkpoint_narrow,
)
from tallyward.llm.vocabulary import WORD_CHUNK_BYTES, to_word_key
from tallyward.llm.words import distinct_words, word_frequencies

DEFAULT_WEIGHTS = {
    "insult": 1.0,
    "threat": 2.0,
    "negated": 0.1,
    "reported": 0.3,
    "untargeted": 0.5,
    # Logistic parameters: the evidence that scores 0.5, and the slope around that point.
    "midpoint": 0.75,
    "steepness": 10.0,
}
_SCOPES = ("negated", "reported", "untargeted")
PATTERNS = [
    frozenset([kind, *scopes])
    for kind in ("insult", "threat")
    for count in range(len(_SCOPES) + 1)
    for scopes in combinations(_SCOPES, count)
]

_MIN_TOXIC_SHARE = 0.75
_MIN_BLAME, _MIN_BLAME_PER_USE = 0.2, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The learned ``insults`` and a weight for each key in ``DEFAULT_WEIGHTS``."""

    insults: tuple[str, ...] = ()
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)

    def log_odds(self, match_counts: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of match counts, with columns in ``PATTERNS`` order."""
        weights = [
            math.prod(self.weights[name] for name in sorted(pattern))
            for pattern in PATTERNS
        ]
        margin = np.log1p((match_counts * weights).sum(axis=1)) - np.log1p(
            self.weights["midpoint"]
        )
        return self.weights["steepness"] * margin


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1 and an ``abusive_matches`` count.

    Null or empty texts have no matches and get the minimum score. Every row is scored, including
    duplicates, regardless of its other columns. Existing columns with the output names are
    replaced. Empty input produces empty output. Invalid UTF-8 bytes separate words like a space.
    """
    model_bc = broadcast_value(docs.sparkSession, model)

    def build_scorer() -> Callable[[pa.Array], list]:
        return partial(
            _score_texts, model_bc.value, ClauseMatcher(model_bc.value.insults)
        )

    output_types = {"toxicity": "double", "abusive_matches": "long"}
    return append_columns(docs, text_col, output_types, build_scorer)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Learn insults and weights from the documents labelled 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled, by id hash. Identical texts are deduplicated into
    one example, which is toxic if at least half of the copies are. Every word that occurs mainly in
    toxic examples is a candidate insult, and only the selected words are collected to the driver.

    Rows with a null label or id are ignored, and an id with conflicting labels is treated as toxic.
    Duplicate document ids keep the maximum text. If there are no examples, the default model is
    returned.
    """
    doc_labels = (
        labels.filter(as_column(label_col).isNotNull() & as_column(id_col).isNotNull())
        .groupBy(as_column(id_col).cast("long").alias("doc_id"))
        .agg(F.max(as_column(label_col).cast("boolean")).alias("toxic"))
    )
    sampled_labels = checkpoint_step(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples = _deduplicate_examples(
        select_keyed_texts(docs, id_col, text_col), sampled_labels
    )
    model = ToxicityModel(_learn_insults(examples))

    count_matches = partial(
        _count_example_matches, broadcast_value(docs.sparkSession, model)
    )
    features = examples.mapInArrow(count_matches, "matches array<long>, toxic boolean")
    histogram = (
        features.groupBy("matches").agg(F.count("*"), F.count_if("toxic")).toArrow()
    )
    match_counts = flatten_lists(histogram[0].combine_chunks())[0].reshape(
        -1, len(PATTERNS)
    )
    return _fit_weights(
        model, match_counts, histogram[1].to_numpy(), histogram[2].to_numpy()
    )


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` per distinct example, shuffling only digests."""
    deduplicated = (
        texts.join(F.broadcast(labels), "doc_id")
        .groupBy(F.sha2("text", 256))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.expr("2 * count_if(toxic) >= count(*) AS toxic"),
        )
    )
    return texts.join(
        checkpoint_lookup(deduplicated.select("doc_id", "toxic")), "doc_id"
    )


def _learn_insults(examples: DataFrame) -> tuple[str, ...]:
    """Return the words that best explain the toxic labels.

    Most words that occur mainly in toxic examples are incidental, such as the rare words of a text
    with many revisions. To filter them out, each toxic example splits one unit of attribution among
    its candidate words, then splits it again in proportion to each word's total from the first
    pass. Incidental words end up with negligible attribution.
    """
    join_key = to_word_key("word").alias("key")
    candidates = checkpoint_narrow(
        examples.mapInArrow(
            _emit_word_occurrences, "word string, toxic long, clean long"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic >= 2 AND toxic >= {_MIN_TOXIC_SHARE} * (toxic + clean)")
        .select(
            join_key,
            "word",
            "toxic",
            F.expr("pow(toxic / (toxic + clean + 1), 4) AS reliability"),
        )
    )
    occurrences = checkpoint_narrow(
        examples.filter("toxic")
        .mapInArrow(_emit_document_words, "doc_id long, word string")
        .select("doc_id", join_key)
        .join(checkpoint_lookup(candidates.select("key", "reliability")), "key")
    )
    attribution = _aggregate_attribution(
        occurrences.withColumn("claim", F.col("reliability"))
    )
    scored = occurrences.join(checkpoint_lookup(attribution), "key")
    attribution = _aggregate_attribution(
        scored.withColumn("claim", F.col("reliability") * F.col("blame"))
    )
    # Round so that floating-point summation order cannot flip a word right at the threshold.
    threshold = F.greatest(F.lit(_MIN_BLAME), _MIN_BLAME_PER_USE * F.col("toxic"))
    insults = candidates.join(checkpoint_lookup(attribution), "key").filter(
        F.round(F.col("blame") - threshold, 9) >= 0
    )
    return tuple(sorted(insults.select("word").toArrow()["word"].to_pylist()))


def _aggregate_attribution(occurrences: DataFrame) -> DataFrame:
    """Normalize ``claim`` to sum to 1 per ``doc_id``, then sum it per ``key`` as ``blame``."""
    totals = checkpoint_lookup(
        occurrences.groupBy("doc_id").agg(F.sum("claim").alias("total"))
    )
    return (
        occurrences.join(totals, "doc_id")
        .groupBy("key")
        .agg(F.expr("sum(claim / total) AS blame"))
    )


def _fit_weights(
    model: ToxicityModel,
    match_counts: np.ndarray,
    n_examples: np.ndarray,
    n_toxic: np.ndarray,
) -> ToxicityModel:
    """Fit MAP weights by compass search, with log-normal priors centred on the defaults."""

    def build_model(log_scales: np.ndarray) -> ToxicityModel:
        pairs = zip(DEFAULT_WEIGHTS.items(), np.exp(log_scales).tolist())
        return replace(
            model, weights={name: value * scale for (name, value), scale in pairs}
        )

    def loss(log_scales: np.ndarray) -> float:
        log_odds = build_model(log_scales).log_odds(match_counts)
        return (
            n_examples @ np.logaddexp(0, log_odds)
            - n_toxic @ log_odds
            + 2 * log_scales @ log_scales
        )

    axes = np.eye(len(DEFAULT_WEIGHTS))
    log_scales, step_size = np.zeros(len(axes)), 0.5
    while step_size > 1e-3:
        best = min(log_scales + step_size * np.vstack([axes, -axes]), key=loss)
        if loss(best) < loss(log_scales) - 1e-6:
            log_scales = best
        else:
            step_size /= 2
    return build_model(log_scales)


def _score_texts(
    model: ToxicityModel, matcher: ClauseMatcher, texts: pa.Array
) -> list[np.ndarray]:
    match_counts = _count_matches(matcher, texts.cast(pa.string()).fill_null(""))
    return [
        np.exp(-np.logaddexp(0, -model.log_odds(match_counts))),
        match_counts.sum(axis=1),
    ]


def _count_matches(matcher: ClauseMatcher, texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), len(PATTERNS)), np.int64)
    for row, pattern_counts in matcher.matches(texts).items():
        counts[row] = [pattern_counts[pattern] for pattern in PATTERNS]
    return counts


def _emit_word_occurrences(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, WORD_CHUNK_BYTES):
        tokenized = TokenizedTexts(chunk["text"])
        words, codes = distinct_words(tokenized.words)
        rows, codes, _ = word_frequencies(
            codes, lengths_to_row_indices(tokenized.per_text)
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        doc_counts = [
            np.bincount(codes[mask], minlength=len(words))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([words, *doc_counts], names=["word", "toxic", "clean"])


def _emit_document_words(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        tokenized = TokenizedTexts(chunk["text"])
        words, codes = distinct_words(tokenized.words)
        rows, codes, _ = word_frequencies(
            codes, lengths_to_row_indices(tokenized.per_text)
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"].take(rows), "word": words.take(codes)}
        )


def _count_example_matches(model: Broadcast, batches: Batches) -> Batches:
    matcher = ClauseMatcher(model.value.insults)
    for chunk in iter_text_chunks(batches):
        counts = _count_matches(matcher, chunk["text"]).ravel()
        matches = lists_from(counts, np.full(len(chunk), len(PATTERNS)))
        yield pa.record_batch({"matches": matches, "toxic": chunk["toxic"]})
