"""Score texts with a hidden Markov language model trained on a full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Every training
word has its own emission probability in each state, and each out-of-vocabulary word gets the
probability of one extra token. Texts are never truncated, in either training or scoring.

The model stores each word's expected emission counts per state (``uses``). Counts for a bounded
number of frequent words are broadcast. The rest stay in a sharded table (see ``word_shards``), from
which each block of texts fetches only the words it needs. This split does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm import word_shards
from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    lists_from,
    mix64,
    lengths_to_offsets,
    row_sums,
)
from tallyward.llm.batches import (
    Batches,
    broadcast_value,
    iter_sorted_groups,
    iter_text_chunks,
)
from tallyward.llm.corpus import WorkTables, select_keyed_texts
from tallyward.llm.hmm import Hmm
from tallyward.llm.vocabulary import WORD_CHUNK_BYTES, select_frequent_words
from tallyward.llm.word_shards import (
    pack,
    pack_by_shard,
    unpack,
    unpack_words,
    word_hashes,
)
from tallyward.llm.words import tokenize_lowercase
from tallyward.operators.reshape import union_by_name

BLOCK_BYTES = 3 << 20
_TOKENS_PER_TASK = 1 << 23
_SHARD_WORDS, _SHARD_TOKENS = 1 << 17, 1 << 22
_INITIAL_SELF_TRANSITION_PROB = 0.95
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, symbols binary, word_shards binary,"
    " requests array<struct<shard:long,words:binary>>"
)


@dataclass(frozen=True)
class States:
    """Model parameters sent to every task. ``uses`` holds the broadcast words' emission counts."""

    start: np.ndarray
    transitions: np.ndarray
    # Expected number of tokens emitted by each state.
    totals: np.ndarray
    uses: np.ndarray
    tokens: int
    distinct_tokens: int

    def hmm(self, extra_counts: np.ndarray) -> Hmm:
        """Build an HMM from the broadcast counts plus ``extra_counts``, in the latter's precision.

        Smoothing adds one pseudo-count per vocabulary word in total, split evenly across states
        and distributed over words in proportion to their frequency.
        """
        emission_counts = np.vstack([self.uses, extra_counts])
        prior = self.distinct_tokens / len(self.start)
        word_counts = emission_counts @ np.ones(len(self.start), emission_counts.dtype)
        oov_prob = 1 / (self.tokens + self.distinct_tokens + 1)
        smoothing = np.eye(len(self.start)) + prior / max(self.tokens, 1)
        weights = smoothing * (1 - oov_prob) / np.maximum(self.totals + prior, oov_prob)
        emissions = emission_counts @ weights.astype(emission_counts.dtype)
        emissions[word_counts == 0] = oov_prob
        return Hmm(self.start, self.transitions, emissions.T)

    def reestimated(self, counts: np.ndarray) -> "States":
        """Run the M-step on aggregated :attr:`Hmm.count_shape` counts for the broadcast words."""
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + len(self.start)], axis=1
        )
        return replace(
            self,
            start=(start_counts[:, 0] + 1) / (start_counts + 1).sum(),
            transitions=(transition_counts + 1)
            / (transition_counts + 1).sum(axis=1, keepdims=True),
            totals=start_counts[:, 0] + transition_counts.sum(axis=0),
            uses=np.float32(emission_counts.T).copy("C"),
        )


@dataclass(frozen=True)
class LanguageModel:
    """An HMM language model whose vocabulary is split into broadcast and sharded words.

    ``words`` and ``times`` hold the broadcast words and their counts, with the end token first.
    ``vocabulary`` holds the rest, one row per shard, and ``table`` their expected emission counts.
    """

    words: pa.Array
    times: np.ndarray
    states: States
    shards: int
    vocabulary: DataFrame
    table: DataFrame

    @property
    def train_tokens(self) -> int:
        return self.states.tokens


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_words: int = 1 << 17,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model with ``iterations`` Baum-Welch passes over the full texts in ``docs``.

    ``broadcast_words`` and ``block_bytes`` affect only performance and floating-point rounding.

    A null or empty text consists of just the end token. Rows with a null id are dropped, duplicate
    ids keep the maximum text, and other columns are ignored. Empty input produces a model with an
    empty vocabulary.
    """
    if min(states, iterations) < 1:
        raise ValueError("a model needs at least one state and one iteration")
    texts = select_keyed_texts(docs, id_col, text_col)
    work = WorkTables(docs.sparkSession)
    model = _init_model(texts, work, states, broadcast_words, seed)
    blocks, num_tasks = _blocks(texts, model, work, block_bytes)
    word_locations = work.write(_lookup_block_words(blocks, model).drop("times"))
    for _ in range(iterations):
        previous_model = model
        model = _run_em_iteration(model, blocks, word_locations, num_tasks, work)
        work.discard(previous_model.table)
    work.discard(blocks, word_locations)
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the exact log10 probability of the full text under the model. ``base_score`` is the
    same under an add-one smoothed unigram model, and ``n_known`` counts the tokens seen in training.

    A null or empty text consists of just the end token. Rows with a null id are dropped, duplicate
    ids keep the maximum text, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col)
    blocks, num_tasks = _blocks(texts, model, WorkTables(spark), block_bytes)
    return _attach_emission_counts(
        blocks, _lookup_block_words(blocks, model), model, num_tasks
    ).mapInArrow(
        partial(_score_blocks, broadcast_value(spark, (model.states, model.times))),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def init_emission_counts(
    words: pa.Array, times: np.ndarray, states: int, seed: int
) -> np.ndarray:
    """Split each word's count across states in random proportions fixed by the word and seed."""
    hash_offsets = (
        np.arange(2 * states * seed, 2 * states * (seed + 1), dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    uniform = (
        (mix64(word_hashes(words)[:, None] + hash_offsets) >> np.uint64(11)) + 0.5
    ) / 2**53
    weights = np.log(uniform[:, ::2] * uniform[:, 1::2])
    return np.float32(times[:, None] * weights / weights.sum(axis=1, keepdims=True))


def _init_model(
    texts: DataFrame, work: WorkTables, states: int, broadcast_words: int, seed: int
) -> LanguageModel:
    """Initialize with random emissions and strong self-transitions so states specialize quickly."""
    num_tasks = max(texts.rdd.getNumPartitions(), 1)
    word_counts = work.write(
        word_shards.aggregate_word_counts(texts.select("text"), num_tasks, _tally)
    )
    frequent = select_frequent_words(word_counts, broadcast_words)
    broadcast_vocab = frequent.toArrow().sort_by(
        [("times", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([""]), *broadcast_vocab["word"].cast(pa.string()).chunks]
    )
    frequent_counts = np.append(texts.count(), broadcast_vocab["times"].to_numpy())
    vocab_size, total_word_count = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("times"), F.lit(0))
    ).first()
    num_rare_words = vocab_size - len(broadcast_vocab)
    num_rare_tokens = total_word_count - int(frequent_counts[1:].sum())
    shards = 1 + max(num_rare_words // _SHARD_WORDS, num_rare_tokens // _SHARD_TOKENS)
    rare_words = word_counts.join(F.broadcast(frequent.select("word")), "word", "anti")
    vocabulary = work.write(word_shards.shard_vocabulary(rare_words, shards))
    work.discard(word_counts)

    def init_shard_counts(batches: Batches) -> Batches:
        for shard in iter_sorted_groups(batches, ["shard"]):
            words_and_counts = unpack_words(shard["words"]), unpack(
                shard["times"], np.int64
            )
            vectors = pack(init_emission_counts(*words_and_counts, states, seed))
            yield pa.record_batch({"shard": shard["shard"], "vectors": vectors})

    num_tokens = total_word_count + int(frequent_counts[0])
    initial_states = States(
        start=np.full(states, 1 / states),
        transitions=(1 - _INITIAL_SELF_TRANSITION_PROB) / states
        + _INITIAL_SELF_TRANSITION_PROB * np.eye(states),
        totals=np.full(states, num_tokens / states),
        uses=init_emission_counts(words, frequent_counts, states, seed),
        tokens=num_tokens,
        distinct_tokens=vocab_size + bool(frequent_counts[0]),
    )
    table = work.write(
        vocabulary.mapInArrow(init_shard_counts, "shard long, vectors binary")
    )
    return LanguageModel(
        words, frequent_counts, initial_states, shards, vocabulary, table
    )


def _tally(batches: Batches) -> word_shards.WordCountBatches:
    for chunk in iter_text_chunks(batches, WORD_CHUNK_BYTES):
        words, codes = word_shards.dictionary_encode_words(
            tokenize_lowercase(chunk["text"])[0]
        )
        yield words, np.bincount(codes)


def _blocks(
    texts: DataFrame, model: LanguageModel, work: WorkTables, block_bytes: int
) -> tuple[DataFrame, int]:
    """Encode and write texts as symbol blocks, returning the blocks and a suitable task count."""
    spark = texts.sparkSession
    encode = partial(
        _encode_blocks, broadcast_value(spark, model.words), model.shards, block_bytes
    )
    blocks = work.write(texts.mapInArrow(encode, _BLOCK_SCHEMA))
    token_count_expr = F.expr(
        "coalesce(sum(aggregate(lengths, 0L, (sum, length) -> sum + length)), 0)"
    )
    num_blocks, num_tokens = blocks.agg(F.count("*"), token_count_expr).first()
    parallelism = spark.sparkContext.defaultParallelism
    return blocks, max(
        min(
            num_blocks,
            parallelism * math.ceil(num_tokens / parallelism / _TOKENS_PER_TASK),
        ),
        1,
    )


def _encode_blocks(
    frequent: Broadcast, shards: int, block_bytes: int, batches: Batches
) -> Batches:
    """Dictionary-encode each block, numbering broadcast words first and the rest in shard order."""
    num_frequent = len(frequent.value)
    first_block_id = TaskContext.get().partitionId() * (2**31 - 1)
    for block_id, chunk in enumerate(
        iter_text_chunks(batches, block_bytes), first_block_id
    ):
        tokens, token_counts = tokenize_lowercase(chunk["text"])
        words, codes = word_shards.dictionary_encode_words(
            pa.concat_arrays([frequent.value, tokens])
        )
        rare_words = words[num_frequent:]
        codes = codes[num_frequent:]
        shard_ids = np.int32(word_hashes(rare_words) % shards)
        requests, order = pack_by_shard(shard_ids, words=rare_words)
        code_to_symbol = np.arange(len(words), dtype=np.int32)
        code_to_symbol[num_frequent + order] = np.arange(num_frequent, len(words))
        symbols = np.insert(
            code_to_symbol[codes], lengths_to_offsets(token_counts)[1:], 0
        )
        request_structs = pa.record_batch(requests).to_struct_array()
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": [chunk["doc_id"].to_numpy()],
                "lengths": [token_counts + 1],
                "symbols": [zstandard.compress(symbols.tobytes(), 1)],
                "word_shards": [zstandard.compress(shard_ids[order].tobytes(), 1)],
                "requests": lists_from(request_structs, [len(request_structs)]),
            }
        )


def _lookup_block_words(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    requests = blocks.select("block", F.inline("requests"))
    return word_shards.lookup_words(model.vocabulary, requests, model.shards)


def _attach_emission_counts(
    blocks: DataFrame, word_locations: DataFrame, model: LanguageModel, num_tasks: int
) -> DataFrame:
    """Return each block row followed by the shard responses holding its words' emission counts."""
    responses = word_shards.fetch(
        model.table, word_locations, model.shards, len(model.states.start)
    )
    combined = union_by_name(blocks.drop("requests"), responses)
    return word_shards.repartition_and_sort(combined, ["block", "shard"], num_tasks)


@dataclass(frozen=True)
class _Block:
    """A deserialized block. ``shards`` holds the shard id of each non-broadcast word."""

    doc_ids: pa.Array
    lengths: np.ndarray
    symbols: np.ndarray
    shards: np.ndarray
    parcels: pa.RecordBatch

    @staticmethod
    def each_of(batches: Batches) -> Iterator["_Block"]:
        for rows in iter_sorted_groups(batches, ["block"]):
            doc_ids, lengths = (rows[name][0].values for name in ("doc_ids", "lengths"))
            frames = (rows[name][0].as_py() for name in ("symbols", "word_shards"))
            arrays = (
                np.frombuffer(zstandard.decompress(frame), np.int32) for frame in frames
            )
            yield _Block(doc_ids, lengths.to_numpy(), *arrays, rows[1:])

    def received(self, column: str, dtype: type, width: int = 1) -> np.ndarray:
        """Unpack ``column`` into one row per non-broadcast word, with zeros for empty shards."""
        values = np.zeros((len(self.shards), width), dtype)
        has_response = np.isin(self.shards, self.parcels["shard"].to_numpy())
        values[has_response] = unpack(self.parcels[column], dtype).reshape(-1, width)
        return values


def _run_em_iteration(
    model: LanguageModel,
    blocks: DataFrame,
    word_locations: DataFrame,
    num_tasks: int,
    work: WorkTables,
) -> LanguageModel:
    """Run one EM iteration. Counts for broadcast parameters are summed under negative shard ids."""
    shipped = broadcast_value(blocks.sparkSession, model.states)
    num_states = len(model.states.start)
    partial_counts = _attach_emission_counts(
        blocks, word_locations, model, num_tasks
    ).mapInArrow(
        partial(_compute_expected_counts, shipped, model.shards),
        "shard long, places binary, vectors binary",
    )
    table = work.write(
        word_shards.sum_vectors_by_shard(partial_counts, model.shards, num_states)
    )
    shipped.destroy()
    counts = np.zeros((1 + num_states + len(model.words), num_states))
    for shard, packed in table.filter("shard < 0").collect():
        vectors = np.frombuffer(packed, np.float32).reshape(-1, num_states)
        counts[~shard :: model.shards][: len(vectors)] = vectors
    return replace(model, states=model.states.reestimated(counts.T), table=table)


def _compute_expected_counts(
    shipped: Broadcast, shards: int, batches: Batches
) -> Batches:
    states = shipped.value
    num_states = len(shipped.value.start)
    shared_counts = np.zeros((num_states, 1 + num_states + len(states.uses)))
    for block in _Block.each_of(batches):
        hmm = states.hmm(block.received("vectors", np.float32, num_states))
        hmm.add_expected_counts(
            block.symbols, block.lengths, counts := np.zeros(hmm.count_shape)
        )
        shared_counts += counts[:, : shared_counts.shape[1]]
        positions = block.received("places", np.int32)
        rare_counts = np.float32(counts[:, shared_counts.shape[1] :].T)
        yield pa.record_batch(
            pack_by_shard(block.shards, places=positions, vectors=rare_counts)[0]
        )
    nonzero_indices = np.flatnonzero(shared_counts.any(axis=0)).astype(np.int32)
    packed_counts = pack_by_shard(
        ~(nonzero_indices % shards),
        places=nonzero_indices // shards,
        vectors=np.float32(shared_counts.T[nonzero_indices]),
    )
    yield pa.record_batch(packed_counts[0])


def _score_blocks(shipped: Broadcast, batches: Batches) -> Batches:
    states, frequent_counts = shipped.value
    log_normalizer = math.log10(states.tokens + states.distinct_tokens + 1)
    for block in _Block.each_of(batches):
        symbols, lengths = block.symbols, block.lengths
        word_counts = np.append(frequent_counts, block.received("times", np.int64))
        hmm = states.hmm(
            block.received("vectors", np.float32, len(states.start)).astype(float)
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_tokens": lengths,
                "n_known": row_sums((word_counts > 0)[symbols], lengths),
                "base_score": row_sums(np.log10(word_counts + 1)[symbols], lengths)
                - lengths * log_normalizer,
                "score": hmm.log10_likelihoods(symbols, lengths),
            }
        )
