import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import hmm, language_model, queries, word_shards
from tallyward.llm.batches import sum_over_partitions
from tallyward.llm.hmm import Hmm
from tallyward.llm.language_model import (
    init_emission_counts,
    score_texts,
    train_language_model,
)
from tallyward.llm.statements import UNIGRAM_SCORES_SQL
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    generate_near_duplicates,
    make_edge_case_documents,
    run_sample_sql,
    load_sample_texts,
)
from tests.support import assert_rows_equal, data_dir

# Expected counts are accumulated in float32, while the reference implementation uses float64.
FLOAT32_TOLERANCE = 1e-6
_SAMPLE_DIRICHLET = np.random.default_rng(0).dirichlet
SMALL_HMM = Hmm(
    _SAMPLE_DIRICHLET(np.ones(3)),
    _SAMPLE_DIRICHLET(np.ones(3), 3),
    _SAMPLE_DIRICHLET(np.ones(4), 3),
)
SEQUENCES = [[2, 0], [1], [0, 3, 3, 1, 2], [3, 1]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: SMALL_HMM.start[path[0]]
        * SMALL_HMM.transitions[path[:-1], path[1:]].prod()
        * SMALL_HMM.emissions[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def reference_forward(
    model: Hmm, sequence: list[int]
) -> tuple[list[np.ndarray], float]:
    state_probs = model.start
    forward_probs = []
    log_likelihood = 0.0
    for symbol in sequence:
        joint = state_probs * model.emissions[:, symbol]
        log_likelihood += math.log10(joint.sum())
        forward_probs.append(joint / joint.sum())
        state_probs = forward_probs[-1] @ model.transitions
    return forward_probs, log_likelihood


def reference_expected_counts(model: Hmm, sequences: list[list[int]]) -> np.ndarray:
    """Compute E-step expected counts, processing each full sequence one token at a time."""
    counts = np.zeros(model.count_shape)
    num_states = len(model.start)
    for sequence in sequences:
        next_message = None
        for forward, symbol in zip(
            reference_forward(model, sequence)[0][::-1], sequence[::-1]
        ):
            backward = (
                np.ones(num_states)
                if next_message is None
                else model.transitions @ next_message
            )
            evidence = forward @ backward
            if next_message is not None:
                counts[:, 1 : 1 + num_states] += (
                    np.outer(forward, next_message) * model.transitions / evidence
                )
            counts[:, 1 + num_states + symbol] += forward * backward / evidence
            next_message = model.emissions[:, symbol] * backward / evidence
        counts[:, 0] += forward * backward / evidence
    return counts


def reference_scores(
    texts: dict, training_texts: dict, num_states: int, iterations: int
) -> list[tuple]:
    """Return the expected :func:`score_texts` rows using naive Baum-Welch with one symbol per word."""
    tokenized_docs = [[*split_words(text), b""] for text in training_texts.values()]
    counts = Counter(token for doc in tokenized_docs for token in doc)
    vocab = {token: n for n, token in enumerate(counts)}
    frequencies = np.array([*counts.values()])
    smoothed_total = counts.total() + len(counts) + 1
    prior = len(counts) / num_states

    def m_step(
        start_counts: np.ndarray,
        transition_counts: np.ndarray,
        emission_counts: np.ndarray,
        totals,
    ) -> Hmm:
        vocab_probs = (
            (1 - 1 / smoothed_total)
            * (emission_counts + prior * frequencies / frequencies.sum())
            / (totals + prior)
        )
        emissions = np.hstack(
            [vocab_probs, np.full((num_states, 1), 1 / smoothed_total)]
        )
        return Hmm(
            start_counts / start_counts.sum(),
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            emissions,
        )

    emission_counts = init_emission_counts(
        pa.array(counts, pa.binary()), frequencies, num_states, seed=0
    ).T
    transition_counts = 0.05 / num_states + 0.95 * np.eye(num_states)
    model = m_step(
        np.ones(num_states),
        transition_counts,
        emission_counts,
        counts.total() / num_states,
    )
    for _ in range(iterations):
        expected_counts = reference_expected_counts(
            model, [[vocab[token] for token in doc] for doc in tokenized_docs]
        )
        start_counts, transition_counts, emission_counts = np.split(
            expected_counts[:, :-1], [1, 1 + num_states], axis=1
        )
        model = m_step(
            start_counts[:, 0] + 1,
            transition_counts + 1,
            emission_counts,
            emission_counts.sum(axis=1, keepdims=True),
        )
    rows = []
    for doc_id, text in texts.items():
        tokens = [*split_words(text), b""]
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        _, score = reference_forward(model, [vocab.get(token, -1) for token in tokens])
        rows.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                unigram_score,
                score,
            )
        )
    return rows


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert SMALL_HMM.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration():
    expected, actual = np.zeros((2, *SMALL_HMM.count_shape))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, probability in path_probs.items():
            columns = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in sequence),
            ]
            rows = [path[0], *path[:-1], *path]
            np.add.at(expected, (rows, columns), probability / sum(path_probs.values()))
    SMALL_HMM.add_expected_counts(*FLAT_SEQUENCES, actual)
    assert actual == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    ("run_tokens", "window_runs"), [(512, 1536), (40, 25), (7, 100), (1, 300)]
)
@pytest.mark.parametrize("leaving", [0.3, 1e-4], ids=["forgetful", "long memory"])
def test_long_sequences_match_reference_baum_welch(
    monkeypatch, run_tokens, window_runs, leaving
):
    monkeypatch.setattr(hmm, "RUN_TOKENS", run_tokens)
    monkeypatch.setattr(hmm, "WINDOW_RUNS", window_runs)
    transitions = leaving * SMALL_HMM.transitions + (1 - leaving) * np.eye(3)
    model = Hmm(SMALL_HMM.start, transitions, 0.24 + 0.04 * SMALL_HMM.emissions)
    lengths = np.array([3, 5000, 1, 700, *range(1, 60)])
    sequences = [np.random.default_rng(n).integers(4, size=n).tolist() for n in lengths]
    model.add_expected_counts(
        np.concatenate(sequences), lengths, actual := np.zeros((3, 8))
    )
    assert actual == pytest.approx(
        reference_expected_counts(model, sequences), rel=1e-4
    )
    expected_scores = pytest.approx(
        [reference_forward(model, sequence)[1] for sequence in sequences], 1e-12
    )
    assert (
        model.log10_likelihoods(np.concatenate(sequences), lengths) == expected_scores
    )


def test_dictionary_encoding_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_shards, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    words, codes = word_shards.dictionary_encode_words(pa.array(["b", "a", "b"]))
    assert (words.to_pylist(), codes.tolist()) == (["b", "a"], [0, 1, 0])


def test_sums_vectors_when_partitions_exceed_task_fan_in(spark):
    def count_remainders(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 3, minlength=3) for batch in batches
        )

    assert (
        sum_over_partitions(
            spark.range(0, 900, 1, 260), count_remainders, 3, 260
        ).tolist()
        == [300] * 3
    )


@pytest.mark.parametrize(
    ("broadcast_words", "block_bytes", "shard_words"),
    [(1 << 17, 1 << 20, 1 << 17), (30, 2000, 100), (0, 1, 300)],
)
def test_scores_match_reference_for_broadcast_and_sharded_vocabularies(
    spark, monkeypatch, broadcast_words, block_bytes, shard_words
):
    monkeypatch.setattr(language_model, "_SHARD_WORDS", shard_words)
    training_texts = generate_near_duplicates(1, originals=4)
    texts = generate_near_duplicates(2, originals=4)
    model = train_language_model(
        make_documents(spark, training_texts),
        3,
        2,
        broadcast_words=broadcast_words,
        block_bytes=block_bytes,
    )
    assert len(model.words) <= broadcast_words + 1
    scores = score_texts(make_documents(spark, texts), model, block_bytes=block_bytes)
    assert_rows_equal(
        scores, reference_scores(texts, training_texts, 3, 2), FLOAT32_TOLERANCE
    )


def test_scoring_handles_long_rare_and_unseen_words_in_every_document(
    spark, monkeypatch
):
    # Force more shards than words, so that some shards are empty.
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 1)
    training_texts = {1: f"common common seldom {'long' * 20} {'long' * 20}"}
    texts = {n: f"common seldom unseen {'long' * 20} {n}" for n in range(600)}
    model = train_language_model(make_documents(spark, training_texts), 2, 1)
    scores = score_texts(make_documents(spark, texts), model)
    assert_rows_equal(
        scores, reference_scores(texts, training_texts, 2, 1), FLOAT32_TOLERANCE
    )


def test_trained_model_prefers_topically_coherent_text(spark):
    rng = random.Random(0)
    topics = ["sun rain wind snow", "bread milk rice soup"]
    texts = {n: " ".join(rng.choices(topics[n % 2].split(), k=40)) for n in range(100)}
    model = train_language_model(make_documents(spark, texts), states=4)
    eval_texts = {0: " ".join(topics), 1: "sun bread rain milk wind rice snow soup"}
    coherent, mixed = (
        score_texts(make_documents(spark, eval_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert coherent.base_score == pytest.approx(mixed.base_score)
    assert coherent.score > mixed.score + 3


def test_edge_case_rows(spark):
    model = train_language_model(make_edge_case_documents(spark), 2, 1)
    scores = score_texts(make_edge_case_documents(spark), model)
    assert_rows_equal(
        scores,
        reference_scores(EDGE_CASE_TEXTS_BY_ID, EDGE_CASE_TEXTS_BY_ID, 2, 1),
        FLOAT32_TOLERANCE,
    )


def test_empty_input(spark):
    model = train_language_model(make_documents(spark, {}), 2, 1)
    texts = {1: "some words", 2: ""}
    assert score_texts(make_documents(spark, {}), model).count() == 0
    assert_rows_equal(
        score_texts(make_documents(spark, texts), model),
        reference_scores(texts, {}, 2, 1),
    )


def test_sample_corpus_matches_reference_sql_and_model_beats_unigram_baseline(spark):
    rows = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    held_out_ids = [
        doc_id
        for doc_id in load_sample_texts()
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    assert_rows_equal(
        [row[:6] for row in rows],
        run_sample_sql(UNIGRAM_SCORES_SQL, held_out=held_out_ids),
    )
    held_out_rows = [row for row in rows if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.15
