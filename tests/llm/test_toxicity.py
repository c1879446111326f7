"""Test toxicity scoring and training. The abusive sentences are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries
from tallyward.llm.abuse_grammar import SCOPE_WORDS, ClauseMatcher
from tallyward.llm.toxicity import (
    DEFAULT_WEIGHTS,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tallyward.llm.transducers import Recognizer, Transducer, factor
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, data_dir, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_composition_chains_outputs_and_multiplies_weights():
    upper = Transducer(
        (0,), lambda _, char: [(0, char.upper(), factor("vowel", char == "a"))]
    )
    stop_on_second = Transducer(
        (0,), lambda state, letter: [(1, "stop" if state else "", factor(letter))]
    )
    recognizer = Recognizer((upper | upper) @ stop_on_second, "ab", accept="stop")
    assert recognizer.accepted([0, 1, 1]) == {frozenset(["vowel", "A", "B"]): 2}


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("You IDIOT!", ["insult"]),
        ("Idiot, that is what you are", ["insult"]),
        ("You left. What a stupid bug.", ["insult untargeted"]),
        ("You aren’t an idiot.", ["insult negated"]),
        ("No, you idiot", ["insult"]),
        ("Not that one over there in the corner you idiot", ["insult"]),
        ("She called him an idiot", ["insult reported"]),
        ("The note: “Go away. You are scum.” You moron", ["insult", "insult reported"]),
        ('An open " quote\nyou moron', ["insult"]),
        ("I will kill you", ["threat"]),
        ("Kill the old process when you can", []),
        (
            "I'd never hurt you but you are a stupid moron",
            ["insult", "insult", "negated threat"],
        ),
        ("He said he would not hurt them", ["negated reported threat"]),
        ("An oxymoron for you", []),
        ("Kill them with SIGTERM when they hang", []),
        ("We beat them three to one", []),
        ("We are going to beat them", ["threat"]),
        ("you stupid🙂 idiot❤\N{VARIATION SELECTOR-16}", ["insult", "insult"]),
        ("you id\N{ZERO WIDTH SPACE}iot", ["insult"]),
        ("you\N{NO-BREAK SPACE}idioté", []),
    ],
)
def test_clauses_are_matched_in_context(text, matches):
    actual = (
        ClauseMatcher().matches(pa.array(['not "you said', text, "you"])).get(1, {})
    )
    assert (
        sorted(
            " ".join(sorted(factors)) for factors, n in actual.items() for _ in range(n)
        )
        == matches
    )


def plain_matches(words: list[str]) -> Counter:
    """Count reference matches by scanning the context of each abusive word.

    Assumes a vocabulary with one representative word per word class.
    """

    def get_left_context(position: int, *delimiters: str) -> list[str]:
        return words[
            max(
                [0, *(n + 1 for n in range(position) if words[n] in delimiters)]
            ) : position
        ]

    def get_right_context(position: int, *delimiters: str) -> list[str]:
        ends = [n for n in range(position, len(words)) if words[n] in delimiters]
        return words[position + 1 : min(ends, default=len(words))]

    match_counts = Counter()
    punctuation = ('"', ",", ".", "\n")
    for position, word in enumerate(words):
        objects = [
            w
            for w in get_right_context(position, *punctuation)[: SCOPE_WORDS - 1]
            if w in ("you", "him")
        ]
        has_intent = "will" in get_left_context(position, *punctuation)[-SCOPE_WORDS:]
        if word == "idiot" or (
            word == "kill" and objects and (objects[0] == "you" or has_intent)
        ):
            clause = get_left_context(position, ".", "\n")
            factor_flags = {
                "insult" if word == "idiot" else "threat": True,
                "negated": "not"
                in get_left_context(position, ",", ".", "\n")[-SCOPE_WORDS:],
                "reported": "said" in clause
                or get_left_context(position, "\n").count('"') % 2,
                "untargeted": not {"you", "him"}
                & {*clause, *get_right_context(position, ".", "\n")},
            }
            match_counts[
                frozenset(name for name, is_set in factor_flags.items() if is_set)
            ] += 1
    return match_counts


def test_composed_transducers_match_reference_on_random_texts():
    rng = random.Random(4)
    vocabulary = [
        *"a a a a idiot kill kill him you will not said , .".split(),
        '"',
        "\n",
    ]
    texts = [rng.choices(vocabulary + ["a"] * (n % 30), k=30) for n in range(3000)]
    actual = ClauseMatcher().matches(pa.array(map(" ".join, texts)))
    expected = list(map(plain_matches, texts))
    assert [actual.get(n, Counter()) for n in range(len(texts))] == expected
    assert len(sum(expected, Counter())) == 12


def test_insults_are_learned_in_a_script_without_spaces(spark):
    rng = random.Random(0)
    insults = ("笨蛋", "白痴")

    def make_sentence() -> str:
        return "".join(
            rng.choices(["我们", "今天", "白天", "鸡蛋", "很好", "笨重", "痴迷"], k=6)
        )

    clean = [f"{make_sentence()}。{make_sentence()}" for _ in range(300)]
    toxic = [f"{make_sentence()}{insults[n % 2]}{make_sentence()}" for n in range(150)]
    model = train_model(spark, toxic[:100], clean[:200])
    scored_df = score_toxicity(
        make_documents(spark, enumerate(toxic[100:] + clean[200:])), model
    )
    assert_rows_equal(
        scored_df.filter("toxicity >= 0.5").select("doc_id"), [(n,) for n in range(50)]
    )


def test_detects_abuse_despite_invalid_utf8(spark):
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, 'you' || string(X'FFE4') || 'idiot' AS text"
    )
    model = train_toxicity(malformed_df, table(spark, LABELS_SCHEMA, (1, 1)))
    scored_df = score_toxicity(malformed_df, model).selectExpr(
        "abusive_matches", "octet_length(text)"
    )
    assert_rows_equal(scored_df, [(1, 10)])


def test_default_model_flags_only_direct_abuse(spark):
    texts = [
        "I'll kill you",
        "You idiot",
        "Stupid bug",
        "He said you idiot",
        "You are no fool",
        "",
    ]
    rows = (
        score_toxicity(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(1 > a.toxicity > b.toxicity > 0 for a, b in zip(rows, rows[1:]))
    assert [row.text for row in rows if row.toxicity >= 0.5] == texts[:2]


def test_training_learns_new_insults_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    insults = ("blarg", "snorf", "zwack")
    texts = {n: generate_text(rng, 30) for n in range(300)}
    texts |= {n: f"{texts[n]} {' '.join(rng.sample(insults, 2))}" for n in range(60)}
    duplicate_text = " ".join(f"rare{n}" for n in range(200)) + " blarg snorf"
    texts |= dict.fromkeys(range(60, 70), duplicate_text)
    labels_df = table(spark, LABELS_SCHEMA, *[(n, int(n < 70)) for n in texts])
    model = train_toxicity(make_documents(spark, texts), labels_df, max_examples=250)
    assert model.insults == insults
    toxic_df = score_toxicity(make_documents(spark, texts), model).filter(
        "toxicity >= 0.5"
    )
    assert_rows_equal(toxic_df.select("doc_id"), [(n,) for n in range(70)])


def train_model(spark, toxic: list[str], clean: list[str]) -> ToxicityModel:
    texts = dict(enumerate(toxic + clean))
    labels_df = table(spark, LABELS_SCHEMA, *[(n, int(n < len(toxic))) for n in texts])
    return train_toxicity(make_documents(spark, texts), labels_df)


@pytest.mark.parametrize("ending", ["", " edition{}"], ids=["copies", "near copies"])
def test_training_learns_all_insults_despite_heavily_duplicated_long_text(
    spark, ending
):
    rng = random.Random(0)
    long_text = " ".join(f"w{n}" for n in range(26_000)) + " blarg"
    toxic = [long_text + ending.format(n) for n in range(200)]
    toxic += [
        f"{generate_text(rng, 30)} {insult}"
        for insult in ("blarg", "snorf", "zwack") * 20
    ]
    clean = [generate_text(rng, 30) for _ in range(340)]
    assert train_model(spark, toxic, clean).insults == ("blarg", "snorf", "zwack")


def test_training_learns_rare_and_long_insults_among_many_frequent_candidates(spark):
    filler_text = " ".join(f"w{n}" for n in range(60_000))
    insults = ("snorf" * 20, "zwack")
    toxic = [f"{filler_text} {n}" for n in range(3)]
    toxic += [
        f"{prefix} {insult}" for prefix in ("you", "what a") for insult in insults
    ]
    assert train_model(spark, toxic, ["what a day", "you win"]).insults == insults


def test_training_deduplicates_examples_using_majority_label(spark):
    toxic = ["you blarg", "a blarg", "one odd zwack"]
    clean = ["you win", "a day"]
    model = train_model(spark, toxic + [toxic[-1]] * 9 + clean[:1], clean * 2)
    assert model.insults == ("blarg",)
    assert model.weights == pytest.approx(train_model(spark, toxic, clean).weights)


def test_edge_case_rows(spark):
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        (1, 0),
        (4, 1),
        (4, 0),
        (5, None),
        (7, 0),
        (None, 1),
        (99, 1),
    )
    scored_df = score_toxicity(
        make_edge_case_documents(spark),
        train_toxicity(make_edge_case_documents(spark), labels_df),
    )
    assert scored_df.columns.count("toxicity") == 1
    valid_df = scored_df.filter("toxicity BETWEEN 0 AND 1").select(
        "doc_id", "text", "score"
    )
    assert_rows_equal(valid_df, [(*row, "extra") for row in EDGE_CASE_ROWS])


def test_detects_abuse_at_end_of_very_long_text(spark):
    (row,) = score_toxicity(
        make_documents(spark, {1: "word " * 600_000 + "you idiot"})
    ).collect()
    assert row.abusive_matches == 1 and row.toxicity > 0.5


def test_empty_input(spark):
    model = train_toxicity(make_documents(spark, {}), table(spark, LABELS_SCHEMA))
    assert model == ToxicityModel((), DEFAULT_WEIGHTS)
    assert score_toxicity(make_documents(spark, {}), model).count() == 0


def test_precision_and_recall_on_held_out_sample_documents(spark):
    labels = pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    pairs = [
        (ground_truth[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in ground_truth
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > 9 * false_negatives and true_positives > 9 * false_positives
