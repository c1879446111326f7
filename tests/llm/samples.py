"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, table

SYLLABLES = ["ka", "lo", "mi", "ne", "tu", "ré", "sch", "öz", "ing", "Da", "vo", "中"]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "size word times score count frame spans ids length piece offset sequence_id component_id "
    "toxicity others vector id region part own folder license _times _lane a.b n_chars n_bytes kept"
).split()

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces \n\n and\ttabs\r\n",
    "It's ''s 'll I'M ?'re a'",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk>",
    "ΣΑΣ İstanbul ǅ ẞ ﬁ Å é  \u0301 각 ≮",
    "no break  \u0085 x\u3000 y  z\x1c w\x00 v\u200b u",
    "▁ a▁ ▁▁b ▁",
    "12345 ½ ٣ 3.14 🙂 👩\u200d👩\u200d👧 \U00016d67 \U000e0001 \ufffd",
    "x" * 700 + " " + "é" * 64 + " " + "ab" * 32 + " " * 40 + "!" * 90,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))

    return "".join(
        random_word() + rng.choice([" "] * 8 + [". ", ".\n"]) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(rng, 1).split()
    return " ".join(words)


def generate_near_duplicates(seed: int, originals: int = 25) -> dict[int, str]:
    """Generate texts with duplicates, near-duplicate chains and a shared passage, by random ID."""
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    texts = [
        generate_text(rng, rng.choice([1, 2, 4, 30, 90, 200])) for _ in range(originals)
    ]
    texts += [generate_text(rng, rng.randint(0, 8)) + passage for _ in range(originals)]
    for _ in range(6 * originals):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    return dict(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return table(spark, "doc_id bigint, text string", *rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


_TEXT = generate_text(random.Random(1), 40)
_LONG_TEXT = generate_text(random.Random(2), 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, _TEXT),
    (4, _TEXT),
    (5, _TEXT),
    (6, "a lesser text"),
    (6, "the greater text"),
    (7, _LONG_TEXT),
    (2**62 + 1, _LONG_TEXT + "end"),
    (None, _TEXT),
    (None, None),
]
# The expected texts after an operator deduplicates these rows by ID.
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


def load_sample_texts(size: str = "sf0.01") -> dict[int, str]:
    sample = pq.read_table(f"{data_dir(size)}/documents.parquet").to_pydict()
    return {
        doc_id: text or "" for doc_id, text in zip(sample["doc_id"], sample["text"])
    }


def run_sample_sql(sql: str, size: str = "sf0.01", **parameters) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir(size)}/{name}.parquet'"
            )
        return connection.execute(sql, parameters).fetchall()
