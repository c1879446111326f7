"""Compute per-document token counts without encoding full documents.

A corpus has far fewer distinct pre-tokens than total tokens. Each distinct pre-token is encoded
once to get its token count, then joined with the per-document pre-token frequencies and summed.
Texts are pre-tokenized twice: once to build the vocabulary and once to compute the frequencies.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.llm.arrays import lengths_to_row_indices, row_sums
from tallyward.llm.batches import Batches, broadcast_value, iter_text_chunks
from tallyward.llm.corpus import select_keyed_texts
from tallyward.llm.tokenizer_files import PROBE_TEXT
from tallyward.llm.vocabulary import (
    MAX_FREQUENT_WORD_BYTES,
    WORD_CHUNK_BYTES,
    count_words,
    select_frequent_words,
    to_word_key,
    write_vocabulary,
)
from tallyward.llm.words import distinct_words, pre_tokenize, word_frequencies


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a SentencePiece or ``tokenizers`` file.

    No BOS or EOS token is added and truncation is disabled. Tokenizers that merge across word
    boundaries are rejected. To limit join skew, the ``broadcast_words`` most frequent pre-tokens
    are broadcast and looked up map-side. Only the rest are shuffled, and none of those can account
    for more than ``1 / broadcast_words`` of all pre-token occurrences. Long pre-tokens use their
    hash as the join key.

    Null or empty texts have zero tokens. Rows with a null id are dropped, and rows sharing an id
    are deduplicated by keeping the maximum text value. Other columns are not read. Empty input
    produces an empty result.
    """
    tokenizer_file = _TokenizerFile(
        Path(tokenizer).read_bytes(), Path(tokenizer).suffix == ".model"
    )
    tokenizer_file.require_separate_words()
    tokenizer_broadcast = broadcast_value(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = tokenizer_broadcast.value.pre_token_counter()
        for words in batches:
            yield pa.array(count_fn(words.to_pylist()), pa.int64())

    prefixed_text = F.concat(
        F.lit(tokenizer_file.text_prefix), F.make_valid_utf8("text")
    )
    texts = select_keyed_texts(docs, id_col, text_col).select(
        "doc_id",
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        F.when(F.col("text") == "", "").otherwise(prefixed_text).alias("text"),
    )
    word_counts = count_words(texts, _tally).withColumn("pieces", count_pieces("word"))
    vocabulary = write_vocabulary(word_counts.withColumn("word", to_word_key("word")))
    frequent = (
        select_frequent_words(vocabulary, broadcast_words)
        .select("word", "pieces")
        .toArrow()
    )
    term_counts = texts.mapInArrow(
        partial(_count_terms, broadcast_value(docs.sparkSession, frequent)),
        "doc_id long, word string, times long, n_bytes long",
    )
    return (
        term_counts.join(vocabulary.drop("times").hint("merge"), "word", "left")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(n_bytes) AS n_bytes"),
            F.expr("sum(IF(n_bytes IS NULL, times * pieces, times)) AS n_tokens"),
        )
    )


def _tally(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, word_indices = distinct_words(pre_tokenize(texts)[0])
    return words, np.bincount(word_indices)


def _count_terms(frequent: Broadcast, batches: Batches) -> Batches:
    """Yield each document's frequency (``times``) per rare ``word``, plus one summary row.

    The summary row holds ``n_bytes``, and its ``times`` is the total token count of the document's
    frequent words. It needs no match in the join and uses the document id as its ``word`` only to
    avoid shuffling all summary rows to a single partition.
    """
    frequent_keys, piece_counts = (
        column.combine_chunks() for column in frequent.value.columns
    )
    for chunk in iter_text_chunks(batches, WORD_CHUNK_BYTES):
        pre_tokens, doc_lengths = pre_tokenize(chunk["text"])
        words, word_indices = distinct_words(pre_tokens)
        join_keys = _to_word_keys(words)
        doc_ids = chunk["doc_id"]
        token_counts = (
            piece_counts.take(pc.index_in(join_keys, frequent_keys))
            .fill_null(-1)
            .to_numpy()[word_indices]
        )
        is_rare = token_counts < 0
        columns = ["doc_id", "word", "times", "n_bytes"]
        frequent_totals = row_sums(token_counts.clip(0), doc_lengths)
        yield pa.record_batch(
            [doc_ids, doc_ids.cast(pa.string()), frequent_totals, chunk["n_bytes"]],
            columns,
        )
        row_indices, rare_indices, frequencies = word_frequencies(
            word_indices[is_rare], lengths_to_row_indices(doc_lengths)[is_rare]
        )
        null_n_bytes = pa.nulls(len(row_indices), pa.int64())
        yield pa.record_batch(
            [
                doc_ids.take(row_indices),
                join_keys.take(rare_indices),
                frequencies,
                null_n_bytes,
            ],
            columns,
        )


def _to_word_keys(words: pa.Array) -> pa.Array:
    """Return the join key for each word, matching :func:`~.vocabulary.to_word_key`."""
    is_long = pc.greater_equal(pc.binary_length(words), MAX_FREQUENT_WORD_BYTES)
    long_words = words.filter(is_long).cast(pa.binary()).to_pylist()
    digests = pa.array(
        [hashlib.sha256(word).hexdigest() for word in long_words], words.type
    )
    return pc.replace_with_mask(words, is_long, digests)


@dataclass(frozen=True)
class _TokenizerFile:
    content: bytes
    is_sentencepiece: bool

    @property
    def text_prefix(self) -> str:
        """SentencePiece prepends a space to each text, so the first pre-token must include it."""
        return " " if self.is_sentencepiece else ""

    def text_counter(self) -> Callable[[list[str]], list[int]]:
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]

    def pre_token_counter(self) -> Callable[[list[str]], list[int]]:
        count_fn = self.text_counter()
        if not self.is_sentencepiece:
            return count_fn
        # Prepend a dummy word to absorb the leading space that SentencePiece adds to each text.
        (prefix_count,) = count_fn(["a"])
        return lambda words: [
            total - prefix_count for total in count_fn(["a" + word for word in words])
        ]

    def require_separate_words(self) -> None:
        words = pre_tokenize(pa.array([self.text_prefix + PROBE_TEXT]))[0].to_pylist()
        if [sum(self.pre_token_counter()(words))] != self.text_counter()([PROBE_TEXT]):
            raise ValueError(
                "this tokenizer does not encode the words of a text one by one"
            )
