"""BPE encoding and decoding of corpora, with the same token ids as the ``tokenizers`` library.

Frequent words and their token ids are compiled into a transducer (``lexicon``) that every worker
memory-maps. Other words fall back to exact BPE merging (``merges``), so the lexicon affects only
performance, never the output.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tallyward.llm.arrays import (
    bounded_slices,
    flatten_lists,
    lists_from,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    strings_to_bytes,
    strings_from_bytes,
)
from tallyward.llm.batches import append_columns, text_slices
from tallyward.llm.corpus import text_or_empty
from tallyward.llm.lexicon import Lexicon, compile_lexicon
from tallyward.llm.merges import BpeMerger, WordSplitter, token_to_bytes
from tallyward.llm.tokenizer_files import PROBE_TEXT
from tallyward.llm.vocabulary import (
    WORD_CHUNK_BYTES,
    count_words,
    select_frequent_words,
    write_vocabulary,
)
from tallyward.llm.words import distinct_words, pre_tokenize
from tallyward.session import new_work_folder
from tallyward.sources.folder import Folder

_DECODE_CHUNK_IDS = 1 << 19


@dataclass(frozen=True)
class BpeCodec:
    """A broadcast tokenizer and the name of its lexicon file, distributed via ``SparkFiles``."""

    definition: Broadcast
    lexicon_file: str

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        ids_col: str = "ids",
        as_bytes: bool = False,
    ) -> DataFrame:
        """Replace the text column with token ids, without truncating or adding BOS/EOS tokens.

        The ids are an array, or packed little-endian 32-bit integers if ``as_bytes`` is set.
        Special tokens in the text are mapped to their ids, and null or empty text yields no ids.
        Returns one row per input row, including duplicates, so empty input gives empty output.
        Other columns are preserved, except that an existing ``ids_col`` is replaced.
        """

        def make_encode_fn() -> Callable[[pa.Array], list]:
            lexicon = Lexicon.mapped(SparkFiles.get(self.lexicon_file))
            encoder = Encoder(load_tokenizer(self.definition.value), lexicon)
            return lambda texts: [
                (_ids_to_bytes if as_bytes else lists_from)(*encoder.encode(texts))
            ]

        texts_df = docs.withColumn(text_col, F.make_valid_utf8(text_or_empty(text_col)))
        output_types = {ids_col: "binary" if as_bytes else "array<int>"}
        get_slices = partial(text_slices, max_bytes=WORD_CHUNK_BYTES)
        return append_columns(
            texts_df,
            text_col,
            output_types,
            make_encode_fn,
            get_slices,
            keep_source=False,
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", text_col: str = "text"
    ) -> DataFrame:
        """Decode each array of token ids into ``text_col``, including special tokens.

        A null array decodes to an empty string, and null or unknown ids are skipped. Returns one
        row per input row. An existing ``text_col`` is replaced.
        """

        def make_decode_fn() -> Callable[[pa.Array], list]:
            decoder = Decoder(load_tokenizer(self.definition.value))
            return lambda id_lists: [decoder.decode(id_lists)]

        def get_slices(id_lists: pa.Array) -> list[slice]:
            return bounded_slices(flatten_lists(id_lists)[1], _DECODE_CHUNK_IDS)

        return append_columns(
            df, ids_col, {text_col: "string"}, make_decode_fn, get_slices
        )


def build_codec(
    docs: DataFrame,
    tokenizer: str | Path,
    text_col: str = "text",
    lexicon_words: int = 1 << 17,
) -> BpeCodec:
    """Build a codec from a ``tokenizers`` file and the top ``lexicon_words`` words in ``docs``.

    The codec can encode any text, not only ``docs``. Only byte-level BPE tokenizers are accepted.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer).read_bytes()
    hf_tokenizer = load_tokenizer(definition)
    base_encoder = Encoder(hf_tokenizer, Lexicon(compile_lexicon({})))
    expected_ids = hf_tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    if base_encoder.encode(pa.array([PROBE_TEXT]))[0].tolist() != expected_ids:
        raise ValueError(
            "this tokenizer does not encode the words of a text one by one"
        )
    broadcast_definition = spark.sparkContext.broadcast(definition)

    texts_df = docs.select(F.make_valid_utf8(text_or_empty(text_col)).alias("text"))
    word_counts = write_vocabulary(
        count_words(texts_df, _RepeatedWordCounter(broadcast_definition), "binary")
    )
    words = (
        select_frequent_words(word_counts, lexicon_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    token_ids = map(tuple, lists_from(*base_encoder.merger.merge(words)).to_pylist())
    compiled_lexicon = compile_lexicon(dict(zip(words.to_pylist(), token_ids)))

    folder = Folder(spark, new_work_folder(spark))
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    folder.create_file(file_name, compiled_lexicon.tobytes())
    spark.sparkContext.addFile(f"{folder.path}/{file_name}")
    return BpeCodec(broadcast_definition, file_name)


def load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes a chunk of texts, processing each distinct word only once."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self.merger = BpeMerger(tokenizer)
        self._splitter = WordSplitter(tokenizer)
        self._lexicon = lexicon

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the token count of each text."""
        pre_tokens, pre_tokens_per_text = pre_tokenize(texts)
        unique_pre_tokens, pre_token_codes = distinct_words(pre_tokens)
        words, word_starts, word_counts = self._splitter.split(unique_pre_tokens)
        words, word_codes = distinct_words(words)
        ids, starts, counts = self._encode_words(words)
        word_codes = word_codes[concat_ranges(word_starts, word_counts)]
        ids = ids[
            concat_ranges(starts.take(word_codes), counts := counts.take(word_codes))
        ]
        counts = row_sums(counts, word_counts)
        ids = ids[
            concat_ranges(
                lengths_to_offsets(counts).take(pre_token_codes),
                counts := counts.take(pre_token_codes),
            )
        ]
        return ids, row_sums(counts, pre_tokens_per_text)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        in_lexicon, lexicon_ids, counts = self._lexicon.look_up(
            *strings_to_bytes(words)
        )
        starts = lengths_to_offsets(counts)[:-1]
        merged_ids, counts[~in_lexicon] = self.merger.merge(words.filter(~in_lexicon))
        starts[~in_lexicon] = (
            len(lexicon_ids) + lengths_to_offsets(counts[~in_lexicon])[:-1]
        )
        return (
            np.concatenate([lexicon_ids, merged_ids], dtype="<i4", casting="unsafe"),
            starts,
            counts,
        )


class Decoder:
    """Decodes token ids like the tokenizer: byte-level, or space-joined if it has no decoder."""

    def __init__(self, tokenizer: Tokenizer):
        self._as_bytes = isinstance(tokenizer.decoder, decoders.ByteLevel)
        if not self._as_bytes and tokenizer.decoder is not None:
            raise ValueError("only byte-level decoders are supported")
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        tokens: list[bytes | None] = [None] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_level = self._as_bytes and token_id not in added_tokens
            tokens[token_id] = (
                token_to_bytes(token) if is_byte_level else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._exists = np.array([token is not None for token in tokens])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = self._exists.take(ids, mode="clip") & (ids >= 0)
        if not is_valid.all():
            ids = ids[is_valid]
            counts = row_sums(is_valid, counts)
        tokens = lists_from(self._tokens.take(ids), counts)
        if not self._as_bytes:
            return pc.binary_join(tokens, pa.scalar(b" ")).view(pa.string())
        joined = pc.binary_join(tokens, pa.scalar(b"")).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@dataclass
class _RepeatedWordCounter:
    """Counts the words in a chunk, skipping pre-tokens that occur only once.

    Chunks are megabytes in size, so those pre-tokens are too rare to count as frequent.
    """

    definition: Broadcast
    splitter: WordSplitter | None = None

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        self.splitter = self.splitter or WordSplitter(
            load_tokenizer(self.definition.value)
        )
        unique_pre_tokens, pre_token_codes = distinct_words(pre_tokenize(texts)[0])
        frequencies = np.bincount(pre_token_codes)
        words, word_starts, word_counts = self.splitter.split(
            unique_pre_tokens.filter(frequencies > 1)
        )
        words, word_codes = distinct_words(
            words.take(concat_ranges(word_starts, word_counts))
        )
        return words, np.bincount(
            word_codes, np.repeat(frequencies[frequencies > 1], word_counts)
        ).astype(np.int64)


def _ids_to_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return strings_from_bytes(ids, ids.itemsize * counts, pa.binary())
