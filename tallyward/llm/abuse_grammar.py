"""A pattern grammar for detecting abusive clauses, composed of five weighted transducers.

The insult and threat transducers each nondeterministically mark one word of a clause as the
*match*. The negation and reported-speech transducers weight a match by its enclosing scope, and the
target transducer weights the clause by whether it mentions a person. As a result, "you idiot"
scores higher than "you are no idiot" and "she called him an idiot". A threat must be directed at
the reader, or at a third party with stated intent, so neither "kill the process" nor "we beat them"
matches.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    strings_to_bytes,
    strings_from_bytes,
)
from tallyward.llm.transducers import ONE, Arc, Recognizer, Transducer, Weight, factor
from tallyward.llm.words import find_byte_runs


class Token(IntEnum):
    WORD = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    ADDRESSEE = 4
    INTENT = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    COMMA = 9
    CLAUSE_END = 10
    LINE_END = 11


# English cue words by token type. Additional insults in any language are learned from labels.
CUE_WORDS = {
    Token.INSULT: "asshole bastard bitch cretin dumb dumbass fool fools idiot idiots imbecile jerk"
    " loser losers moron morons pathetic scum scumbag stupid vermin",
    Token.THREAT: "beat choke destroy hurt kill murder punch shoot slap stab strangle torture",
    Token.TARGET: "he he's her him she she's them they they're",
    Token.ADDRESSEE: "u you you're your yourself yourselves",
    Token.INTENT: "going gonna i'd i'll let's must shall should wanna want we'd we'll will would",
    Token.NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody"
    " not wasn't weren't won't wouldn't",
    Token.REPORT: "according alleged called claimed claims quoted reported said says shouted told"
    " tweeted wrote yelled",
    Token.CLAUSE_END: "although but however whereas yet",
}
_PUNCTUATION_TOKENS = {'"': Token.QUOTE, ",": Token.COMMA, "\n": Token.LINE_END}
_PUNCTUATION_TOKENS |= dict.fromkeys(".!?;", Token.CLAUSE_END)
# Unicode punctuation patterns mapped to their ASCII replacements.
_ASCII_REPLACEMENTS = {"[“”„«»]": '"', "[‘’]": "'", "[…。！？]": ".", "[–—，]": ","}
# Invisible characters are removed. Emoji and other non-ASCII symbols are replaced with a space.
_INVISIBLE_CHAR_PATTERN = r"[\p{Cf}\x{FE00}-\x{FE0F}]"
_NON_ASCII_SYMBOL_PATTERN = r"[^\p{L}\p{Mn}\p{Mc}\p{N}\x00-\x7F]"
# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
# Word boundaries are unknown, so every character n-gram up to _MAX_CHAR_NGRAM counts as a word.
_UNSPACED_SCRIPT_RANGES = [
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
]
_MAX_CHAR_NGRAM = 3

# Scope of a negation or intent cue, in words. A threat and its object must fit in the same window.
SCOPE_WORDS = 4
_MATCH, _ACCEPT = "match", "accept"
_SEEKING = "seeking"
_AIMING = "aiming"
_MATCHED = "matched"
_END_TOKENS = (Token.CLAUSE_END, Token.LINE_END)
_PERSON_TOKENS = (Token.TARGET, Token.ADDRESSEE)


def _insult_arcs(state: str, token: Token) -> Iterator[Arc]:
    yield state, _ACCEPT if state == _MATCHED and token in _END_TOKENS else token, ONE
    if state == _SEEKING and token == Token.INSULT:
        yield _MATCHED, _MATCH, factor("insult")


def _threat_arcs(state: tuple[str, int, bool], token: Token) -> Iterator[Arc]:
    """Yield the threat transducer's arcs.

    ``words_left`` is the remaining scope of the last intent cue while seeking, then of the threat.
    """
    phase, words_left, has_intent = state
    is_word = token < Token.QUOTE
    if phase == _SEEKING:
        intent_scope = (
            SCOPE_WORDS if token == Token.INTENT else max(words_left - 1, 0) * is_word
        )
        yield (_SEEKING, intent_scope, False), token, ONE
        if token == Token.THREAT:
            yield (_AIMING, SCOPE_WORDS - 1, words_left > 0), _MATCH, factor("threat")
    elif phase == _MATCHED:
        yield state, _ACCEPT if token in _END_TOKENS else token, ONE
    elif token == Token.ADDRESSEE or (token == Token.TARGET and has_intent):
        yield (_MATCHED, 0, False), token, ONE
    elif words_left > 1 and is_word and token != Token.TARGET:
        yield (_AIMING, words_left - 1, has_intent), token, ONE


def _negation_arcs(words_left: int, symbol: Token | str) -> Iterator[Arc]:
    next_words_left = (
        0 if symbol in (Token.COMMA, *_END_TOKENS) else max(words_left - 1, 0)
    )
    weight = factor("negated", symbol == _MATCH and words_left > 0)
    yield SCOPE_WORDS if symbol == Token.NEGATION else next_words_left, symbol, weight


def _reported_speech_arcs(
    state: tuple[bool, bool], symbol: Token | str
) -> Iterator[Arc]:
    quoted, attributed = state
    weight = factor("reported", symbol == _MATCH and (quoted or attributed))
    quoted = symbol != Token.LINE_END and quoted != (symbol == Token.QUOTE)
    attributed = symbol not in _END_TOKENS and (attributed or symbol == Token.REPORT)
    yield (quoted, attributed), symbol, weight


def _target_arcs(named: bool, symbol: Token | str) -> Iterator[Arc]:
    weight = factor("untargeted", symbol == _ACCEPT and not named)
    yield symbol not in _END_TOKENS and (
        named or symbol in _PERSON_TOKENS
    ), symbol, weight


def build_clause_grammar() -> Recognizer:
    matcher = Transducer((_SEEKING,), _insult_arcs) | Transducer(
        ((_SEEKING, 0, False),), _threat_arcs
    )
    scoped_matcher = (
        matcher
        @ Transducer((0,), _negation_arcs)
        @ Transducer(((False, False),), _reported_speech_arcs)
    )
    return Recognizer(
        scoped_matcher @ Transducer((False,), _target_arcs), list(Token), _ACCEPT
    )


class TokenizedTexts:
    """Texts tokenized into lowercase words: runs of letters, digits and internal apostrophes."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_lengths = data, text_lengths = strings_to_bytes(
            _normalize_texts(texts)
        )
        in_word = (
            (data - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10) | (data >= 0x80)
        )
        is_interior = np.append(np.roll(in_word, 1) & np.roll(in_word, -1), False)
        is_interior[lengths_to_offsets(text_lengths)] = is_interior[
            lengths_to_offsets(text_lengths) - 1
        ] = False
        in_word |= (data == ord("'")) & is_interior[:-1]
        unspaced_starts = _find_unspaced_chars(data)
        in_word[unspaced_starts[:, None] + np.arange(3)] = False
        self.starts, lengths, self.per_text = find_byte_runs(in_word, text_lengths)
        if len(unspaced_starts):
            offsets = lengths_to_offsets(text_lengths)
            spans = np.hstack(
                [[self.starts, lengths], *_iter_char_ngrams(unspaced_starts, offsets)]
            )
            self.starts, lengths = spans[:, np.argsort(spans[0], kind="stable")]
            self.per_text = np.diff(np.searchsorted(self.starts, offsets))
            in_word = concat_ranges(self.starts, lengths)
        self.words = strings_from_bytes(data[in_word], lengths)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Repair invalid UTF-8, lowercase, and replace or remove non-ASCII punctuation and symbols."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            text.decode(errors="replace") for text in texts.cast("binary").to_pylist()
        )
    texts = pc.utf8_lower(texts)
    needs_cleanup = pc.match_substring_regex(
        texts, f"{_INVISIBLE_CHAR_PATTERN}|{_NON_ASCII_SYMBOL_PATTERN}"
    )
    if len(cleaned := texts.filter(needs_cleanup)):
        for pattern, replacement in (
            _ASCII_REPLACEMENTS
            | {_INVISIBLE_CHAR_PATTERN: "", _NON_ASCII_SYMBOL_PATTERN: " "}
        ).items():
            cleaned = pc.replace_substring_regex(cleaned, pattern, replacement)
        texts = pc.replace_with_mask(texts, needs_cleanup, cleaned)
    return texts


def _find_unspaced_chars(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of characters in ``_UNSPACED_SCRIPT_RANGES`` (three bytes each)."""
    starts = np.flatnonzero(data >> 4 == 0xE)
    bits = data[starts[:, None] + np.arange(3)] & np.array([0x0F, 0x3F, 0x3F])
    return starts[
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, bits @ [1 << 12, 1 << 6, 1], "right")
        % 2
        == 1
    ]


def _iter_char_ngrams(
    char_starts: np.ndarray, text_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the byte offsets and lengths of n-grams of three-byte characters within each text."""
    text_indices = np.searchsorted(text_offsets, char_starts, "right")
    for shift in range(min(_MAX_CHAR_NGRAM, len(char_starts))):
        first = slice(len(char_starts) - shift)
        last = slice(shift, None)
        is_ngram = (char_starts[last] - char_starts[first] == 3 * shift) & (
            text_indices[last] == text_indices[first]
        )
        yield np.stack(
            [char_starts[first][is_ngram], np.full(is_ngram.sum(), 3 * shift + 3)]
        )


class ClauseMatcher:
    """Finds abusive clauses in texts, using the built-in cue words plus any extra ``insults``."""

    def __init__(self, insults: Iterable[str] = ()):
        cue_types = dict.fromkeys(insults, Token.INSULT)
        cue_types |= {
            word: token_type
            for token_type, words in CUE_WORDS.items()
            for word in words.split()
        }
        self._cues = pa.array(cue_types, pa.string())
        self._cue_classes = np.array([*cue_types.values(), Token.WORD], np.uint8)
        self._mark_classes = np.array(
            [_PUNCTUATION_TOKENS.get(chr(byte), 0) for byte in range(256)], np.uint8
        )
        self._grammar = build_clause_grammar()

    def matches(self, texts: pa.Array) -> dict[int, Counter[Weight]]:
        """Map the index of each text with an insult or threat cue to its match counts by weight."""
        tokenized = TokenizedTexts(texts)
        token_types = self._cue_classes[
            pc.index_in(tokenized.words, self._cues).fill_null(-1).to_numpy()
        ]
        abuse_cue_counts = row_sums(
            (token_types == Token.INSULT) | (token_types == Token.THREAT),
            tokenized.per_text,
        )
        byte_offsets = lengths_to_offsets(tokenized.text_lengths)
        word_offsets = lengths_to_offsets(tokenized.per_text)
        matches = {}
        for text_idx in np.flatnonzero(abuse_cue_counts).tolist():
            word_slice = slice(word_offsets[text_idx], word_offsets[text_idx + 1])
            tokens = self._mark_classes[
                tokenized.data[byte_offsets[text_idx] : byte_offsets[text_idx + 1]]
            ]
            is_token = tokens > 0
            starts = tokenized.starts[word_slice] - byte_offsets[text_idx]
            is_token[starts] = True
            np.maximum.at(tokens, starts, token_types[word_slice])
            matches[text_idx] = self._grammar.accepted(_prune_tokens(tokens[is_token]))
        return matches


def _prune_tokens(tokens: np.ndarray) -> list[int]:
    """Drop plain words outside every cue's scope, which affect no state, and append a line end."""
    positions = np.arange(len(tokens))
    distance_from_cue = positions - np.maximum.accumulate(
        np.where(tokens != Token.WORD, positions, 0)
    )
    return [*tokens[distance_from_cue <= SCOPE_WORDS].tolist(), Token.LINE_END]
