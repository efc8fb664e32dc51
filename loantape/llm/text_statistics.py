"""Language-agnostic text features that distinguish prose from spam, menus and keyword stuffing."""

from math import log1p, sqrt
from operator import eq
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

_UPPERCASE_BYTES = ascii_uppercase.encode()
_DIGIT_BYTES = digits.encode()
_CLAUSE_PUNCTUATION = b".,;:"
_SYMBOL_BYTES = punctuation.encode().translate(None, _CLAUSE_PUNCTUATION + b"'\"-()")
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')

# Added to the denominator of every ratio so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 10
_SMOOTHING_BYTES = 50


class TextStatistics(NamedTuple):
    """Text quality features. Sizes are log-scaled and ratios sqrt-scaled to be closer to normal."""

    words: float
    word_length: float
    capitals: float
    digits: float
    symbols: float
    pauses: float
    repeated_words: float
    doubled_words: float
    repeated_phrases: float
    unfinished_lines: float


def statistics(text: bytes) -> TextStatistics:
    """Compute features over a whole UTF-8 text. All values are finite, even for empty text."""
    words = text.split()
    word_count = len(words)
    word_bytes = sum(map(len, words))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]

    def sqrt_word_ratio(count: int) -> float:
        return sqrt(count / (word_count + _SMOOTHING_WORDS))

    def sqrt_byte_ratio(charset: bytes) -> float:
        return sqrt(
            (len(text) - len(text.translate(None, charset)))
            / (word_bytes + _SMOOTHING_BYTES)
        )

    trigram_hashes = set(map(hash, zip(words, words[1:], words[2:])))
    unterminated_count = sum(not line.endswith(_SENTENCE_TERMINATORS) for line in lines)
    return TextStatistics(
        words=log1p(word_count),
        word_length=log1p(
            (word_bytes + _SMOOTHING_BYTES) / (word_count + _SMOOTHING_WORDS)
        ),
        capitals=sqrt_byte_ratio(_UPPERCASE_BYTES),
        digits=sqrt_byte_ratio(_DIGIT_BYTES),
        symbols=sqrt_byte_ratio(_SYMBOL_BYTES),
        pauses=sqrt_byte_ratio(_CLAUSE_PUNCTUATION),
        repeated_words=sqrt_word_ratio(word_count - len(set(words))),
        doubled_words=sqrt_word_ratio(sum(map(eq, words, words[1:]))),
        repeated_phrases=sqrt_word_ratio(max(word_count - 2, 0) - len(trigram_hashes)),
        unfinished_lines=sqrt(unterminated_count / (len(lines) + _SMOOTHING_WORDS)),
    )
