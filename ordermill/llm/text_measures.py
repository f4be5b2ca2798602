"""Text statistics used by the quality rules."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np

_WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = frozenset(
    b"""a and are as at be by for from have in is it of on that the this to was with
    das dem den der die ein eine im ist mit nicht sich und von zu
    dans de des du en est et la le les pour que qui sur un une
    con del el es las los para por se una y""".split()
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# A non-ASCII character counts as a letter unless its UTF-8 lead byte indicates punctuation and
# symbols (E2), replacement characters (EF) or emoji (F0 and above).
_LETTER_BYTES = string.ascii_letters.encode() + bytes(set(range(0xC3, 0xEF)) - {0xE2})
_NON_LETTER_BYTES = bytes(
    set(range(256)) - set(_LETTER_BYTES) - set(string.whitespace.encode())
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。")


class TextMeasures(NamedTuple):
    """Counts over a whole text. Lines are split on line feeds, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    # Lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a 5-gram that repeats within the text, including its first occurrence.
    n_repeat_words: int
    n_lines: int
    n_ended_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_letter_words: int
    n_stop_words: int
    n_distinct_words: int


def measure_text(text: bytes) -> TextMeasures:
    """Compute statistics for UTF-8 text, splitting words on ASCII whitespace."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()

    def count_bytes(byte_values: bytes) -> int:
        return sum(map(byte_counts.__getitem__, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    return TextMeasures(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(string.whitespace.encode())
        - count_bytes(_CONTINUATION_BYTES),
        n_symbols=count_bytes(b"#*$%&|<>"),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_ended_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        n_letters=count_bytes(_LETTER_BYTES),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_exclamations=count_bytes(b"!"),
        n_letter_words=len(text.translate(None, _NON_LETTER_BYTES).split()),
        n_stop_words=sum(
            word_counts[word] for word in word_counts.keys() & _STOP_WORDS
        ),
        n_distinct_words=len(word_counts),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    num_repeated = prev_stop = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            num_repeated += start + _WINDOW_WORDS - max(start, prev_stop)
            prev_stop = start + _WINDOW_WORDS
    return num_repeated
