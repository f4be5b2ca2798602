"""Text tokenization inside Spark tasks, using a `tokenizers` vocabulary file."""

import os
import re
from binascii import a2b_base64, b2a_base64
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from struct import pack

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Each worker caches token ids for at most this many words, using about 60 MB.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 24
_MAX_UNPACKED_WORDS = 170_000
_CACHE_BUCKETS = 1 << 18

_LATIN_LETTERS = [chr(code) for code in range(0x180) if chr(code).isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?"


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def serialize_ids(*ids: int) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return pack(f"<{len(ids)}I", *ids)


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[bytes], bytes]:
    """Return a function for tasks that encodes UTF-8 text without truncation or special tokens.

    The tokenizer file is read on the driver and broadcast, so executors don't need a local copy.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    encoder_cache = []

    def encode(text: bytes) -> bytes:
        if not encoder_cache:
            encoder_cache.append(_load_encoder(definition.value))
        return encoder_cache[0](text)

    return encode


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Callable[[bytes], bytes]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return serialize_ids(*encoding.ids)

    # A tokenizer that has an end-of-word suffix and drops whitespace encodes words independently.
    if getattr(tokenizer.model, "end_of_word_suffix", None) and not encode(
        b" \t\n\v\f\r"
    ):
        word_cache = _WordTokenCache(_make_word_encoder(tokenizer, encode))
        return lambda text: b"".join(map(word_cache.__getitem__, text.split()))
    return encode


def _make_word_encoder(
    tokenizer: Tokenizer, encode: Callable
) -> Callable[[bytes], bytes]:
    """Wrap `encode` with a fast path that skips the normalizer and pre-tokenizer for simple words.

    A simple word is Latin letters plus at most one trailing punctuation mark. Both stages are
    expensive, so the tokenizer is probed once to find how it normalizes each letter within a word
    and which punctuation it splits off.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letter_map = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
    letter_map = {
        letter: text
        for letter, text in letter_map.items()
        if pre_tokenize(f"a{letter}a") == [f"a{text}a"]
    }
    punct_ids = {
        mark: encode(mark.encode())
        for mark in _TRAILING_PUNCTUATION
        if pre_tokenize(f"a{mark}") == ["a", mark]
    }
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (letter_map and punct_ids) or any(
        set(token) <= {*letter_map, *punct_ids} for token in added_tokens
    ):
        return encode
    match_simple_word = re.compile(
        f"([{''.join(letter_map)}]+)([{''.join(punct_ids)}]?)"
    ).fullmatch
    translation_table = str.maketrans(letter_map)
    tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        if not (match := match_simple_word(word.decode(errors="replace"))):
            return encode(word)
        tokens = tokenize(match[1].translate(translation_table))
        return serialize_ids(*[token.id for token in tokens]) + punct_ids.get(
            match[2], b""
        )

    return encode_word


class _WordTokenCache(dict):
    """A bounded cache of token ids for the first words seen, which include the frequent ones.

    The cache lives as long as the worker, and a dict entry costs about 150 bytes. To save memory,
    each word is packed with its ids as one line in a hash bucket, which is safe because words
    contain no whitespace. The first words to be seen again are also promoted to dict entries for
    faster lookup.
    """

    __slots__ = ("_encode", "_lists", "_room")

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode
        self._lists = [b"\n"] * _CACHE_BUCKETS
        self._room = _MAX_CACHED_WORDS

    def __missing__(self, word: bytes) -> bytes:
        bucket = hash(word) % _CACHE_BUCKETS
        if remainder := self._lists[bucket].partition(b"\n" + word + b" ")[2]:
            ids = a2b_base64(remainder.partition(b"\n")[0])
            if len(self) < _MAX_UNPACKED_WORDS:
                self[word] = ids
            return ids

        ids = self._encode(word)
        if self._room and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._room -= 1
            self._lists[bucket] += word + b" " + b2a_base64(ids, newline=True)
        return ids
