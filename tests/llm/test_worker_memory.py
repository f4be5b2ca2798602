"""Test memory retained between tasks by reused Python workers. All words and texts are synthetic."""

import os
import subprocess
import tracemalloc
from itertools import islice, product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

from ordermill.llm.queries import VOCABULARY_FILE
from ordermill.llm.tasks import apply_to_groups
from ordermill.llm.tokens import serialize_ids, make_text_encoder, tokenizer_path


def generate_distinct_word_texts(word_count):
    """Generate texts of 1,000 distinct words, many of which are prefixes or suffixes of others."""
    letter_tuples = (
        letters
        for size in range(1, 5)
        for letters in product(ascii_lowercase, repeat=size)
    )
    words = list(map("".join, islice(letter_tuples, word_count)))
    return [
        " ".join(words[start : start + 1000]) for start in range(0, word_count, 1000)
    ]


def test_word_cache_uses_little_memory_per_entry(spark):
    encode = make_text_encoder(spark, tokenizer_path(VOCABULARY_FILE))
    texts = generate_distinct_word_texts(200_000)
    encode(b"")
    tracemalloc.start()
    try:
        for text in texts:
            encode(text.encode())
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes / 200_000 < 60


def test_repeated_encoding_returns_same_token_ids(spark):
    encode = make_text_encoder(spark, tokenizer_path(VOCABULARY_FILE))
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY_FILE))
    for text in [
        *generate_distinct_word_texts(50_000),
        "\xa0 \x1c \0 a\0 AQAAAA== é\n<|endoftext|>",
    ]:
        expected = serialize_ids(*tokenizer.encode(text, add_special_tokens=False).ids)
        assert [encode(text.encode()) for _ in range(3)] == [expected] * 3


def test_releases_working_memory_between_groups(spark):
    def get_rss_mb():
        return (
            int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(os.getpid())]))
            >> 10
        )

    def allocate_100_mb(group):
        initial_rss_mb = get_rss_mb()
        arrays = [pa.repeat(1, 1 << 17) for _ in range(100)]
        return {"added_mb": [get_rss_mb() - initial_rss_mb], "arrays": [len(arrays)]}

    input_df = spark.range(24).withColumn("text", repeat(lit("word "), 50_000))
    schema = pa.schema({"added_mb": pa.int64(), "arrays": pa.int64()})
    single_task_rows = (
        apply_to_groups(input_df, ["id"], allocate_100_mb, schema).coalesce(1).collect()
    )
    assert len(single_task_rows) == 24
    groups_reusing_memory = [row for row in single_task_rows if row.added_mb < 50]
    assert len(groups_reusing_memory) == 0
