"""Synthetic text generators and plain Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ñe".split()


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, coalesced to at most three partitions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def read_sample_rows(sample_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def generate_text(seed, n_words):
    """Generate synthetic sentences with negligible overlap between seeds."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        if rng.random() < 0.3:
            word = rng.choice(["the", "of", "and", "to", "in"])
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append(
            word
            + (".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(words).rstrip(". \n") + "."


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with placeholder words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["zap", "zip", "zup"])
    return " ".join(words)


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_duplicate_byte_masks(docs, length):
    """Return a byte mask per document ID marking previously seen substrings of `length` bytes."""
    seen, masks = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        mask = masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            substring = data[start : start + length]
            if substring in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(substring)
    return masks


def reference_connected_components(docs, percent=75, width=5):
    """Return (document ID, shingle count, component ID, degree) for each document.

    Documents share an edge when their Jaccard similarity is at least `percent` percent. The
    component ID is the smallest document ID in the component.
    """
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)

    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degree = Counter(endpoint for edge in edges for endpoint in edge)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degree[doc_id])
        for doc_id in shingle_sets
    ]
