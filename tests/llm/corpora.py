"""Small test corpora. All texts in this module are synthetic."""

import random
import tracemalloc
import zlib

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from ballspark.operators.partitioning import create_local_table

hypothesis_settings = settings(
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = """id text_hash _work0 fingerprint leader label count keep kept spans start line n_lines n_dropped score
predicted n_words n_tokens token_ids item_id shingle words group limits found""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\x0b\x0c\n ",
    "one",
    "Two  WORDS",
    "ÄÖÜ straße İstanbul ǅ joined too\x85and\x1cmore",
    "日本語のテキスト 🙂🙂 \x00nul\x00",
    "trailing\r\nlines\r\n\r\n",
    "x" * 3000,
    "ab " * 2000,
]


def read_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def measure_peak_memory(func):
    """Return the peak memory, in bytes, allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_random_text(seed, num_words, vocabulary=5000):
    """Generate lines of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "tra", "vi", "wen", "or", "é"]
    ranks = (str(int(vocabulary ** rng.random())) for _ in range(num_words))
    words = ("".join(syllables[int(digit)] for digit in rank) for rank in ranks)
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_docs_df(spark, rows, clashing=False):
    """Build a DataFrame from shuffled ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    random.Random(0).shuffle(rows)
    df = create_local_table(spark, rows, "doc_id long, text string")
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
        if clashing
        else df
    )


def make_edge_case_docs():
    """Return edge-case texts, duplicate texts and rows, an ID with two texts, and null, negative and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(1, 300),
        make_random_text(2, 300),
        make_random_text(1, 300),
        make_random_text(3, 120_000),
    ]
    rows = [
        *enumerate(texts, -3),
        (2**63 - 1, make_random_text(5, 70)),
        (None, make_random_text(5, 70)),
    ]
    return [
        *rows,
        (90, make_random_text(4, 80)),
        (90, make_random_text(4, 80)),
        (91, "first"),
        (91, "second"),
        (None, make_random_text(2, 300)),
    ]
