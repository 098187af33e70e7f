"""Small synthetic corpora for tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "th er on an ing ble st ou",
    "bb": "sch ung ei ä lich keit zu ver",
    "cc": "ción ña os rr ado ll mi que",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred known p ids length start offset size copies fingerprint text_hash "
    "band key matches document found prediction page host_end best paths digest payload original "
    "id segment shard _salt _key_hash"
).split()


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language].split()
    words = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(syllables, repeat=n)
    ]
    weights = [1 / rank for rank in range(5, len(words) + 5)]
    return " ".join(rng.choices(words, weights, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark, rows, **types):
    schema = pa.schema(types)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, r)) for r in rows], schema)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_conflicting_columns(rows):
    return rows.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()
