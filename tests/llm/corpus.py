"""Synthetic test documents and helpers for comparing results."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "node",
        "size",
        "row",
        "key",
        "doc",
        "content",
        "rank",
        "start",
        "copies",
        "block",
        "weight",
        "words",
    ),
    *(
        "draw",
        "score",
        "spans",
        "n_tokens",
        "digest",
        "anchor",
        "fingerprint",
        "changed",
        "repeat",
        "a.b c",
    ),
)
SYLLABLES = {
    "en": "th he in er an re on at ing wh ou sh".split(),
    "de": "sch ein ung ich ber keit ü ä ge zu pf tz".split(),
    "ru": "ст но то на ен ов ни ра ко ый".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\x00b",
    "é\u00a0è\u2003 x",
    "😀 " * 6,
    "1 2 3 4 5",
]


def generate_text(seed, num_words, lang="en"):
    """Generate ``num_words`` synthetic words from the syllables of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    """Return ``text`` with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"edit{rng.randrange(3)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of ``doc_id, text[, lang[, source]]`` rows plus ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    table = pa.Table.from_struct_array(
        pa.array(padded_rows, pa.struct(DOCUMENTS_SCHEMA))
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df):
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that is missing from ``df``."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def stored_rows(data_dir, table, *columns):
    """Read the given columns of a recorded table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df, *columns):
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def brute_force_components(ids, has_edge):
    """Yield each row's degree and the smallest id in its connected component, by comparing all pairs."""
    neighbours = [
        [j for j in range(len(ids)) if j != i and has_edge(i, j)]
        for i in range(len(ids))
    ]
    for i in range(len(ids)):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        yield len(neighbours[i]), min(
            (ids[j] for j in visited if ids[j] is not None), default=None
        )
