"""Small test corpora and naive reference implementations. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "row",
        "node",
        "key",
        "digest",
        "size",
        "kept",
        "score",
        "ids",
        "words",
        "rank",
    ),
    *(
        "n_rows",
        "count",
        "weight",
        "group",
        "position",
        "part",
        "spans",
        "held_out",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO\tthree\n",
    " no break\x85here\x1c",
    "Straße İstanbul K ǅ 漢字かな 😀👍🏽 é",
    "nul\x00byte <|endoftext|> 12345 !!!",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ro", "mi", "tsu", "na", "shi", "ko", "ya"),
    "sch": ("sch", "ung", "ei", "ver", "lich", "ßen", "dör", "keit"),
    "жи": ("жи", "ло", "вет", "ский", "да", "при", "ня", "мо"),
}


def generate_text(n_words, seed, lang="ka"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from texts (ids start at 0) or (doc_id, text, lang, source) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def find_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
