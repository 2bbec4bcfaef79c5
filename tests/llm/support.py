"""Test helpers for building and inspecting small synthetic corpora."""

import random

import duckdb

from learnspark.operators.bounded import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
STOP_WORDS = ["the", "of", "and", "to", "in"]


def generate_text(seed, length, vocab_size=5000):
    """Return a list of random words, about 30% of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(length)
    ]


def text(seed, length, vocab_size=5000):
    return " ".join(generate_text(seed, length, vocab_size))


def documents(spark, texts):
    """Build a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    rows = [
        (doc_id, " ".join(words) if isinstance(words, list) else words)
        for doc_id, words in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs, *column_names):
    return docs.selectExpr("*", *(f"'mine' as `{name}`" for name in column_names))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest ID in its connected component by checking every pair."""
    components = {node: node for node in nodes}
    for src in nodes:
        for dst in nodes:
            if components[src] != components[dst] and has_edge(src, dst):
                low, high = sorted((components[src], components[dst]))
                components = {
                    node: low if label == high else label
                    for node, label in components.items()
                }
    return components


def run_corpus_sql(source_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).fetchall()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
