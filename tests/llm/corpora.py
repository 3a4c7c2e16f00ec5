"""Helpers for building small synthetic test corpora, including edge-case rows."""

import random
import re

import duckdb
import pyarrow as pa

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "key",
    "size",
    "count",
    "bucket",
    "ticket",
    "pattern",
    "fingerprint",
    "first",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=60):
    """Generate deterministic pseudo-random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfgklmnprstñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank and very long texts, unusual whitespace, and null, negative and duplicate ids."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "   É\x1c\x00😀",
        "w" * 300_000,
        generate_text("long", 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 100, generate_text("twice"))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text("same id")),
        (None, generate_text("no id")),
        (-5, generate_text("negative")),
    ]


def create_test_df(spark, schema, rows, partitions=3):
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def create_documents_df(spark, rows, partitions=3):
    """Create a test DataFrame from (doc_id, text) rows."""
    return create_test_df(
        spark, {"doc_id": pa.int64(), "text": pa.string()}, rows, partitions
    )


def find_connected_components(num_nodes, has_edge):
    """Return each node's connected component as a set, in the undirected graph defined by `has_edge(a, b)`."""
    components = [{node} for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return components


def get_min_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def run_corpus_sql(corpus_dir, table, sql):
    """Run a DuckDB query against one corpus table and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
