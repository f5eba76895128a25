"""Synthetic text and table generators for tests, including deliberate edge cases."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vitrine.llm.tables import TEXT_SCHEMAS

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def words(seed, count):
    """Generate random pseudo-words. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(count)]


def generate_text(seed, count=80):
    return " ".join(words(seed, count))


def edited(text, seed, num_edits):
    """Return a near-duplicate with words replaced by tokens unique to the seed and position."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    fields = dict(map(str.split, schema.split(", ")))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def write_tables(folder: Path, **rows) -> str:
    """Write every text table as Parquet (empty if no rows are given) and return the directory."""
    for name, schema in TEXT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TEXT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def make_edge_case_tables():
    page = f"<html><body><nav>Home</nav><p>{generate_text(1)}</p></body></html>"
    return {
        "documents": [
            (1, generate_text(1), "en", "a", 1),
            (1, generate_text(1), "en", "a", 1),
            (2, generate_text(1).upper(), "en", "b", 1),
            (3, generate_text(3)),
            (3, generate_text(4), "en", "a", 1),
            (None, generate_text(3), "en", "a", 1),
            (None, generate_text(5), "en", "a", 1),
            (-6, None, "en", "a"),
            (7, "", "en", "a", 0),
            (8, " \t\n\v\f\r", "en", "a", 6),
            (
                9,
                "Ünï  çödé 😀 <|endoftext|>\n\nÜnï  çödé 😀 <|endoftext|>",
                "fr",
                "a",
                1,
            ),
            (10, generate_text(10, 60_000), "en", "a", 1),
            (11, "z" * 200_000, "en", "a", 1),
            (12, "again and " * 60, "en", "a", 1),
            (
                2**63 - 1,
                f"{generate_text(13)} {generate_text('item', 30)} kit@example.org",
                "en",
                "a",
                1,
            ),
        ],
        "labels": [
            (1, 1, 0),
            (1, 1, 0),
            (3, 1, 1),
            (3, 0, 0),
            (None, 1, 1),
            (7,),
            (99, 1, 1),
        ],
        "benchmark": [
            (1, generate_text("item", 30)),
            (1, generate_text("item", 30)),
            (2,),
            (None, "a"),
            (3, ""),
        ],
        "pages": [
            (5, "http://a.example/1", page),
            (5, "http://a.example/1", page),
            (9, "http://a.example/\r\nWARC-Type: revisit", page),
            (None, None, page),
            (None, "http://a.example/2", f"<p>{generate_text(2)}"),
            (1, "http://a.example/é", None),
            (2, "", ""),
            (3, "http://a.example/3", "é" * 50),
            (4, "http://a.example/4", "é" * 50),
            (6, "http://a.example/6", "e" * 99),
            (7, "http://a.example/7", "e" * 99),
            (
                8,
                "http://a.example/8",
                f"<p>{generate_text(8, 200_000)}</p>\r\n\r\nWARC/1.1\r\n",
            ),
        ],
        "conversations": [
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (1, None, "assistant", "last"),
            (1, 1, None, None),
            (None, 0, "assistant", generate_text(1, 20_000)),
        ],
    }
