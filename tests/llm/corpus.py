"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql.types import DataType

from finmart.operators.frames import create_literal_df

SYLLABLES = ["ba", "ri", "to", "mé", "lu", "sch", "an", "ker", "o", "ña", "ph", "ei"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "a"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two three",
    "ÉCOLE école\u00a0fermée\u2003hier 🙂 東京",
    "a\x00b a\x00b a\x00b a\x00b",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "<|endoftext|> #*$%&|<> x" + "y" * 5_000,
]


def make_df(spark, schema: str, rows):
    return create_literal_df(spark, DataType.fromDDL(schema), rows)


def make_documents(spark, texts):
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, words: int) -> str:
    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [88, 5, 5, 2], k=words)
    return "".join(make_word() + separator for separator in separators).rstrip()


def junk(rng: random.Random, words: int) -> str:
    clean_words = split_words(prose(rng, words))
    noisy_variants = [
        " ".join(word + rng.choice("#*$%&") * 3 for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(clean_words),
    ]
    return rng.choice(noisy_variants)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def sql_rows(data_dir, statement: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(statement).fetchall()
