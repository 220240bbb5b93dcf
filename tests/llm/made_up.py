"""Corpus test data builders. All texts, addresses and insults in these tests are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowgate.session import create_small_dataframe

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "###",
    "one",
    "Ünï ÇODE 日本語 😀 a\N{NO-BREAK SPACE}b \x00 \x1f İ",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "go " * 70,
    "x" * 70_000,
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(4, 11))) for _ in range(count)]


def sentences(seed: int, count: int) -> str:
    """Generate sentences totaling `count` words from a vocabulary with Zipf-like frequencies."""
    rng = random.Random(seed)
    vocabulary = random_words(0, 2000)
    words = rng.choices(vocabulary, [1 / (rank + 5) for rank in range(2000)], k=count)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def replace_words(words: list[str], indices: Iterable[int], seed: int) -> list[str]:
    """Return a copy of `words` with random replacements at `indices`."""
    replacements = dict(zip(indices, random_words(10**6 + seed, len(words))))
    return [replacements.get(i, word) for i, word in enumerate(words)]


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a DataFrame of texts or word lists, with IDs from 0 and at most three partitions."""
    rows = enumerate(
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).coalesce(3)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def odd_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, edge-case and long texts, and duplicate IDs/rows."""
    benchmark_words = random_words(1, 40)
    long_doc = random_words(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[500:600]),
        " ".join(benchmark_words).upper(),
    ]
    texts += [sentences(seed, 60) for seed in range(8)]
    docs = [
        (n, text, None, [None, "a", "é", ""][n % 4], None)
        for n, text in enumerate(texts)
    ]
    docs += [docs[-1], docs[0], (13, "another text with this id", "en", "a", 25)]
    docs += [
        (None, sentences(20, 70), "en", "a", 1),
        (None, sentences(21, 70), None, None, None),
    ]
    urls = [None, "", "example.org/es/", "x://", "HTTP://A.Example.ORG/es/É?q#f"]
    urls += ["a://org", "://com/de/"]
    markup = [None, "", "<", "<p>" + "long " * 100_000, "<div>" * 3000 + "deep"]
    markup += ["&#" + "9" * 5000, "<a"]
    pages = [(n, *page) for n, page in enumerate(zip(urls, markup, strict=True))]
    return {
        "documents": docs,
        "labels": [(n, n % 2, None) for n in range(16)]
        + [(None, 1, 1), (3, None, 1), (4, 1, 0)],
        "benchmark": [
            (1, " ".join(benchmark_words)),
            (10, "ONE"),
            (9, "one"),
            (None, "go go"),
            (3, None),
        ]
        * 2,
        "pages": [*pages, pages[3], (None, None, None)],
    }
