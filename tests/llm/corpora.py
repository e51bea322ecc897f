"""Small synthetic corpora for the tests. All prose is generated from random syllables."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df

DOC_SCHEMA = "doc_id BIGINT, text STRING"
SCHEMAS = {
    "documents": f"{DOC_SCHEMA}, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or".split(),
    "bb": "sch ei ung ge be ach lich keit zu ü ä pf".split(),
    "cc": "ко на ли ро ве ст да ми ту же".split(),
}


def make_words(random: Random, n_words: int, lang: str = "aa") -> list[str]:
    syllables = SYLLABLES[lang]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(random: Random, n_words: int, lang: str = "aa") -> str:
    """Generate about `n_words` words of text, split into sentences and lines."""
    sentences = [
        " ".join(make_words(random, 8, lang)).capitalize()
        + random.choice([". ", ". ", ".\n"])
        for _ in range(max(1, n_words // 8))
    ]
    return "".join(sentences).strip()


def junk(random: Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, all caps, or a high symbol-to-word ratio."""
    words = make_words(random, n_words)
    return random.choice(
        [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    )


def make_quality_labelled_docs(
    random: Random, n_docs: int
) -> list[tuple[int, str, int]]:
    """Return `(doc_id, text, quality)` rows in which every fourth document is low quality."""
    return [
        (n, (prose if n % 4 else junk)(random, random.randint(24, 200)), int(n % 4 > 0))
        for n in range(n_docs)
    ]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, duplicate rows and texts, and a null ID."""
    duplicate_text = prose(Random(1), 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, prose(Random(2), 120_000)),
        (8, "naïve café 日本語 😀 ﻿\x00 <|endoftext|> it's\r\n\r\n"),
        (9, "a" * 100_000),
        (None, prose(Random(3), 40)),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns likely to collide with operators' internal columns, plus a dotted name."""
    conflicting_names = (
        "id",
        "n",
        "row",
        "size",
        "node",
        "label",
        "found",
        "m",
        "a.b",
        *names,
    )
    return df.withColumns({name: lit("clutter") for name in conflicting_names})


def make_edge_case_docs(spark: SparkSession, *names: str) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, make_edge_case_rows(), DOC_SCHEMA).coalesce(2), *names
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def bag_of(text: str | None) -> Counter:
    """Return the term frequencies (bag of words) of a text."""
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def find_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
