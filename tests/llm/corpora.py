"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
SYLLABLES = {
    "en": "th ing er an wh ed ly ou sh ea".split(),
    "de": "sch ein ung ver ich keit er an ü pf".split(),
    "fr": "eau oi que ment é eux ou la è ai".split(),
    "es": "ción os as que mente ñ ado la ue rr".split(),
    "el": "ος και μα τη πο λι κό νε ρα συ".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score kept size row taken target source_size fingerprint component component_id node key count
    secrets row_key copies draw label weight n_tokens n_known token token_ids base_score n n_words
    failed_rules host_rate host_rejected family lang_pred offending content payload original start
    end blob_id held_out n_links a b
""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0] for word in words
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build typical documents plus edge cases such as nulls, duplicates and oversized text."""
    languages = ["en", "de", "fr", "es"]
    sources = ["a", "B", "é", "a", "😀", "￿", "a"]
    rows = [
        make_document(
            i,
            generate_text(i, 30 + 3 * i, languages[i % 4]),
            languages[i % 4],
            sources[i % 7],
        )
        for i in range(80)
    ]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "ONE two\tThree",
        "one two three",
        "12 34 ... !!",
        "É é no-break space \x1c\x85 \x00 😀😀 漢字かな İ",
        "line\nline\n\n\n \n \nline \nline\r\nline",
        "ha " * 200,
        "x" * 20_000,
        generate_text(100, 120_000),
        rows[70][1],
        rows[70][1].upper(),
        rows[70][1] + " more",
    ]
    rows += [make_document(100 + i, text) for i, text in enumerate(texts)]
    return rows + [
        rows[3],
        rows[3],
        make_document(5, generate_text(200, 90)),
        make_document(-7, generate_text(201, 90), None, None),
        make_document(2**62, generate_text(202, 90), source=None),
        make_document(None, generate_text(203, 90)),
        make_document(None, rows[9][1], "de"),
        make_document(120, None, source="only nulls"),
        (None, None, None, None, None),
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as three Parquet files under ``data_dir``. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = [
                dict(zip(schema.names, row)) for row in tables.get(name, [])[part::3]
            ]
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_exprs = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_exprs)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows, or selected DataFrame columns, to a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def is_held_out(doc_id: int | None, n_folds: int, fold: int) -> bool | None:
    return (
        None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )


def expected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
