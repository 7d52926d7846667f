"""Small test corpora for the text operators. All texts, addresses and numbers are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "Kept",
    "ids",
    "spans",
    "labels",
    "label",
    "words",
    "n_words",
    "fingerprint",
    "block",
    "a.b c",
]


def generate_prose(seed, num_words, vocab_size=3000):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(
            "bdfgklmnpr"[int(digit)] + vowel for digit, vowel in zip(str(rank), "aeiou")
        )
        for rank in ranks
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two  Three\n",
    "  ÉCOLE école İI ıi ΟΔΟΣ. \N{KELVIN SIGN}elvin ﬁn e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}x 🚲🚲 "
    "a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c\x85d\x00e\x1cf\r\n",
    "▁a literal▁▁space mark",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> <0x41> don't 'll 12345",
    "日本語の文章には空白がありません。" * 30,
    "same line\n" * 12 + " \n \nsame line\r\n",
    "a b c d e f g h " * 2 + "i j k l m",
    "ha " * 9,
    "x" * 20_000 + " " * 3000 + "ab" * 3000,
    "🚲 me.1@mail.example.com.x+y@b.example, 10.0.0.256 1.2.3.004.5.6.7.8 4111 1111 1111 1111 4111111111111112 "
    "+1 (555) 010-2030. +123 +378282246310005 a@10.1.2.3",
    "CC BY-NC, cc by nc cc by nca; Under the MIT\nLicense. éunder the mit license Apache License, Version 2.0",
    generate_prose("long", 30_000)
    + " last@example.org Released under the MIT License.",
]


def make_edge_case_rows(first_id=10**6):
    """Return (doc_id, text) pairs covering every edge-case text, null and extreme ids, and duplicate rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[4],
        rows[12],
        (None, generate_prose("no id", 60)),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def make_document_table(rows):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with an extra column for each name in CONFLICTING_COLUMNS."""
    table = make_document_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def write_corpus(data_dir, rows=(), labels=(), items=()):
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    benchmark = [{"item_id": item_id, "text": text} for item_id, text in items]
    pq.write_table(
        pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)
