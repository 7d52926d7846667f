import os
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


class Corpus(NamedTuple):
    folder: str
    rows: list
    labels: list
    items: list


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Write the smallest sample corpus, plus edge-case documents, labels and benchmark items, to a data directory."""

    def read_sample(table):
        return pq.read_table(
            f"{os.environ['TEST_DATA_DIR']}/sf0.001/{table}.parquet"
        ).to_pylist()

    rows = [
        (row["doc_id"], row["text"]) for row in read_sample("documents")
    ] + make_edge_case_rows()
    labels = read_sample("labels")
    labels += [
        labels[0],
        {"doc_id": None, "quality": 1, "toxic": 1},
        {"doc_id": 10**6},
        {"doc_id": -5, "toxic": 1},
    ]
    items = [(row["item_id"], row["text"]) for row in read_sample("benchmark")]
    items += [
        items[0],
        (100, None),
        (101, "?!"),
        (102, "One, two"),
        (103, "ha " * 6),
        (9000, "e f g h a b"),
        (104, "ÉCOLE"),
    ]
    return Corpus(
        write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels, items),
        rows,
        labels,
        items,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
