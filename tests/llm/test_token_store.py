"""Test the token store against whole-text tokenization, and its index against a dictionary lookup."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedledger.llm import queries
from feedledger.llm.corpus import WORD_TOKENIZER_FILE
from feedledger.llm.files import publishing, resolve_tokenizer_path
from feedledger.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from feedledger.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import documents, generate_prose


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 20_000])
def test_hash_is_minimal_and_perfect(size):
    hashes, fingerprints = np.random.default_rng(size).integers(
        0, 2**64, (2, size), np.uint64
    )
    pilots = find_pilots(hashes, fingerprints)
    assert sorted(
        compute_slots(hashes, fingerprints, pilots[compute_buckets(hashes, size)], size)
    ) == list(range(size))


def test_corpus_round_trips_in_doc_id_order(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        dict(corpus.rows).items(), key=lambda row: (row[0] is not None, row[0])
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        offset += len(token_ids)
    assert (
        sorted(
            queries.token_store(spark, corpus.folder).collect(),
            key=lambda row: row.start,
        )
        == expected
    )


def test_lookup_handles_uint32_token_ids_and_missing_keys(spark, tmp_path):
    rows = [(doc_id * 7, generate_prose(doc_id, doc_id)) for doc_id in range(60)]
    path = str(tmp_path / "token store")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_store(
        documents(spark, [*rows, (7, "zzz, the greater text")]),
        path,
        tokenizer_path,
        end_id=70_000,
        shards=5,
    )

    store = TokenStore.open(path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for doc_id, text in rows
    }
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(
        store.get(missing_id) is None for missing_id in [None, *range(1, 400, 7)]
    )
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted(Path(path).glob("shards/*"))
    )
    assert np.frombuffer(shard_bytes, "<u4").tolist() == [
        token for token_ids in expected.values() for token in token_ids
    ]

    fetched_rows = store.fetch(
        spark.createDataFrame([(14,), (14,), (15,), (None,), (0,)], "doc_id bigint")
    ).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.payload, "<u4").tolist()) for row in fetched_rows
    ) == [(doc_id, expected[doc_id]) for doc_id in (0, 14, 14)]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, tokenizer_path, end_id=2)


def test_failed_task_leaves_no_partial_file(tmp_path):
    target = tmp_path / "shard"
    with pytest.raises(OSError, match="lost"), publishing(str(target)) as file:
        file.write(b"half")
        raise OSError("lost")
    assert not target.exists()
    with publishing(f"file:{target}") as file:
        file.write(b"whole")
    assert target.read_bytes() == b"whole"
