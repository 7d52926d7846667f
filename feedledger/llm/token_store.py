"""Token ids stored in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory containing:

- ``shards/N.ids``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in numeric order, the shards contain the documents sorted by ascending ``doc_id``.
- ``index/N.mph``: the index partition for keys whose hash modulo the partition count is N. It holds the key
  count, the pilots of the perfect hash function, and one slot per key: fingerprint, shard, offset and length.
- ``keys``: a Parquet list of the documents, needed because keys cannot be recovered from their fingerprints.
- ``store.json``: the id width and each shard's start offset. It is written last and marks the store as complete.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from feedledger.llm.files import resolve_new_directory, open_file, publishing, read_file
from feedledger.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from feedledger.llm.tasks import (
    SLICE_BYTES,
    Columns,
    equal_key_slices,
    split_batches_by_key,
    map_batches,
    slice_by_size,
    text_bytes,
)
from feedledger.llm.words import TokenCache, flatten_bytes
from feedledger.session import get_task_count

KEYS_PER_PART = 1_000_000

_SIZE_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_LOCATION_DDL = "shard int, offset bigint, n_tokens bigint"
_DIGEST_DDL = "key_hash bigint, fingerprint bigint"


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. ``shard_starts[n]`` is the total number of tokens before shard ``n``."""

    path: str
    id_type: str
    index_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        return cls(
            **{**json.loads(read_file(f"{path}/store.json").to_pybytes()), "path": path}
        )

    def get(self, doc_id: int | None) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Needs four small reads and no Spark session."""
        key_hash, fingerprint = _hash_keys([doc_id])
        with open_file(
            _part_path(self.path, int(key_hash.view(np.int64)[0]) % self.index_parts)
        ) as index_file:
            if not (num_keys := int(_read(index_file, _SIZE_DTYPE, 0)[0])):
                return None
            pilot = _read(
                index_file,
                PILOT_DTYPE,
                _SIZE_DTYPE.itemsize
                + PILOT_DTYPE.itemsize * compute_buckets(key_hash, num_keys)[0],
            )
            slot_offset = (
                _SLOT_DTYPE.itemsize
                * compute_slots(key_hash, fingerprint, pilot, num_keys)[0]
            )
            slot = _read(
                index_file, _SLOT_DTYPE, _slots_offset(num_keys) + slot_offset
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with open_file(_shard_path(self.path, slot["shard"])) as shard_file:
            return self._payload(shard_file, int(slot["offset"]), int(slot["n_tokens"]))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.schema("doc_id bigint").parquet(f"{self.path}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``payload`` for each row whose ``doc_id`` is stored.

        ``start`` is the document's global token offset, and ``payload`` holds its token ids as little-endian
        32-bit integers. Keys are shuffled by index partition and then by shard, so each task opens few
        files and reads them sequentially. Spark splits skewed index partitions and shards across tasks.
        """
        hashed_keys = map_batches(
            keys.select(F.col("doc_id").cast("bigint")),
            _with_digests,
            f"doc_id bigint, {_DIGEST_DDL}",
        )
        partitioned = hashed_keys.withColumn(
            "part", F.pmod("key_hash", F.lit(self.index_parts))
        ).hint("rebalance", "part")
        locations = map_batches(
            partitioned.sortWithinPartitions("part"),
            self._locate,
            f"doc_id bigint, {_LOCATION_DDL}",
        )
        range_partitioned = locations.repartitionByRange(
            get_task_count(keys.sparkSession), "shard", "offset"
        )
        output_ddl = "doc_id bigint, start bigint, n_tokens bigint, payload binary"
        return map_batches(
            range_partitioned.sortWithinPartitions("shard", "offset"),
            self._load,
            output_ddl,
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part_id, part_batches in groupby(
            split_batches_by_key(batches, "part"), itemgetter(0)
        ):
            index_buffer = read_file(_part_path(self.path, part_id))
            if not (num_keys := int(np.frombuffer(index_buffer, _SIZE_DTYPE, 1)[0])):
                continue
            pilots = np.frombuffer(
                index_buffer, PILOT_DTYPE, bucket_count(num_keys), _SIZE_DTYPE.itemsize
            )
            slot_table = np.frombuffer(
                index_buffer, _SLOT_DTYPE, num_keys, _slots_offset(num_keys)
            )
            for _, keys in part_batches:
                hashes, fingerprints = _digest_columns(keys)
                slots = slot_table[
                    compute_slots(
                        hashes,
                        fingerprints,
                        pilots[compute_buckets(hashes, num_keys)],
                        num_keys,
                    )
                ]
                found = slots["fingerprint"] == fingerprints
                yield {
                    "doc_id": keys["doc_id"].filter(found),
                    **{name: slots[name][found] for name in _SLOT_DTYPE.names},
                }

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, locations in split_batches_by_key(batches, "shard"):
            offsets, lengths = (
                locations["offset"].to_numpy(),
                locations["n_tokens"].to_numpy(),
            )
            with open_file(_shard_path(self.path, shard_id)) as shard_file:
                for chunk in equal_key_slices(np.cumsum(lengths) // SLICE_BYTES):
                    payloads = [
                        self._payload(shard_file, *location)
                        for location in zip(offsets[chunk], lengths[chunk])
                    ]
                    yield {
                        "doc_id": locations["doc_id"][chunk],
                        "start": self.shard_starts[shard_id] + offsets[chunk],
                        "n_tokens": [len(ids) for ids in payloads],
                        "payload": [ids.astype("<u4").tobytes() for ids in payloads],
                    }

    def _payload(
        self, shard_file: pa.NativeFile, offset: int, length: int
    ) -> np.ndarray:
        id_type = np.dtype(self.id_type)
        return _read(shard_file, id_type, id_type.itemsize * offset, length)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize every text with a ``tokenizers`` file, append ``end_id``, and write a new store at ``path``.

    A null or empty text is stored as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping the
    lexicographically smallest text, and a null ``doc_id`` is a valid key that sorts first. Other columns
    are ignored, and empty input produces an empty store. Fails if ``path`` already exists.

    ``by_word`` encodes each distinct word only once, which gives the same ids several times faster. It
    requires a tokenizer that discards whitespace and never merges across whitespace or between a letter
    and a following full stop or comma. ``shards`` defaults to the session's number of shuffle
    partitions. Texts are shuffled once, and token ids are never shuffled.
    """
    spark = docs.sparkSession
    path = resolve_new_directory(spark, path)
    definition = read_file(tokenizer_path).to_pybytes()
    max_token_id = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        encode = _build_encoder(broadcast_definition.value, by_word)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with publishing(_shard_path(path, shard_id)) as shard_file:
            for rows in (
                batch[chunk]
                for batch in chain([first_batch], batches)
                for chunk in slice_by_size(batch["text"])
            ):
                ids = encode(rows["text"])
                offsets = ids.offsets.to_numpy().astype(np.int64)
                shard_file.write(
                    np.insert(
                        ids.flatten().to_numpy().astype(id_type), offsets[1:], end_id
                    )
                )
                yield {
                    **next(_with_digests([rows])),
                    "shard": np.full(len(rows), shard_id),
                    "offset": tokens_written + offsets[:-1] + np.arange(len(rows)),
                    "n_tokens": np.diff(offsets) + 1,
                }
                tokens_written += offsets[-1] + len(rows)

    partitioned = _deduplicate_by_key(docs).repartitionByRange(
        shards or get_task_count(spark), "doc_id"
    )
    locations = map_batches(
        partitioned.sortWithinPartitions("doc_id"),
        write_shard,
        f"doc_id bigint, {_DIGEST_DDL}, {_LOCATION_DDL}",
    )
    locations.write.parquet(f"{path}/keys")
    locations = spark.read.schema(locations.schema).parquet(f"{path}/keys")

    shard_stats = (
        locations.groupBy("shard")
        .agg(F.count("*").alias("keys"), F.sum("n_tokens").alias("ids"))
        .collect()
    )
    shard_sizes = {row.shard: row.ids for row in shard_stats}
    shard_starts = accumulate(
        (
            shard_sizes.get(shard_id, 0)
            for shard_id in range(max(shard_sizes, default=0))
        ),
        initial=0,
    )
    num_parts = max(
        1,
        len(shard_stats),
        math.ceil(sum(row.keys for row in shard_stats) / KEYS_PER_PART),
    )
    store = TokenStore(path, id_type, num_parts, list(shard_starts))
    _write_index(locations, store)
    with publishing(f"{path}/store.json") as file:
        file.write(json.dumps(asdict(store)).encode())
    return store


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep the smallest text per ``doc_id``.

    Checking for duplicates first reads only the keys, and usually avoids a second shuffle of the texts.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


@lru_cache(maxsize=1)
def _build_encoder(
    definition: bytes, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_uncached_words(words: list[str]) -> Iterator[list[int]]:
        # Encoding a few hundred words per call keeps both call overhead and memory use low.
        for chunk_start in range(0, len(words), 256):
            chunk = words[chunk_start : chunk_start + 256]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids, starts = (
                encoding.ids,
                np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1)).tolist(),
            )
            yield from (ids[start:end] for start, end in zip(starts, starts[1:]))

    cache = TokenCache(encode_uncached_words)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        data, text_starts = flatten_bytes(texts)
        is_letter = (data | 0x20) - ord("a") < 26
        is_punctuation = (data == ord(".")) | (data == ord(","))
        is_boundary = (
            (data == ord(" "))
            | (data == ord("\n"))
            | (is_punctuation & np.roll(is_letter, 1))
        )
        return cache.ids(data, is_boundary, text_starts)

    return encode_by_word if by_word else encode_full_texts


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    """Write the index partitions in parallel. Keys are distinct and hash-partitioned, so skew is minimal."""
    spark, path = locations.sparkSession, store.path

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part_id, part_batches in groupby(
            split_batches_by_key(batches, "part"), itemgetter(0)
        ):
            keys = pa.Table.from_batches(
                [batch for _, batch in part_batches]
            ).drop_null()
            hashes, fingerprints = _digest_columns(keys)
            pilots = find_pilots(hashes, fingerprints)
            slot_table = np.zeros(len(keys), _SLOT_DTYPE)
            slots = compute_slots(
                hashes,
                fingerprints,
                pilots[compute_buckets(hashes, len(keys))],
                len(keys),
            )
            for name in _SLOT_DTYPE.names:
                slot_table[name][slots] = keys[name].to_numpy()
            with publishing(_part_path(path, part_id)) as file:
                file.write(
                    np.array(len(keys), _SIZE_DTYPE).tobytes()
                    + pilots.tobytes()
                    + slot_table.tobytes()
                )
            yield {"part": [part_id]}

    # Add a null placeholder row per index partition so that empty partitions are written too.
    placeholders = spark.range(store.index_parts).toDF("part")
    partitioned = locations.drop("doc_id").withColumn(
        "part", F.pmod("key_hash", F.lit(store.index_parts))
    )
    partitioned = (
        partitioned.unionByName(placeholders, allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part")
    )
    map_batches(partitioned, write_parts, "part int").write.format("noop").mode(
        "append"
    ).save()


def _hash_keys(doc_ids: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes per key: one for index placement and one stored as its fingerprint."""
    digest_halves = np.frombuffer(
        b"".join(xxh3_128_digest(str(doc_id).encode()) for doc_id in doc_ids), "<u8"
    )
    return digest_halves[0::2].copy(), digest_halves[1::2].copy()


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        hashes, fingerprints = _hash_keys(batch["doc_id"].to_pylist())
        yield {
            "doc_id": batch["doc_id"],
            "key_hash": hashes.view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
        }


def _digest_columns(keys: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return keys["key_hash"].to_numpy().view(np.uint64), keys[
        "fingerprint"
    ].to_numpy().view(np.uint64)


def _read(
    file: pa.NativeFile, kind: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(kind.itemsize * count), int(byte_offset)), kind, count
    )


def _slots_offset(num_keys: int) -> int:
    return _SIZE_DTYPE.itemsize + PILOT_DTYPE.itemsize * bucket_count(num_keys)


def _shard_path(store_path: str, shard_id: int) -> str:
    return f"{store_path}/shards/{shard_id:07d}.ids"


def _part_path(store_path: str, part_id: int) -> str:
    return f"{store_path}/index/{part_id:07d}.mph"
