"""Compressed shuffle for records that far outnumber the documents.

As Spark rows, a record per word or per suffix would take several times the space of the corpus.
Instead, each task serialises the NumPy records for a bucket into one compressed packet, and Spark
shuffles the packets.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.arrays import (
    Batches,
    map_batches,
    mix64,
    concat_ranges,
    find_run_bounds,
)
from vitalake.llm.documents import DOCUMENT_KEY, get_shuffle_partitions
from vitalake.llm.words import chunk_batches
from vitalake.operators.lookup import lookup_join

_PACKET_SCHEMA = "bucket int, records int, packet binary"

# A send buffer is flushed at either limit. The record count is capped because sorting allocates
# several index arrays regardless of record size.
_BUFFER_BYTES = 24 * 1024 * 1024
_BUFFER_RECORDS = 400_000

# With more buckets than this, the shuffle runs in multiple stages to keep packets large.
FAN_OUT = 1024

_KEY_RECORD_DTYPE = np.dtype([("key", "i8"), ("holder", "i8"), ("salt", "u4")])
_KEYS_PER_BUCKET = 1_000_000
_MAX_UNSALTED_HOLDERS = 8
_SHARED_KEYS_SCHEMA = "key long, holder long, leader long, holders long"


def shuffle_records(
    rows: DataFrame,
    mapper: Callable[[Batches], Iterable[np.ndarray]],
    record: np.dtype,
    partitioner: Callable[[np.ndarray], np.ndarray],
    num_buckets: int,
    reducer: Callable[[np.ndarray], Iterable[Sequence]],
    schema: str,
    combiner: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Map rows to records with `mapper` and shuffle them to the buckets chosen by `partitioner`.

    `combiner` is first applied to every send buffer. `reducer` receives all records of a bucket at
    once, so the caller must ensure that buckets are balanced and `num_buckets` is large enough.
    `reducer` yields lists of columns in `schema` order.
    """

    def write_packets(batches: Batches, read: Callable, stride: int) -> Iterator[list]:
        for records in map(combiner, _coalesce_arrays(read(batches))):
            yield _serialize_packets(records, partitioner(records) // stride * stride)

    def reduce_partition(batches: Batches) -> Iterable[Sequence]:
        records = np.concatenate(
            [np.empty(0, record), *_deserialize_packets(batches, record)]
        )
        return reducer(records) if len(records) else ()

    stride = 1
    while stride * FAN_OUT < num_buckets:
        stride *= FAN_OUT
    packets = map_batches(
        rows, partial(write_packets, read=mapper, stride=stride), _PACKET_SCHEMA
    )
    while stride > 1:
        partition_id = F.expr(
            f"bucket + pmod(hash(packet), least({stride}, {num_buckets} - bucket))"
        )
        stride //= FAN_OUT
        shuffled = packets.repartitionById(
            num_buckets, partition_id
        ).sortWithinPartitions(F.xxhash64("packet"))
        rebucket = partial(
            write_packets,
            read=partial(_deserialize_packets, record=record),
            stride=stride,
        )
        packets = map_batches(shuffled, rebucket, _PACKET_SCHEMA)
    return map_batches(
        packets.repartitionById(num_buckets, "bucket"), reduce_partition, schema
    )


def find_shared_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    expected_keys: int,
    with_first: bool = True,
) -> DataFrame:
    """Return the (`key`, `holder`) pairs of keys with multiple holders. Pairs may be duplicated.

    `extract_keys` returns the keys in a batch of texts and a holder id for each. If `with_first` is
    false, each key's smallest holder is excluded. A send buffer routes only a key's few smallest
    holders to the key's bucket. The rest are already known to share the key and are salted to
    avoid skew from hot keys. See `with_leaders` for the `leader` and `holders` columns.
    """
    num_buckets = max(
        get_shuffle_partitions(rows.sparkSession), -(-expected_keys // _KEYS_PER_BUCKET)
    )

    def build_records(chunk: pa.RecordBatch) -> np.ndarray:
        keys, holders = extract_keys(chunk)
        records = np.zeros(len(keys), _KEY_RECORD_DTYPE)
        records["key"], records["holder"] = keys.view(np.int64), holders
        return records

    def map_to_records(batches: Batches) -> Iterator[np.ndarray]:
        return map(build_records, chunk_batches(batches))

    def assign_buckets(records: np.ndarray) -> np.ndarray:
        return mix64(records["key"] + records["salt"]) % num_buckets

    def reduce_bucket(records: np.ndarray) -> Iterator[list]:
        salted = records[records["salt"] != 0]
        placeholder = np.zeros(len(salted), np.int64)
        yield [salted["key"].copy(), salted["holder"].copy(), placeholder, placeholder]

        _, grouped, rank = _rank_holders(records[records["salt"] == 0])
        counts = np.diff(find_run_bounds(grouped["key"]))
        num_holders = np.repeat(counts, counts)
        leaders = np.repeat(grouped["holder"][rank == 0], counts)
        mask = num_holders > 1 if with_first else rank > 0
        yield [
            column[mask]
            for column in (grouped["key"], grouped["holder"], leaders, num_holders)
        ]

    # Salting depends on row order, so sort to keep task retries deterministic.
    sorted_rows = rows.sortWithinPartitions(*DOCUMENT_KEY)
    return shuffle_records(
        sorted_rows,
        map_to_records,
        _KEY_RECORD_DTYPE,
        assign_buckets,
        num_buckets,
        reduce_bucket,
        _SHARED_KEYS_SCHEMA,
        _salt_hot_keys,
    )


def with_leaders(shared_keys: DataFrame) -> DataFrame:
    """Fill in `leader` and `holders` on the salted rows of materialised `find_shared_keys` output.

    `leader` is the key's smallest holder. `holders` is the number of holders that reached the key's
    bucket, which orders keys from rare to frequent.
    """
    hot_keys = shared_keys.filter(
        f"holder = leader AND holders >= {_MAX_UNSALTED_HOLDERS}"
    )
    leader_lookup = hot_keys.selectExpr(
        "key", "leader AS home_leader", "holders AS home_holders"
    )
    return lookup_join(shared_keys, leader_lookup, ["key"], "left").selectExpr(
        "key",
        "holder",
        "coalesce(home_leader, leader) AS leader",
        "coalesce(home_holders, holders) AS holders",
    )


def _salt_hot_keys(records: np.ndarray) -> np.ndarray:
    is_salted = records["salt"] != 0
    singletons, grouped, rank = _rank_holders(records[~is_salted])
    grouped["salt"] = np.where(
        rank < _MAX_UNSALTED_HOLDERS, 0, mix64(grouped["holder"]) >> 32 | 1
    )
    return np.concatenate([singletons, grouped, records[is_salted]])


def _rank_holders(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique-key records, the deduplicated remainder, and its holder ranks per key."""
    order = np.argsort(records["key"])
    counts = np.diff(find_run_bounds(records["key"][order]))
    is_repeated = np.zeros(len(records), bool)
    is_repeated[order[np.repeat(counts > 1, counts)]] = True
    grouped = records[is_repeated]
    grouped = grouped.take(np.lexsort([grouped["holder"], grouped["key"]]))
    grouped = grouped.take(find_run_bounds(grouped["key"], grouped["holder"])[:-1])
    return (
        records[~is_repeated],
        grouped,
        concat_ranges(0, np.diff(find_run_bounds(grouped["key"]))),
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks that fill a send buffer."""
    buffer, num_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        num_bytes += array.nbytes
        if num_bytes >= min(_BUFFER_BYTES, _BUFFER_RECORDS * array.itemsize):
            chunk = np.concatenate(buffer)
            buffer = []
            num_bytes = 0
            yield chunk
    if num_bytes:
        yield np.concatenate(buffer)


def _serialize_packets(records: np.ndarray, bucket_ids: np.ndarray) -> list:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    bounds = find_run_bounds(bucket_ids[order])
    codec = pa.Codec("zstd", compression_level=1)
    groups = (records.take(order[start:stop]) for start, stop in pairwise(bounds))
    packets = [
        b"".join(codec.compress(plane) for plane in _split_byte_planes(group))
        for group in groups
    ]
    return [
        bucket_ids[order[bounds[:-1]]],
        np.diff(bounds),
        pa.array(packets, pa.binary()),
    ]


def _split_byte_planes(records: np.ndarray) -> Iterator[bytes]:
    """Yield each field's bytes in byte-plane order, which groups zero bytes for compression."""
    for name in records.dtype.names:
        values = np.ascontiguousarray(records[name])
        yield values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _deserialize_packets(batches: Batches, record: np.dtype) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for count, packet in zip(batch["records"].to_pylist(), batch["packet"]):
            raw = codec.decompress(packet.as_buffer(), count * record.itemsize)
            records = np.empty(count, record)
            for name, (field, offset) in record.fields.items():
                plane = np.frombuffer(
                    raw, np.uint8, count * field.itemsize, count * offset
                )
                values = (
                    plane.reshape(field.base.itemsize, -1).T.ravel().view(field.base)
                )
                records[name] = values.reshape(count, *field.shape)
            yield records
