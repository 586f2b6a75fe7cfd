import tracemalloc

import numpy as np

from slotwise.llm import census
from slotwise.llm.arrays import mix64

RECORD_DTYPE = np.dtype(
    [("route", "u4"), ("key", "u8"), ("owner", "i8"), ("place", "i8")]
)
RECORDS_PER_BATCH = 50_000


def test_fingerprint_extraction_buffers_one_chunk_at_a_time():
    def extract(batch):
        keys = mix64(np.arange(RECORDS_PER_BATCH) + batch * RECORDS_PER_BATCH)
        yield census.make_records(
            RECORD_DTYPE, route=keys, key=keys, owner=batch, place=0
        )

    aggregation = census.FingerprintAggregation(
        RECORD_DTYPE,
        RECORD_DTYPE,
        extract,
        lambda records: (records, records[:0]),
        None,
        None,
        "",
    )
    batches = range(3 * census.RECORDS_AT_ONCE // RECORDS_PER_BATCH)
    list(
        census._extract_fingerprints(aggregation, census._RecordPacker(12), batches[:1])
    )
    tracemalloc.start()
    try:
        packed_batches = census._extract_fingerprints(
            aggregation, census._RecordPacker(12), batches
        )
        n_packed = sum(
            sum(packed_batch["n_records"].to_pylist())
            for packed_batch in packed_batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_packed == 3 * census.RECORDS_AT_ONCE
    assert peak_bytes < 2.5 * census.RECORDS_AT_ONCE * RECORD_DTYPE.itemsize
