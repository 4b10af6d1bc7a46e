from __future__ import annotations

import pyarrow as pa

from roamlake.llm import batches
from tests.llm.corpus import documents


def test_slice_size_is_bounded_regardless_of_arrow_batch_config(spark, configure):
    configure({batches.ARROW_BATCH_BYTES_KEY: "1g"})

    def measure_slices(slices):
        for texts in slices:
            yield pa.record_batch({"texts": [len(texts)], "size": [texts.nbytes]})

    rows = [(doc_id, "x" * 100_000) for doc_id in range(100)] + [
        (100, "y" * 5_000_000),
        (101, None),
    ]
    slice_stats = batches.map_texts(
        documents(spark, rows).coalesce(1), measure_slices, "texts long, size long"
    ).collect()
    assert sum(num_texts for num_texts, _ in slice_stats) == len(rows)
    assert all(
        size <= batches.SLICE_BYTES or num_texts == 1 for num_texts, size in slice_stats
    )
    assert spark.conf.get(batches.ARROW_BATCH_BYTES_KEY) == "1g"


def test_full_cache_retains_earliest_keys():
    cache = batches.BoundedCache(len, entries=8)
    keys = ["a" * size for size in range(100)]
    assert [cache[key] for key in keys] == list(range(100))
    assert len(cache) <= 8 and list(cache)[:6] == keys[:6]
