import re
from pathlib import Path

import pyarrow as pa

from subtally.llm.memory import map_batches, trim_native_heap
from subtally.llm.spread import materialize


def test_python_workers_receive_long_texts_in_small_arrow_batches(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 400, numPartitions=1).selectExpr(
        "rpad(id, 50000, 'x') AS text"
    )
    batch_stats = materialize(
        texts.mapInArrow(measure_batches, "texts long, size long")
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 400
    assert max(batch.size for batch in batch_stats) < 3 << 20


def test_map_batches_releases_freed_memory_to_os():
    def get_rss_mb() -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    class FakeDataFrame:
        def mapInArrow(self, func, schema):
            return list(func(iter([])))

    def fragment_heap(batches):
        # The retained blocks prevent the allocator from trimming the heap automatically.
        retained_blocks = [b"x" * (50_000 + n) for n in range(2000)][49::50]
        yield get_rss_mb(), retained_blocks

    [(rss_before_trim, retained_blocks)] = map_batches(
        FakeDataFrame(), fragment_heap, ""
    )
    assert len(retained_blocks) == 40 and get_rss_mb() < rss_before_trim - 60


def test_jvm_accepts_trim_native_heap_command(spark):
    assert trim_native_heap(spark)
