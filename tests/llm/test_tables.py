import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from shoplytics.llm.tables import releasing


def own_megabytes():
    return int(re.search(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_freed_memory_goes_back_after_a_task():
    last = []

    def run(batches):
        for batch in batches:
            arrays = [np.ones(12_000) for _ in range(3_000)]
            # One array that stays keeps the freed ones before it in the process.
            last.append(arrays[-1])
            del arrays
            held.append(own_megabytes())
            yield batch

    held = [own_megabytes()]
    batch = pa.record_batch({"n": [1]})
    assert list(releasing(run)(iter([batch]))) == [batch]
    assert held[1] > held[0] + 200
    assert own_megabytes() < held[0] + 50
