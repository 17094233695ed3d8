"""Remove repeated byte strings, found by prefix-free parsing.

Rolling-hash triggers cut all texts into phrases that overlap by the length of a
window. The distinct phrases are the dictionary; a text is a sequence of
dictionary entries. Strings inside a phrase that occurred before are repeated
without another look, so highly repetitive text costs one comparison per phrase.
Entries that share a trigger but differ are compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame

from keyflow.llm.hashing import SPACED, Block
from keyflow.llm.repeats import Repeats, covered, repeated_windows

WINDOW_BYTES = 100
TRIGGER_BYTES = 32


def _bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return SPACED.value[block.data], block.offsets


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Each row of ``docs`` (``row``, ``doc_id``, ``text``) without the strings that occurred earlier.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (byte ranges removed) and ``kept``
    (the other bytes). A string is ``window`` bytes or more; earlier is a smaller
    id, or an earlier start in the same text. Null is an empty text.
    """
    rule = Repeats(window, min(TRIGGER_BYTES, window), _bytes, lambda block, _: block.data, within_text=True)
    schema = (f"row {docs.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, "
              "spans array<struct<start: long, end: long>>, kept binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, found, kept = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                own = (text.as_py() or "").encode()
                spans = covered(batch.column(2), row, len(own), window)
                bounds = [0, *spans.ravel().tolist(), len(own)]
                counts.append(len(own))
                removed.append(int((spans[:, 1] - spans[:, 0]).sum()))
                found.append([{"start": a, "end": b} for a, b in spans.tolist()])
                kept.append(b"".join(own[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["row", "n_bytes", "n_removed", "spans", "kept"])

    return repeated_windows(docs, rule).mapInArrow(cut, schema)
