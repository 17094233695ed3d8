"""Remove long passages of words that an earlier document already has.

Documents are factored against the documents before them, in the manner of
relative Lempel-Ziv parsing: the earliest occurrences of all phrases form the
reference, kept in blocks by hash; runs of windows found there grow greedily into
factors, and a factor of at least ``WINDOW_WORDS`` words is a duplicate span. A
passage may begin in one reference block and end in another, so windows that
cross the boundaries of matched phrases are looked up on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.hashing import SPACED, Block, words
from keyflow.llm.repeats import Repeats, covered, repeated_windows

WINDOW_WORDS = 50
SEED_WORDS = 16


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found = words(block, SPACED)
    return found.hashes, found.rows


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each row of ``docs`` (``row``, ``doc_id``, ``text``) without the passages of earlier documents.

    Adds ``n_words``, ``n_removed``, ``factors`` (word ranges removed) and
    ``kept`` (the other words, joined by one space). A passage is ``window``
    words or more that also occur in a document with a smaller id. Null and
    empty texts have no words.
    """
    rule = Repeats(window, min(SEED_WORDS, window), _words, lambda block, hashes: hashes.view(np.uint8), within_text=False)
    schema = (f"row {docs.schema['row'].dataType.simpleString()}, n_words long, n_removed long, "
              "factors array<struct<start: long, end: long>>, kept string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, factors, kept = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                own = (text.as_py() or "").encode().split()
                spans = covered(batch.column(2), row, len(own), window)
                counts.append(len(own))
                removed.append(int((spans[:, 1] - spans[:, 0]).sum()))
                factors.append([{"start": a, "end": b} for a, b in spans.tolist()])
                for a, b in spans[::-1].tolist():
                    del own[a:b]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                names=["row", "n_words", "n_removed", "factors", "kept"])

    return repeated_windows(docs, rule).mapInArrow(cut, schema)
