"""State functions of the streaming jobs, for one key and micro-batch at a time.

Rows of a key arrive in chunks and unsorted. Where the result allows it, a chunk is
answered and forgotten before the next one, so a key with very many rows needs no
more memory than others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Shipped by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEEN_STATE = "ranges binary"


def _with_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Disjoint sorted ranges (first, last) with more offsets in them; neighbours become one range."""
    both = np.concatenate([ranges, np.repeat(offsets[:, None], 2, axis=1)])
    both = both[np.argsort(both[:, 0])]
    apart = both[1:, 0] > both[:-1, 1] + 1
    return np.stack([both[np.append(True, apart), 0], both[np.append(apart, True), 1]], axis=1)


def unseen(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The records of a stretch of a log partition that did not arrive before.

    Offsets seen are kept as ranges, so the state grows with the gaps between them and
    not with the records.
    """
    ranges = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for chunk in chunks:
        offsets = chunk["offset"].to_numpy(dtype=np.int64)
        below = np.searchsorted(ranges[:, 0], offsets, side="right")
        last = np.concatenate([[-1], ranges[:, 1]])[below]
        new = ((below == 0) | (offsets > last)) & ~chunk["offset"].duplicated().to_numpy()
        if new.any():
            ranges = _with_offsets(ranges, offsets[new])
            yield chunk[new]
    state.update((ranges.tobytes(),))


VOTE_STATE = "colour string, ts long, partition int, offset long"
VOTE_DELTAS = "colour string, delta int"


def _later(frame: pd.DataFrame, cols: list[str], last: tuple) -> np.ndarray:
    """Rows whose ``cols`` come after ``last`` in lexicographic order."""
    greater = np.zeros(len(frame), dtype=bool)
    equal = np.ones(len(frame), dtype=bool)
    for c, v in zip(cols, last):
        values = frame[c].to_numpy()
        greater |= equal & (values > v)
        equal &= values == v
    return greater


def apply_votes(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """A user's accepted votes → the change from the colour before the batch to the one after it.

    Colours that the user only passed through give a change of 0, so that they are known.
    """
    order = ["ts", "partition", "offset"]
    before, start = (state.get[0], tuple(state.get[1:])) if state.exists else (None, None)
    current, last, colours = before, start, set()
    for votes in chunks:
        votes = votes if start is None else votes[_later(votes, order, start)]
        if len(votes):
            colours.update(votes["colour"])
            end = votes.sort_values(order).iloc[-1]
            if last is None or tuple(end[order]) > last:
                current, last = end["colour"], tuple(int(end[c]) for c in order)
    if not colours:
        return
    state.update((current, *last))
    deltas = {c: 0 for c in colours} | ({before: -1, current: 1} if before != current else {})
    deltas.pop(None, None)
    yield pd.DataFrame({"colour": list(deltas), "delta": np.array(list(deltas.values()), dtype="int32")})


#: Groups of users, each with one state row: Python is called for a group and not for every user.
USER_GROUPS = 1024
USERS_STATE = "users binary"


def apply_votes_of_many(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Like :func:`apply_votes` for a group of users at once, whose column is ``user``.

    The state holds the last vote of each user of the group.
    """
    before = pa.ipc.open_stream(state.get[0]).read_all().to_pandas() if state.exists else None
    latest, colours = before, set()
    for votes in chunks:
        colours.update(votes["colour"])
        votes = votes[["user", "colour", "ts", "partition", "offset"]]
        both = votes if latest is None else pd.concat([latest, votes])
        latest = both.sort_values(["ts", "partition", "offset"]).drop_duplicates("user", keep="last")
    if not colours:
        return
    table = pa.Table.from_pandas(latest, preserve_index=False)
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema) as stream:
        stream.write_table(table)
    state.update((packed.getvalue().to_pybytes(),))
    joined = latest["colour"].value_counts()
    left = joined[:0] if before is None else before["colour"].value_counts()
    deltas = joined.sub(left, fill_value=0).reindex(sorted(colours | set(joined.index) | set(left.index)), fill_value=0)
    yield pd.DataFrame({"colour": list(deltas.index), "delta": deltas.to_numpy().astype("int32")})
