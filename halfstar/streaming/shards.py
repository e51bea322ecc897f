"""Sharded state for NumPy kernels: each state store entry holds the records of many keys.

Spark calls Python once for each entry that a batch touches, and a call costs as much as processing
a thousand rows. Hashing keys into shards bounds the number of calls regardless of batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState

from halfstar.operators.blocks import register_module_by_value

register_module_by_value(__name__)

# Changing this breaks existing checkpoints, because keys would hash to different shards.
N_SHARDS = 2**10

SHARD_SCHEMA = "records BINARY"


def group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("shard", pmod(xxhash64(*keys), lit(N_SHARDS))).groupBy("shard")


def read_state_records(state: GroupState, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(state.get[0] if state.exists else b"", kind)


def append_chunk(
    records: np.ndarray, tags: np.ndarray, chunk: pd.DataFrame, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Append a chunk's rows to `records` and pad the parallel `tags` array with `fill_value`."""
    new_records = np.empty(len(chunk), records.dtype)
    for name in records.dtype.names:
        new_records[name] = chunk[name].to_numpy()
    return np.concatenate([records, new_records]), np.concatenate(
        [tags, np.full(len(new_records), fill_value)]
    )


def find_run_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted columns."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], is_boundary]))
