"""Reading few texts of a large collection without shuffling all of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, whatever the number of ids.
FILTER_BITS = 1 << 26


def likely_members(texts: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Leave out most rows of ``texts`` whose id is not in ``ids``.

    Every id sets one bit of a filter of fixed size, and a text stays if its own bit is
    set. No text with an id from ``ids`` is lost; a join must tell the few others.
    """
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(FILTER_BITS))
    slots = ids.select(slot.alias("slot")).selectExpr("slot div 64 as word", "shiftleft(1L, int(slot % 64)) as bit")
    words = slots.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1)

    return texts.where(is_set(slot))
