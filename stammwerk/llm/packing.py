"""Packing texts into training sequences of several permitted lengths.

Best fit with variable bins: the longest pieces are placed first, each into the
fullest open sequence that still has room. Where none has, a new sequence opens
in the permitted length whose cost for each token is least for that piece, and
at the end every sequence shrinks to the shortest permitted length that holds
its contents. All lengths are filled together, so a short piece may complete a
long sequence and a long remainder may become a short one.

Pieces are dealt over many independent shards by a hash. A shard holds thousands
of pieces, enough for best fit to leave almost no gaps, and is packed in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Permitted sequence lengths in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Pieces that one shard holds on average.
SHARD_PIECES = 20_000
#: What a sequence costs besides its tokens, in tokens: a long one is worth opening
#: only if it saves enough starts.
START_COST = 64.0


def opened_length(piece: int, waiting: int, lengths: Sequence[int]) -> int:
    """The permitted length to open for ``piece``: the one with the least cost per token.

    What a sequence would hold is foreseen by filling it with the longest
    waiting pieces that fit; bit s of ``waiting`` is set while a piece of size s
    waits. Ties go to the shorter length.
    """
    best, least = 0, float("inf")
    for length in sorted(c for c in lengths if c >= piece):
        room = length - piece
        while fitting := waiting & ((2 << room) - 1):
            room -= fitting.bit_length() - 1
        held = length - room
        cost = (min(c for c in lengths if c >= held) + START_COST) / held
        if cost < least:
            best, least = length, cost
    return best


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes, each from 1 to the longest length.

    Returns for each piece its sequence's number and its offset there, and for
    each sequence its final length. Equal sizes are placed in the order given.
    """
    order = np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable")
    bins, offsets = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    opened: list[int] = []
    used: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with r tokens of room is open
    counts = Counter(int(s) for s in sizes)
    waiting = sum(1 << s for s in counts)
    for piece in order:
        size = int(sizes[piece])
        counts[size] -= 1
        if not counts[size]:
            waiting &= ~(1 << size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            target = len(opened)
            opened.append(opened_length(size, waiting, lengths))
            used.append(0)
        bins[piece], offsets[piece] = target, used[target]
        used[target] += size
        left = opened[target] - used[target]
        if left:
            open_by_room.setdefault(left, []).append(target)
            rooms |= 1 << left
    steps = np.array(sorted(lengths))
    return bins, offsets, steps[np.searchsorted(steps, used)] if used else np.zeros(0, np.int64)


def pack(docs: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Lay every token of every text into sequences of the permitted lengths.

    ``length_col`` holds the number of tokens of each row. A text longer than the
    longest permitted length is cut there; its full pieces are sequences of their
    own and the remainder is packed with the others. Rows that repeat an id are texts of
    their own. Rows with a null, zero or
    negative length have nothing to pack and are left out.

    Returns one row for each piece: ``id_col, piece`` (from 0), ``start`` (its first
    token in the text), ``length, sequence`` (an id), ``capacity`` (the
    sequence's length) and ``position`` (the piece's first token in the sequence).
    """
    longest = max(lengths)
    sized = docs.select(F.col(id_col).alias("id"), F.col(length_col).cast("long").alias("n")).where("n > 0")
    cuts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / longest))
    pieces = sized.select("id", "n", F.explode(cuts).alias("piece"))
    start = F.col("piece") * longest
    pieces = pieces.select("id", "piece", start.alias("start"), F.least(F.col("n") - start, F.lit(longest)).alias("length"))
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, piece long, start long, length long"

    def fill(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat(list(groups) or [pd.DataFrame(columns=["shard", "id", "piece", "start", "length"])])
        for number, rows in shard.groupby("shard"):
            rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True])
            bins, offsets, capacity = best_fit(rows["length"].to_numpy(), lengths)
            names = [f"{number}-{b}" for b in bins]
            yield rows.drop(columns="shard").assign(sequence=names, capacity=capacity[bins], position=offsets)

    # Rows that repeat an id each have sequences of their own.
    again = F.row_number().over(Window.partitionBy("id", "piece").orderBy("length"))
    full = pieces.where(F.col("length") == longest).withColumns(
        {
            "sequence": F.concat_ws("-", F.lit("full"), F.col("id").cast("string"), F.col("piece").cast("string"), again.cast("string")),
            "capacity": F.lit(longest).cast("long"),
            "position": F.lit(0).cast("long"),
        }
    )
    rest = pieces.where(F.col("length") < longest)
    shards = max(1, -(-rest.count() // SHARD_PIECES))
    dealt = rest.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards))).repartition(shards, "shard")
    packed = dealt.select("shard", "id", "piece", "start", "length").mapInPandas(
        fill, f"{columns}, sequence string, capacity long, position long"
    )
    return full.unionByName(packed).withColumnRenamed("id", id_col)
