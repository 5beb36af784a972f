"""Which of a few ids are in a large table, without joining the table.

The index is a Bloom filter of the table's ids in blocks of 256 bits.  It takes about two
bytes an id and is itself a table, so it is built, extended and asked by ordinary joins and
aggregates.  It never misses a stored id.  Only ids that it takes for stored, a few in a
thousand too many, are then looked up in the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.session import materialize
from creatorlens.sources.sinks import finished, read_once, write_once

BITS_PER_ID = 16
_HASHES, _WORDS = 6, 4
_MASKS = [f"m{i}" for i in range(_WORDS)]


def _marked(ids: DataFrame, key: list[str], blocks: int) -> DataFrame:
    """``ids`` with the block of each and the bits that it sets there."""
    draw = F.xxhash64(F.lit("bits"), *key)
    places = [F.shiftrightunsigned(draw, 8 * i).bitwiseAND(F.lit(255)).cast("int") for i in range(_HASHES)]

    def mask(word: int):
        bits = [F.when(F.shiftright(p, 6) == word, F.call_function("shiftleft", F.lit(1).cast("long"), p.bitwiseAND(F.lit(63))))
                .otherwise(F.lit(0).cast("long")) for p in places]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return ids.select(*key, F.pmod(F.xxhash64(*key), F.lit(blocks)).alias("block"), *(mask(i).alias(m) for i, m in enumerate(_MASKS)))


def _merged(marks: DataFrame) -> DataFrame:
    return marks.groupBy("block").agg(*(F.bit_or(m).alias(m) for m in _MASKS))


class IdIndex:
    """The index of a table, stored in ``folder``.

    ``table`` returns the current table.  The index is built when it is first asked, with
    room for twice as many ids; beyond that it only gets less selective."""

    def __init__(self, table: Callable[[], DataFrame], key: list[str], folder: str):
        self.table, self.key, self.folder = table, key, folder
        self._marks, self._blocks = None, 0

    def _built(self) -> DataFrame:
        """The filter of the ids there were at the beginning."""
        if self._marks is None:
            ids, path = self.table().select(*self.key), os.path.join(self.folder, "first")
            stored = read_once(ids.sparkSession, path)
            if stored is None:
                blocks = max(64, 2 * ids.count() * BITS_PER_ID // (64 * _WORDS))
                # One row without bits, so that the number of blocks is stored for an empty table too.
                empty = ids.sparkSession.range(1).select(*(F.lit(0).cast("long").alias(c) for c in ("block", *_MASKS)))
                marks = _merged(_marked(ids, self.key, blocks).select("block", *_MASKS).union(empty))
                stored = write_once(marks.withColumn("blocks", F.lit(blocks)), path)
            self._marks, self._blocks = stored.drop("blocks"), stored.first()["blocks"]
        return self._marks

    def add(self, ids: DataFrame) -> None:
        """Enter ids that are about to be appended to the table.  Repeats do no harm, and
        neither do ids whose append then fails."""
        self._built()
        _merged(_marked(ids, self.key, self._blocks)).write.mode("append").parquet(os.path.join(self.folder, "added"))

    def possible(self, ids: DataFrame) -> DataFrame:
        """The distinct ids that may be in the table."""
        marks, added = self._built(), os.path.join(self.folder, "added")
        if finished(marks.sparkSession, added):
            marks = marks.union(marks.sparkSession.read.schema(marks.schema).parquet(added))
        asked = _marked(ids.select(*self.key).distinct(), self.key, self._blocks)
        held = _merged(marks.join(asked.select("block").distinct(), "block", "left_semi"))
        held = held.select("block", *(F.col(m).alias(f"held_{m}") for m in _MASKS))
        fits = reduce(lambda a, b: a & b, (F.col(f"held_{m}").bitwiseAND(F.col(m)) == F.col(m) for m in _MASKS))
        return asked.join(held, "block").where(fits).select(*self.key)

    def stored(self, ids: DataFrame) -> DataFrame:
        """The distinct ids that are in the table.  Without possible hits the table is not read."""
        possible = materialize(self.possible(ids), "possible_ids")
        if not possible.take(1):
            return possible
        return self.table().select(*self.key).join(possible, self.key, "left_semi").distinct()
