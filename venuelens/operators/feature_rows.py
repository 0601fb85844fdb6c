"""Feature rows made by looking up each name of a record once, a batch of records at a time.

A record brings its numbers, one for every fixed feature, and lists of names,
one list for every category or tag column.  Each name is found in the learned
vocabulary by hash, so the work grows with the names that a record has and not
with the size of the vocabulary, and the query plan stays the same however many
names were learned.  A row can be kept sparse or laid out as one dense array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPARSE_TYPE = "struct<places: array<int>, values: array<double>>"


@dataclass(frozen=True)
class FeatureRows:
    """Where every feature stands: the numbers in their order, and the names of each list."""

    size: int
    numbers: tuple[int, ...]
    names: tuple[tuple[tuple[str, ...], tuple[int, ...]], ...]

    def cells(self, records: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Cells other than 0 as (record * size + place), ascending, and their values.

        A name counts as often as the record has it; unknown names are left out.
        """
        numbers, *lists = records.flatten()
        table = numbers.flatten().to_numpy(zero_copy_only=False).reshape(len(records), len(self.numbers))
        record, column = np.nonzero(table)
        cells = [record * self.size + np.array(self.numbers, dtype=np.int64)[column]]
        values = [table[record, column]]
        for found, (names, places) in zip(lists, self.names):
            owner = np.repeat(np.arange(len(records)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
            at = pc.fill_null(pc.index_in(found.flatten(), value_set=pa.array(names, pa.string())), -1).to_numpy()
            known = at >= 0
            cell, times = np.unique(owner[known] * self.size + np.array(places, dtype=np.int64)[at[known]], return_counts=True)
            cells.append(cell)
            values.append(times.astype(np.float64))
        cell, value = np.concatenate(cells), np.concatenate(values)
        order = np.argsort(cell)
        return cell[order], value[order]

    def sparse(self, numbers: Column, lists: Sequence[Column]) -> Column:
        """The places and values of a record's features that are not 0, by ascending place."""

        @F.arrow_udf(SPARSE_TYPE)
        def rows(records: pa.Array) -> pa.Array:
            cell, value = self.cells(records)
            ends = np.searchsorted(cell, np.arange(len(records) + 1) * self.size).astype(np.int32)
            places = pa.ListArray.from_arrays(ends, (cell % max(self.size, 1)).astype(np.int32))
            return pa.StructArray.from_arrays([places, pa.ListArray.from_arrays(ends, value)], names=["places", "values"])

        return rows(F.struct(numbers, *lists))

    def dense(self, numbers: Column, lists: Sequence[Column], lowest: Sequence[float], spans: Sequence[float]) -> Column:
        """All features of a record in one array, each less its ``lowest`` and divided by its span."""

        @F.arrow_udf("array<double>")
        def rows(records: pa.Array) -> pa.Array:
            cell, value = self.cells(records)
            table = np.zeros(len(records) * self.size)
            table[cell] = value
            scaled = (table.reshape(len(records), self.size) - np.array(lowest)) / np.array(spans)
            ends = (np.arange(len(records) + 1) * self.size).astype(np.int32)
            return pa.ListArray.from_arrays(ends, scaled.ravel())

        return rows(F.struct(numbers, *lists))
