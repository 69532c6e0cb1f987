"""Reading order of regions on pages with columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lienflow.operators.layout import BOX

Box = tuple[int, int, int, int, int]  # x0, y0, x1, y1, region number


def widest_band(boxes: list[Box], axis: int) -> tuple[int, int] | None:
    """The widest strip that no box enters and that has boxes on both sides: its width and where it ends."""
    best, end = None, None
    for box in sorted(boxes, key=lambda b: b[axis]):
        if end is not None and box[axis] > end and (best is None or box[axis] - end > best[0]):
            best = (box[axis] - end, box[axis])
        end = box[axis + 2] if end is None else max(end, box[axis + 2])
    return best


def reading_order(boxes: list[Box]) -> list[int]:
    """Region numbers in reading order, by repeated cuts along the widest band; a vertical band goes before an equal horizontal one."""
    order, waiting = [], [boxes]
    while waiting:
        part = waiting.pop()
        bands = [(band[0], -axis, band[1]) for axis in (0, 1) if (band := widest_band(part, axis))]
        if bands:
            _, axis, end = max(bands)
            waiting += [[b for b in part if b[-axis] >= end], [b for b in part if b[-axis] < end]]
        else:
            order += [b[4] for b in sorted(part, key=lambda b: (b[1], b[0], b[4]))]
    return order


def _numbers_in_order(pages: pa.Array) -> pa.Array:
    """For each page's list of regions their numbers in reading order."""
    regions, ends = pages.flatten(), np.cumsum(pc.list_value_length(pages).to_numpy(zero_copy_only=False))
    boxes = np.stack([regions.field(c).to_numpy(zero_copy_only=False) for c in BOX], axis=1)
    order = []
    for begin, end in zip([0, *ends], ends):
        order += reading_order([(*box, at) for at, box in enumerate(boxes[begin:end].tolist(), len(order))])
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), regions.field("region_idx").take(pa.array(order, pa.int64())))


def column_reading_order(regions: DataFrame, page: list[str]) -> DataFrame:
    """``reading_pos`` from 1 for every region (``page`` columns, region_idx, x0, y0, x1, y1) within its page.

    Each page is one row with a list of its regions, so that Python gets many pages at once.
    """
    # Equal boxes keep the order of their region numbers, those without a number last.
    region = F.struct(F.col("region_idx").isNull().alias("unnumbered"), "region_idx", *BOX)
    pages = regions.groupBy(*page).agg(F.sort_array(F.collect_list(region)).alias("regions"))
    in_order = F.arrow_udf(_numbers_in_order, T.ArrayType(regions.schema["region_idx"].dataType))
    numbered = pages.select(*page, F.posexplode(in_order("regions")).alias("place", "region_idx"))
    return numbered.select(*page, "region_idx", (F.col("place") + 1).alias("reading_pos"))
