"""Documents rewritten for filling in the middle: prefix, suffix and middle change places behind marks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in one block of the index; bytes counted at a time.
BLOCK, SEGMENT = 4096, 4096 * 256
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class CutIndex:
    """Finds where the first so many units of a text end, in code points.

    A unit is a word with the white space before it, or white space at the end
    of the text.  Two Fenwick trees over blocks of fixed length hold the
    units that end in each block, and its code points.  A search descends to the
    block where the unit ends, and looks at no other bytes than that block's.
    """

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, dtype=np.uint8)
        units, points = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
        for at in range(0, len(self.data), SEGMENT):
            ends, begins = self.marks(at, at + SEGMENT)
            blocks = np.arange(0, len(ends), BLOCK)
            units.append(np.add.reduceat(ends, blocks, dtype=np.int64))
            points.append(np.add.reduceat(begins, blocks, dtype=np.int64))
        units, points = np.cumsum(np.concatenate(units)), np.cumsum(np.concatenate(points))
        self.units, self.points = int(units[-1]), int(points[-1])
        node = np.arange(len(units))
        before = node - (node & -node)
        self.unit_tree, self.point_tree = (units - units[before]).tolist(), (points - points[before]).tolist()

    def marks(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """For each byte from start to end: whether a unit ends there, and whether a code point begins."""
        data = self.data[start : end + 1]
        space = SPACE[data]
        if end >= len(self.data):
            ends = np.append(~space[:-1] & space[1:], True)
        else:
            ends, data = ~space[:-1] & space[1:], data[:-1]
        return ends, (data & 0xC0) != 0x80

    def cut(self, units: int) -> int:
        """Code points before the end of the first so many units."""
        if not units:
            return 0
        block, points, last = 0, 0, len(self.unit_tree) - 1
        step = 1 << last.bit_length()
        while step := step >> 1:
            if block + step <= last and self.unit_tree[block + step] < units:
                block += step
                units -= self.unit_tree[block]
                points += self.point_tree[block]
        ends, begins = self.marks(block * BLOCK, (block + 1) * BLOCK)
        return points + int(begins[: np.flatnonzero(ends)[units - 1] + 1].sum())


def infilled(documents: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text", into: str = "infilled") -> DataFrame:
    """The documents with a column into: units, form, prefix_chars, middle_chars and the rewritten text.

    Of all documents, percent are cut at two random ends of units; the others are
    plain.  Of those cut, suffix_first_percent have form spm (suffix, prefix,
    middle) and the others psm (prefix, suffix, middle).  Every part follows its
    mark.  Plain documents keep their text, and have no prefix_chars and middle_chars.

    Seed and key decide everything, so reruns and rows that repeat a key with
    the same text agree; null keys count as empty ones.  Null and empty texts
    give the empty text, plain with 0 units.  Texts that hold a mark stay plain,
    so that every text can be restored.  A column named like the new one is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("units long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for content, a, b in zip(texts, one, other):
            index = CutIndex(content or b"")
            a, b = sorted((a % (index.units + 1), b % (index.units + 1)))
            rows.append((index.units, index.cut(a), index.cut(b)))
        return pd.DataFrame(rows, columns=["units", "first", "second"], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    is_plain = (whole == "") | F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE)) | (drawn[2] % 100 >= percent)
    form = F.when(is_plain, "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second, is_cut = F.col(f"`{into}`.first"), F.col(f"`{into}`.second"), F.col(f"`{into}`.form") != "plain"
    prefix = F.concat(F.lit(PREFIX), F.substr(whole, F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substr(whole, (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substr(whole, (second + 1).cast("int")))
    rewritten = F.when(~is_cut, whole).when(F.col(f"`{into}`.form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    cut = documents.withColumn(into, cuts(F.col(text).cast("binary"), drawn[0], drawn[1])).withColumn(into, F.col(f"`{into}`").withField("form", form))
    return cut.withColumn(into, F.struct(
        F.col(f"`{into}`.units").alias("units"), F.col(f"`{into}`.form").alias("form"), F.when(is_cut, first).alias("prefix_chars"),
        F.when(is_cut, second - first).alias("middle_chars"), rewritten.alias("text"),
    ))


def restored(text: Column, form: Column) -> Column:
    """The original text of a rewritten one."""
    part = F.split(text, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text)
    )
