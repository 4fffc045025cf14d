"""Removal of passages that an earlier document already has, by prefix-free parsing.

A rolling hash cuts the text of all documents into phrases: a new one begins
where the smallest hash among the short grams of the current window changes.  So
equal passages are cut alike wherever they stand, and equal windows lie in
phrases with the same trigger, the gram of that smallest hash.  A phrase carries
the bytes that follow it in the parse up to the length of a window, so no window
straddles two phrases.

Equal phrases make one entry of the dictionary, held by the smallest document
that has it.  Entries that share a trigger but differ are sorted suffix by
suffix.  In that order equal windows are neighbours, and all but those of the
smallest document are repeats.

Most phrases of ordinary text have a trigger of their own, so the triggers are
compared first, and only phrases with a shared one are sent to the dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a trigger gram; bytes of text parsed at a time; bytes of text for each bucket and each slice of documents.
GRAM, BLOCK_BYTES, SLICE_BYTES = 16, 4 << 20, 4 << 20
#: Windows that one phrase holds at most.
PHRASE_WINDOWS = 48
#: Rank of documents without an id: after all others.
NO_ID = np.iinfo(np.int64).max

#: What travels between tasks.  check is the CRC-32 of the text; it tells documents with the same id apart.
DOCUMENT = [("doc", "<i8"), ("check", "<u4")]
TRIGGER = np.dtype([*DOCUMENT, ("trigger", "<u8"), ("shared", "?")])
PHRASE = np.dtype([*DOCUMENT, ("trigger", "<u8"), ("start", "<u4"), ("windows", "u1")])
REPEAT = np.dtype([*DOCUMENT, ("start", "<u4"), ("end", "<u4")])
SENT = pa.schema([("to", pa.int32()), ("records", pa.binary()), ("bytes", pa.binary()), ("settled", pa.binary())])
SENT_DDL = "to int, records binary, bytes binary, settled binary"


def pack(records: np.ndarray) -> bytes:
    """Records as one compressed value, column by column."""
    return zstandard.compress(b"".join(np.ascontiguousarray(records[n]).tobytes() for n in records.dtype.names), 1)


def unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The records of all values of a column."""
    parts = [np.empty(0, dtype=dtype)]
    for value in column:
        if value.is_valid:
            raw, at = zstandard.decompress(value.as_py()), 0
            part = np.empty(len(raw) // dtype.itemsize, dtype=dtype)
            for name in dtype.names:
                part[name] = np.frombuffer(raw, dtype=dtype[name], count=len(part), offset=at)
                at += len(part) * dtype[name].itemsize
            parts.append(part)
    return np.concatenate(parts)


def by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each target with the positions that go to it."""
    order = np.argsort(targets, kind="stable")
    edges = np.flatnonzero(np.r_[True, targets[order][1:] != targets[order][:-1], True]) if len(order) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(targets[order[a]]), order[a:b]


def mixed(values: np.ndarray, factor: int) -> np.ndarray:
    """The values times an odd number, with high bits folded into low ones."""
    values = values * np.uint64(factor)
    values ^= values >> np.uint64(32)
    return values


def eights(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each offset on, as one number each."""
    return np.ndarray(len(data) - 7, dtype=f"{order}u8", buffer=data, strides=(1,))


def least_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of that length, the smallest hash of its grams."""
    loads = eights(data)
    least = mixed(mixed(loads[:-8], 0x9E3779B97F4A7C15) + loads[8:], 0xC2B2AE3D27D4EB4F)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (span - width)], least[span - width :]) if span > width else least


def blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """The texts of a table as lists of (doc, check, position, bytes) of bounded size; long texts are split."""
    block, size = [], 0
    for doc, check, text in zip(rows["doc"].to_pylist(), rows["check"].to_pylist(), rows["text"]):
        text = text.as_py()
        for at in range(0, len(text), BLOCK_BYTES):
            block.append((doc, check, at, text[at : at + BLOCK_BYTES + 2 * PHRASE_WINDOWS + 4]))
            size += len(block[-1][3])
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def parse(block: list[tuple[int, int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of a block, the offset of each in the block's bytes, and these bytes."""
    data = np.frombuffer(b"".join(t[3] for t in block) + bytes(length + 16), dtype=np.uint8)
    offsets = np.r_[0, np.cumsum([len(t[3]) for t in block])]
    least = least_grams(data, length)[: offsets[-1]]
    cut = np.r_[True, least[1:] != least[:-1]]
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.r_[starts[1:], offsets[-1]], offsets[text + 1] - length + 1)
    whole = ends > starts
    starts, ends, text = starts[whole], ends[whole], text[whole]
    most = min(PHRASE_WINDOWS, length)
    parts = -(-(ends - starts) // most)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends, text = np.repeat(starts, parts) + part * most, np.repeat(ends, parts), np.repeat(text, parts)
    phrases = np.empty(len(starts), dtype=PHRASE)
    for name, column in (("doc", 0), ("check", 1)):
        phrases[name] = np.array([t[column] for t in block], dtype=PHRASE[name])[text]
    phrases["start"] = starts - offsets[text] + np.array([t[2] for t in block])[text]
    phrases["trigger"] = least[starts] >> np.uint64(16)
    phrases["windows"] = np.minimum(ends - starts, most)
    return phrases, starts, data


def first_of(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each position, the one that comes first in the order among those with an equal key; keys are grouped by the order."""
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][: len(order)]
    first = np.empty(len(order), dtype=np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return first


def known_phrases(phrases: np.ndarray, at: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Whether a smaller document among these phrases has the phrase as a whole.

    A phrase is at most two windows long, so its first and last window tell all of it.
    """
    loads = eights(data)

    def window(at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.uint64)
        for step in [*range(0, length - 8, 8), length - 8]:
            out = mixed(out ^ loads[at + step], 0x9E3779B97F4A7C15)
        return out

    content = mixed(window(at) + phrases["windows"], 0xC2B2AE3D27D4EB4F) ^ window(at + phrases["windows"] - 1)
    first = first_of(np.lexsort((phrases["doc"], content)), content)
    return phrases["doc"] > phrases["doc"][first]


def spread(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from at[i] to at[i] + sizes[i] - 1, for all i in turn."""
    return np.arange(sizes.sum()) + np.repeat(at - (np.cumsum(sizes) - sizes), sizes)


def repeats(phrases: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The bytes that the windows first to last of the phrases cover, joined where they touch."""
    found = np.empty(len(phrases), dtype=REPEAT)
    found["doc"], found["check"] = phrases["doc"], phrases["check"]
    found["start"], found["end"] = phrases["start"] + first, phrases["start"] + last + length
    found = found[np.lexsort((found["start"], found["check"], found["doc"]))]
    if len(found):
        apart = (found["doc"][1:] != found["doc"][:-1]) | (found["check"][1:] != found["check"][:-1]) | (found["start"][1:] > found["end"][:-1])
        edges = np.flatnonzero(np.r_[True, apart])
        ends = np.maximum.reduceat(found["end"], edges)
        found = found[edges]
        found["end"] = ends
    return found


def repeated_windows(phrases: np.ndarray, at: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """What the phrases repeat of smaller documents among them, window by window, found in the order of their suffixes."""
    sizes = phrases["windows"].astype(np.int64)
    suffix, owner = spread(at, sizes), np.repeat(np.arange(len(phrases)), sizes)
    if not len(suffix):
        return np.empty(0, dtype=REPEAT)
    loads, steps = eights(data, ">"), [*range(0, length - 8, 8), length - 8]
    doc = phrases["doc"][owner]
    order = np.lexsort((doc, *(loads[suffix + s] for s in reversed(steps))))
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for s in steps:
        column = loads[suffix[order] + s]
        new[1:] |= column[1:] != column[:-1]
    least = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    hit = np.zeros(len(order), dtype=bool)
    hit[order] = doc[order] > least
    hits = np.flatnonzero(hit)
    window = hits - (np.cumsum(sizes) - sizes)[owner[hits]]
    return repeats(phrases[owner[hits]], window, window, length)


def without_repeats(documents: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document less every byte of a length-byte string that also starts in a document with a smaller key.

    Returns key, n_bytes, removed (array of start and end, the runs taken out, in
    bytes) and kept (binary, the other bytes joined).  Matches overlap freely,
    never cross documents, and are judged on the texts as given.  Documents
    without a key count as larger than all others; those with equal keys, such as
    repeated rows, take nothing from each other.  A null text is empty.

    length must be between 24 and 100 bytes.  Texts meet in buckets by trigger
    and in slices by document.  Both are sized by bytes, so more text makes more of
    them, and a passage that very many documents share is settled block by block
    before it is sent.
    """
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = 1 << max(0, ceil(log2(max(1, total / SLICE_BYTES))))
    buckets = max(1, slices // 4)
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    docs = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc"), F.crc32(content).alias("check"), content.alias("text"))
    docs = docs.withColumn("slice", F.pmod(F.pmod("doc", F.lit(slices)) + F.col("check"), F.lit(slices)).cast("int"))
    slice_of = lambda records: (records["doc"] % slices + records["check"]) % slices

    def send(records: np.ndarray, targets: np.ndarray, column: str, content: Callable | None = None) -> Iterator[dict]:
        for to, at in by_target(targets):
            yield {"to": to, column: pack(records[at])} | ({"bytes": zstandard.compress(content(at), 3)} if content else {})

    def table(rows: Iterator[dict]) -> pa.Table:
        return pa.Table.from_pylist(list(rows), schema=SENT)

    def triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's triggers, to their buckets; of those that documents of the block share, those of the smallest id.

        Several documents can have that id, or none.  Each of them is sent, as a
        smaller one may lie in another block.
        """
        for rows in batches:
            for block in blocks(rows):
                phrases = parse(block, length)[0]
                found = np.zeros(len(phrases), dtype=TRIGGER)
                for name in ("doc", "check", "trigger"):
                    found[name] = phrases[name]
                order = np.lexsort((found["check"], found["doc"], found["trigger"]))
                first = first_of(order, found["trigger"])
                other = found["doc"] != found["doc"][first]
                own = ~other & (first_of(order, found) == np.arange(len(found)))
                found["shared"][first[other]] = True
                yield from table(send(found[own], found["trigger"][own] % buckets, "records")).to_batches()
                yield from table({"to": int(found["trigger"][0] % buckets), "settled": pack(found[other])} for _ in range(bool(other.any()))).to_batches()

    def shared(rows: pa.Table) -> pa.Table:
        """The triggers that several documents have, to the slices of these documents."""
        found, settled = unpack(rows["records"], TRIGGER), unpack(rows["settled"], TRIGGER)
        first = first_of(np.lexsort((found["doc"], found["trigger"])), found["trigger"])
        found["shared"][first[found["shared"] | (found["doc"] != found["doc"][first])]] = True
        found = np.concatenate([found[found["shared"][first]], settled])
        return table(send(found, slice_of(found), "records"))

    def phrases(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The phrases with a shared trigger, to their buckets; those a smaller document of the block has are settled."""
        wanted = np.unique(unpack(known["records"], TRIGGER)["trigger"])
        sent = []
        for block in blocks(texts) if len(wanted) else ():
            found, at, data = parse(block, length)
            use = np.isin(found["trigger"], wanted)
            found, at = found[use], at[use]
            if not len(found):
                continue
            old = known_phrases(found, at, data, length)
            settled = repeats(found[old], 0, found["windows"][old] - 1, length)
            found, at = found[~old], at[~old]
            sizes = found["windows"] + np.int64(length - 1)
            sent += send(found, found["trigger"] % slices, "records", lambda i: data[spread(at[i], sizes[i])].tobytes())
            sent += [{"to": int(found["trigger"][0] % slices), "settled": pack(settled)}] if len(settled) else []
        return table(sent)

    def resolve(rows: pa.Table) -> pa.Table:
        """What the phrases of a bucket repeat, to the slices of their documents."""
        found, settled = unpack(rows["records"], PHRASE), unpack(rows["settled"], REPEAT)
        data = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in rows["bytes"] if x.is_valid) + bytes(8), dtype=np.uint8)
        sizes = found["windows"] + np.int64(length - 1)
        at = np.cumsum(sizes) - sizes
        if len(found):
            old = known_phrases(found, at, data, length)
            whole = repeats(found[old], 0, found["windows"][old] - 1, length)
            found, at = found[~old], at[~old]
            first = first_of(np.lexsort((found["doc"], found["trigger"])), found["trigger"])
            mixed_up = np.isin(found["trigger"], found["trigger"][found["doc"] != found["doc"][first]])
            settled = np.concatenate([settled, whole, repeated_windows(found[mixed_up], at[mixed_up], data, length)])
        return table(send(settled, slice_of(settled), "settled"))

    def cut(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The documents of a slice without what they repeat."""
        found = repeats_by_document(unpack(known["settled"], REPEAT))
        out = []
        for doc, check, text in zip(texts["doc"].to_pylist(), texts["check"].to_pylist(), texts["text"]):
            text, runs, kept, at = text.as_py(), found.get((doc, check), []), [], 0
            for start, end in runs:
                kept.append(text[at:start])
                at = end
            out.append({key: None if doc == NO_ID else doc, "n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in runs], "kept": b"".join([*kept, text[at:]])})
        run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.Table.from_pylist(out, schema=pa.schema([(key, pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())]))

    asked = docs.select("doc", "check", "text").mapInArrow(triggers, SENT_DDL).groupBy("to").applyInArrow(shared, SENT_DDL)
    sliced = docs.groupBy("slice")
    found = sliced.cogroup(asked.groupBy("to")).applyInArrow(phrases, SENT_DDL).groupBy("to").applyInArrow(resolve, SENT_DDL)
    return sliced.cogroup(found.groupBy("to")).applyInArrow(cut, f"{key} long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeats_by_document(found: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """The runs of each document in order, joined where they overlap or touch."""
    runs: dict[tuple[int, int], list] = {}
    for doc, check, start, end in np.sort(found, order=["doc", "check", "start"]).tolist():
        own = runs.setdefault((doc, check), [])
        if own and start <= own[-1][1]:
            own[-1] = (own[-1][0], max(end, own[-1][1]))
        else:
            own.append((start, end))
    return runs
