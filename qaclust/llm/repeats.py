"""Find token windows that occur earlier in the corpus, without moving every window.

Each window of `width` tokens chooses an anchor: the run of `anchor` tokens in it with
the least hash, the leftmost if several have it.  Equal windows choose equal anchors,
so only pieces of text around anchors that occur twice have to be compared.  The steps:

1. Consecutive windows with the same anchor form a piece.  Tasks send the hashes of
   anchor and piece, with the piece's place, to the anchor's bucket.  A piece that a task
   has already seen is a repeat and is not sent again as a key, so frequent text
   arrives at most once per batch.
2. Buckets report repeats of whole pieces, and open pieces: the first of each content
   whose anchor also occurs in another content.
3. Open pieces are cut from the text and sent to a `resolve` function by anchor, which
   compares their windows exactly and returns the repeated ones.

Pieces count as equal when two 64-bit hashes agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaclust.llm.scratch import partitions, stored_by
from qaclust.llm.tokens import RunHasher, batch_of

_ANCHOR_BASE, _PIECE_BASE = 0xA0761D6478BD642F, 0xE7037ED1A0B428DB

_SENT = pa.schema([("bucket", pa.int32()), ("payload", pa.binary()), ("rows", pa.int32())])
_SENT_SQL = "bucket int, payload binary, rows int"
_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("anchor", pa.int64())])
_FOUND_SQL = "doc_id long, start int, windows int, anchor long"
_OPEN_SQL = "anchor long, doc_id long, start int, windows int, piece binary"
_OPEN = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("piece", pa.binary())])


def pieces(tokens: np.ndarray, bounds: np.ndarray, width: int, anchor: int) -> dict[str, np.ndarray]:
    """Anchored pieces of the rows whose tokens lie between bounds: row, start, windows, anchor and content hash."""
    grams = RunHasher(tokens, _ANCHOR_BASE).windows(anchor)
    n = len(tokens) - width + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "windows")} | {k: np.zeros(0, np.uint64) for k in ("anchor", "content")}
    # hash and position in one number: the minimum is the leftmost anchor with the least hash
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, covered = width - anchor + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = row[:n] == row[width - 1 :]
    first = np.flatnonzero(whole)
    if not len(first):
        return pieces(tokens[:0], np.zeros(1, np.int64), width, anchor)
    new = np.ones(len(first), bool)
    new[1:] = (place[first[1:]] != place[first[:-1]]) | (first[1:] != first[:-1] + 1)
    start = first[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(first)))
    return {
        "row": row[start],
        "start": start - bounds[row[start]],
        "windows": windows,
        "anchor": grams[place[start]],
        "content": RunHasher(tokens, _PIECE_BASE).runs(start, start + windows + width - 1),
    }


def _packed(*columns: np.ndarray) -> bytes:
    return pa.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), codec="zstd", asbytes=True)


def _unpacked(payload: bytes, rows: int, *kinds: str) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    raw = np.frombuffer(pa.decompress(payload, decompressed_size=rows * sum(sizes), codec="zstd", asbytes=True), np.uint8)
    out, at = [], 0
    for kind, size in zip(kinds, sizes, strict=True):
        out.append(np.ascontiguousarray(raw[at : at + rows * size].reshape(size, rows).T).view(kind).reshape(rows))
        at += rows * size
    return out


_KINDS = ("<u8", "<u8", "<i8", "<i4", "<i4")


def _send(ids: np.ndarray, found: dict[str, np.ndarray], buckets: int, width: int) -> Iterator[pa.RecordBatch]:
    """One batch's pieces, packed by bucket; its own repeats go to buckets past the last, merged into runs."""
    doc = ids[found["row"]]
    order = np.lexsort((found["start"], doc, found["content"], found["anchor"]))
    anchor, content = found["anchor"][order], found["content"][order]
    again = np.zeros(len(order), bool)
    again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
    rows = []
    new = np.sort(order[~again])
    target = (found["anchor"][new] % np.uint64(buckets)).astype(np.int64)
    by = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[by], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        own = new[by[cuts[b] : cuts[b + 1]]]
        columns = (found["anchor"][own], found["content"][own], doc[own], found["start"][own].astype(np.int32), found["windows"][own].astype(np.int32))
        rows.append((int(b), _packed(*columns), len(own)))
    old = order[again]
    if len(old):
        old = old[np.lexsort((found["start"][old], doc[old]))]
        start, end = found["start"][old], found["start"][old] + found["windows"][old]
        new_run = np.ones(len(old), bool)
        new_run[1:] = (doc[old][1:] != doc[old][:-1]) | (start[1:] > end[:-1])
        first = np.flatnonzero(new_run)
        length = end[np.append(first[1:], len(old)) - 1] - start[first]
        home = buckets + int(doc[old[0]]) % buckets
        rows.append((home, _packed(doc[old][first], start[first].astype(np.int32), length.astype(np.int32)), len(first)))
    if rows:
        yield batch_of(dict(zip(_SENT.names, map(list, zip(*rows, strict=True)), strict=True)), _SENT)


def _repeats_of(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def found(table: pa.Table) -> pa.Table:
        sent = [(p.as_py(), n.as_py()) for p, n in zip(table["payload"], table["rows"], strict=True)]
        if table["bucket"][0].as_py() >= buckets:
            doc, start, windows = (np.concatenate(c) for c in zip(*(_unpacked(p, n, "<i8", "<i4", "<i4") for p, n in sent), strict=True))
            return pa.table([doc, start, windows, pa.nulls(len(doc), pa.int64())], schema=_FOUND)
        anchor, content, doc, start, windows = (np.concatenate(c) for c in zip(*(_unpacked(p, n, *_KINDS) for p, n in sent), strict=True))
        order = np.argsort(anchor, kind="stable")
        same = anchor[order][1:] == anchor[order][:-1]
        several = np.zeros(len(order), bool)
        several[1:] |= same
        several[:-1] |= same
        own = order[several]
        own = own[np.lexsort((start[own], doc[own], content[own], anchor[own]))]
        anchor, content, doc, start, windows = (x[own] for x in (anchor, content, doc, start, windows))
        new_anchor, new_content = np.ones(len(own), bool), np.ones(len(own), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_content[1:] = new_anchor[1:] | (content[1:] != content[:-1])
        group = np.cumsum(new_anchor) - 1
        contents = np.bincount(group[new_content], minlength=group[-1] + 1 if len(own) else 0)
        is_open = new_content & (contents[group] > 1) if len(own) else new_content
        keep = ~new_content | is_open
        return pa.table([doc[keep], start[keep], windows[keep], pa.array(anchor[keep].view(np.int64), mask=~is_open[keep])], schema=_FOUND)

    return found


def repeated_spans(
    docs: DataFrame,
    width: int,
    anchor: int,
    tokens_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]],
    resolve: Callable[[pa.Table], Iterator[tuple[int, int, int]]],
    finish: Callable[[bytes, list[tuple[int, int]]], tuple],
    finish_sql: str,
) -> DataFrame:
    """Per document (doc_id, text), what `finish` makes of its text and its repeated token spans.

    tokens_of: (first row, token hashes, row bounds) of blocks of a text column.
    cut: the bytes of pieces of a text, given their token spans.
    resolve: of open pieces with their columns, the repeated spans as (doc_id, first token, end).
    finish: a row for finish_sql, from a text and its repeated spans, which may overlap.
    """
    spark = docs.sparkSession
    buckets = 2 * partitions(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for first, tokens, bounds in tokens_of(batch["text"]):
                part = pieces(tokens, bounds, width, anchor)
                parts.append(part | {"row": part["row"] + first})
            if parts:
                yield from _send(ids, {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}, buckets, width)

    sent = docs.mapInArrow(send, _SENT_SQL)
    found = sent.groupBy("bucket").applyInArrow(_repeats_of(buckets), _FOUND_SQL)
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("found"))

    kinds = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("found", pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int32()), ("anchor", pa.int64())])))])
    names = [c.split()[0] for c in finish_sql.split(", ")]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents without repeats now; the others keep their text."""
        for batch in batches:
            whole = batch["found"].is_null().to_pylist()
            done = [finish(t.encode(), []) if w else None for t, w in zip(batch["text"].to_pylist(), whole, strict=True)]
            text = pa.array([None if w else t for t, w in zip(batch["text"].to_pylist(), whole, strict=True)], pa.string())
            done = pa.array([d and dict(zip(names, d, strict=True)) for d in done], _arrow(finish_sql))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], text, batch["found"].cast(kinds.field("found").type), done], names=["doc_id", "text", "found", "done"])

    joined = docs.join(by_doc, "doc_id", "left")
    settled = stored_by(joined.mapInArrow(settle, f"doc_id long, text string, found array<struct<start:int,windows:int,anchor:long>>, done struct<{', '.join(c.replace(' ', ':') for c in finish_sql.split(', '))}>"), "doc_id")
    held = settled.filter("done is null")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["found"].to_pylist(), strict=True):
                own = [f for f in own if f["anchor"] is not None]
                spans = [(f["start"], f["start"] + f["windows"] + width - 1) for f in own]
                rows += [(f["anchor"], doc, f["start"], f["windows"], piece) for f, piece in zip(own, cut(text.encode(), spans) if own else [], strict=True)]
            if rows:
                yield batch_of(dict(zip(_OPEN.names, map(list, zip(*rows, strict=True)), strict=True)), _OPEN)

    def resolved(table: pa.Table) -> pa.Table:
        rows = list(resolve(table.sort_by([("doc_id", "ascending"), ("start", "ascending")])))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "first", "end"])

    spans = (
        held.select("doc_id", "text", "found").mapInArrow(opened, _OPEN_SQL)
        .withColumn("shard", F.pmod("anchor", F.lit(buckets)))
        .groupBy("shard").applyInArrow(resolved, "doc_id long, first int, end int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    )

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own, more in zip(batch["text"].to_pylist(), batch["found"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                known = [(f["start"], f["start"] + f["windows"] + width - 1) for f in own if f["anchor"] is None]
                out.append(dict(zip(names, finish(text.encode(), known + [(s["first"], s["end"]) for s in more or []]), strict=True)))
            done = pa.array(out, _arrow(finish_sql))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *done.flatten()], names=["doc_id", *names])

    rest = held.select("doc_id", "text", "found").join(spans, "doc_id", "left").mapInArrow(finished, f"doc_id long, {finish_sql}")
    return settled.filter("done is not null").select("doc_id", "done.*").unionByName(rest)


def _arrow(columns: str) -> pa.DataType:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<struct<start:long,length:long>>": pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))}
    return pa.struct([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as maximal runs, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out
