"""Packs documents into as few training sequences as possible, by best-fit decreasing.

Documents longer than a sequence are cut into full sequences, of which the first may be shorter.
The pieces are dealt to groups that each fit one task. In a group, the longest piece goes first,
to the sequence with the least room that still holds it. Lower bounds from dual-feasible
functions tell how many sequences a group needs at least. Groups that reach their bound keep
their sequences but the emptiest; other groups give up all sequences with gaps. What is given up
is exchanged between groups and packed again, until the bound of all pieces is reached or
exchange no longer helps.

Null texts are packed as empty documents, which have the end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm import tokens
from ratingsmith.llm.tables import documents, keep

SEQUENCE_TOKENS = 1024
#: Pieces that one task packs at once.
GROUP_PIECES = 100_000
EXCHANGES = 4


def cut_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of every piece."""
    file = tokens.tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.load(file)
        for batch in batches:
            owner, piece, starts, lengths, parts = [], [], [], [], []
            for at, text in enumerate(batch.column("text")):
                ids = next(encoder.encode([text.as_py()]))
                size = len(ids) // tokens.ID_BYTES
                first = size % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                cuts = [0, *range(first, size + 1, SEQUENCE_TOKENS)]
                for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    owner.append(at), piece.append(number), starts.append(start), lengths.append(end - start)
                    parts.append(ids[start * tokens.ID_BYTES : end * tokens.ID_BYTES])
                if len(parts) >= 4096 or at + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                         pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                        ["doc_id", "piece", "start", "length", "ids"])
                    owner, piece, starts, lengths, parts = [], [], [], [], []

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can beat; counts[n] is the number of pieces of length n.

    Each dual-feasible function changes the lengths so that whatever fits a sequence still fits.
    The first kind, for each limit up to half a sequence, drops pieces below the limit and counts
    those that leave less room than it as full. The second rounds lengths to shares of a sequence.
    """
    lengths = np.arange(SEQUENCE_TOKENS + 1)
    best = 0
    for limit in range(SEQUENCE_TOKENS // 2 + 1):
        sizes = np.where(lengths > SEQUENCE_TOKENS - limit, SEQUENCE_TOKENS, np.where(lengths < limit, 0, lengths))
        best = max(best, -(-int(counts @ sizes) // SEQUENCE_TOKENS))
    for shares in range(1, 33):
        parts = lengths * (shares + 1)
        # In units of 1 / (shares * SEQUENCE_TOKENS) of a sequence.
        sizes = np.where(parts % SEQUENCE_TOKENS, parts // SEQUENCE_TOKENS * SEQUENCE_TOKENS, lengths * shares)
        best = max(best, -(-int(counts @ sizes) // (shares * SEQUENCE_TOKENS)))
    return best


def best_fit(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset of each piece, the longest placed first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]
    rooms, made = 0, 0  # bit n of rooms: some sequence has room for n more
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = SEQUENCE_TOKENS, made, made + 1
        sequence[at], offset[at] = chosen, SEQUENCE_TOKENS - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << room - length
    return sequence, offset


def place_pieces(pieces: DataFrame) -> DataFrame:
    """sequence_id and offset for each `piece_id` by its `length`."""
    loose = pieces.select("piece_id", "length")
    sizes = loose.groupBy("length").count().collect()  # a row for each length, so 1,024 at most
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for length, count in sizes:
        counts[length] = count
    bound, number = least_sequences(counts), int(counts.sum())
    settled, made, before = [], 0, None
    for exchange in range(EXCHANGES + 1):
        groups = max(1, -(-number // GROUP_PIECES))
        packed = keep(_pack_groups(loose, groups, exchange), "packed-pieces")
        open_now, closed = packed.agg(
            F.count_if(F.col("open") & (F.col("offset") == 0)), F.count_if(~F.col("open") & (F.col("offset") == 0))).first()
        if before is not None and open_now + closed >= before[1]:
            packed, open_now, closed = before[0], before[1], 0
            settled.append(packed)
            break
        made += closed
        if made + open_now <= bound or groups == 1 or exchange == EXCHANGES:
            settled.append(packed)
            break
        settled.append(packed.filter("NOT open"))
        loose = packed.filter("open")
        before, number = (loose, open_now), loose.count()
    placed = settled[0]
    for more in settled[1:]:
        placed = placed.unionByName(more)
    return placed.select("piece_id", "sequence_id", "offset")


def _pack_groups(loose: DataFrame, groups: int, exchange: int) -> DataFrame:
    """Packs each group of pieces; `open` marks pieces of sequences that it gives up."""

    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit(lengths)
        room = SEQUENCE_TOKENS - np.bincount(sequence, lengths)
        if len(room) == least_sequences(np.bincount(lengths, minlength=SEQUENCE_TOKENS + 1)):
            given_up = (np.arange(len(room)) == room.argmax()) & (room > 0)
        else:
            given_up = room > 0
        first = (exchange << 56) + (key[0].as_py() << 32)
        return pa.table({"piece_id": rows["piece_id"], "length": lengths, "sequence_id": sequence + first,
                         "offset": offset, "open": given_up[sequence]})

    group = F.pmod(F.xxhash64("piece_id", F.lit(exchange)), F.lit(groups)).alias("group")
    return loose.select("piece_id", "length", group).groupBy("group").applyInArrow(
        pack, "piece_id long, length long, sequence_id long, offset long, open boolean")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its ids, its sequence and its place there."""
    pieces = keep(cut_documents(docs, tokenizer).withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pieces.join(place_pieces(pieces), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands, with the checksum of its ids."""
    pieces = cut_documents(documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    pieces = keep(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pieces.join(place_pieces(pieces), "piece_id").drop("piece_id")
