"""Packing documents into sequences of several context lengths with next to no padding.

Every task packs the documents it reads, so nothing is shuffled.  A document
longer than the window fills whole windows first.  What remains is routed to
the shortest context tier that holds it; each tier opens sequences with its
own remainders and fills their gaps from shorter tiers, cutting a piece where
it does not fit.  A task pads one sequence at most.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcat.llm.tokens import word_encoder
from vidcat.llm.workers import give_back_memory

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int, step_group long"
)
COLUMNS = [field.split()[0] for field in PIECES.split(", ")]
ID_BYTES = 4


class _Packer:
    """Packs one task's documents; remainders wait in their tier until they find a sequence.

    A piece is (document, start, its ids, ids of the document); a sequence is a list of pieces.
    """

    def __init__(self, part: int, window: int, shortest: int, step_tokens: int):
        self.tiers = [window]
        while self.tiers[-1] // 2 >= shortest:
            self.tiers.append(self.tiers[-1] // 2)
        self.waiting = {tier: deque() for tier in self.tiers}
        self.tokens_waiting = 0
        self.first_id, self.sequences, self.groups = part << 32, 0, 0
        self.step_tokens = step_tokens
        self.open_groups: dict[int, list[list[tuple]]] = {tier: [] for tier in self.tiers}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        window, total = self.tiers[0], len(ids) // ID_BYTES
        for start in range(0, total - window + 1, window):
            self._close(window, [(doc_id, start, ids[start * ID_BYTES:(start + window) * ID_BYTES], total)])
        if rest := total % window:
            self._wait((doc_id, total - rest, ids[-rest * ID_BYTES:], total))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.waiting[next(t for t in reversed(self.tiers) if t >= length)].append(piece)
        self.tokens_waiting += length

    def pack(self) -> None:
        """Fill sequences of every tier while there is enough to fill the longest."""
        for tier in self.tiers:
            while self.waiting[tier] and self.tokens_waiting >= self.tiers[0]:
                self._fill(tier)

    def finish(self) -> None:
        """Take apart the short sequences whose groups aren't full, and pack all that waits into the longest."""
        self.pack()
        for tier in self.tiers[1:]:
            for sequence in self.open_groups[tier]:
                for piece in sequence:
                    self._wait(piece)
            self.open_groups[tier] = []
        while self.tokens_waiting:
            self._fill(self.tiers[0])
        if self.open_groups[self.tiers[0]]:
            self._write(self.tiers[0])

    def _fill(self, tier: int) -> None:
        pieces, gap = [], tier
        while gap and self.tokens_waiting:
            piece = self._take(tier, gap, bool(pieces))
            pieces.append(piece)
            gap -= len(piece[2]) // ID_BYTES
        self._close(tier, pieces)

    def _take(self, tier: int, gap: int, filling: bool) -> tuple:
        """The next piece for a gap: an own remainder to open, then the longest shorter one that fits."""
        held = [t for t in self.tiers if self.waiting[t]]
        if not filling and self.waiting[tier]:
            source = tier
        else:
            fitting = [t for t in held if t < tier and t <= gap]
            shorter = [t for t in held if t < tier]
            source = fitting[0] if fitting else shorter[-1] if shorter else held[-1]
        doc_id, start, ids, total = self.waiting[source].popleft()
        self.tokens_waiting -= len(ids) // ID_BYTES
        if len(ids) > gap * ID_BYTES:
            self._wait((doc_id, start + gap, ids[gap * ID_BYTES:], total))
            ids = ids[:gap * ID_BYTES]
        return doc_id, start, ids, total

    def _close(self, tier: int, sequence: list[tuple]) -> None:
        group = self.open_groups[tier]
        group.append(sequence)
        if len(group) * tier >= self.step_tokens:
            self._write(tier)

    def _write(self, tier: int) -> None:
        """Number the sequences of a tier's open group and put out their pieces."""
        for sequence in self.open_groups[tier]:
            offset = 0
            for doc_id, start, ids, total in sequence:
                length = len(ids) // ID_BYTES
                self.rows.append((doc_id, start, length, ids, total, self.first_id + self.sequences, offset, tier, self.first_id + self.groups))
                offset += length
            self.sequences += 1
        self.open_groups[tier] = []
        self.groups += 1

    def batches(self, schema: pa.Schema, size: int = 4000) -> Iterator[pa.RecordBatch]:
        rows, self.rows = self.rows, []
        for at in range(0, len(rows), size):
            columns = zip(*rows[at:at + size], strict=True)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 2048, shortest: int = 256, end_id: int = 1,
    step_tokens: int = 16_384, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    A document is the ids of its whole text (a null text is empty) and then
    `end_id`; each id lies in exactly one piece.  `ids` holds a piece's ids as
    little-endian 32-bit integers.  `sequence_length` is `window`, or a half,
    quarter, ... of it down to `shortest` for a full shorter sequence.
    Sequences of one `step_group` have one length and fill a training step of
    `step_tokens` tokens; only the last group of a task can have fewer, and
    it has full windows but for the very last.  Repeated rows are packed as documents of their own,
    and an empty table gives no rows.  Ids of sequences follow from the task's
    number, so `docs` should be read from stored files.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int32()), ("step_group", pa.int64()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = end_id.to_bytes(ID_BYTES, "little")
        packer = _Packer(TaskContext.get().partitionId(), window, shortest, step_tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    packer.add(doc_id, encoder.encode(text or "") + end)
                packer.pack()
                yield from packer.batches(schema)
            give_back_memory()
        packer.finish()
        yield from packer.batches(schema)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(pack, PIECES)
