"""Packing examples into training sequences under several limits at once.

A sequence takes at most so many tokens, segments and loss-bearing tokens. The
dot-product heuristic fills one sequence after another: of the examples that
still fit, it takes the one whose needs point most in the direction of what the
sequence has left. Examples whose every token bears loss may be cut, so the gap
that remains is filled by part of another one.

Each task packs the rows it reads, with no shuffle; only its last sequences are
padded. Sequence numbers hold the partition, so a repeated task gives the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import encoder
from ledgerflow.llm.words import small

MAX_TOKENS, MAX_SEGMENTS = 2048, 128
WAITING = 2048  # examples among which the heuristic chooses


@dataclass
class Packer:
    """Places examples of ``(tokens, loss tokens)``; ``cut`` allows splitting those whose every token bears loss."""

    limits: tuple[int, int, int] = (MAX_TOKENS, MAX_SEGMENTS, MAX_TOKENS)
    cut: bool = True
    sequences: int = 0
    names: list = field(default_factory=list)
    starts: list = field(default_factory=list)
    needs: list = field(default_factory=list)

    def add(self, name: int, tokens: int, loss: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Takes an example; yields ``(name, start, length, sequence, offset)`` pieces."""
        most, _, most_loss = self.limits
        start = 0
        if self.cut and loss == tokens:
            size = min(most, most_loss)
            while tokens - start >= size:
                yield name, start, size, self.sequences, 0
                self.sequences += 1
                start += size
            loss = tokens - start
        elif tokens > most or loss > most_loss:
            raise ValueError(f"an example of {tokens} tokens, {loss} with loss, exceeds the limits {self.limits}")
        if tokens > start:
            self.names.append(name)
            self.starts.append(start)
            self.needs.append((tokens - start, 1, loss))
        if len(self.names) >= WAITING:
            yield from self.fill(WAITING // 2)

    def fill(self, keep: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Fills sequences until at most ``keep`` examples wait."""
        limits = np.array(self.limits)
        needs, starts = np.array(self.needs).reshape(-1, 3), np.array(self.starts, np.int64)
        waiting = np.ones(len(needs), bool)
        while waiting.sum() > keep:
            left = limits.copy()
            while left.min() > 0:
                fits = waiting & (needs <= left).all(axis=1)
                if not fits.any():
                    whole_loss = waiting & (needs[:, 0] == needs[:, 2])
                    if not self.cut or not whole_loss.any():
                        break
                    k = int(np.where(whole_loss, needs[:, 0], 0).argmax())
                    size = int(min(left[0], left[2]))
                else:
                    k = int(np.where(fits, (needs / limits) @ (left / limits), -1).argmax())
                    size = int(needs[k, 0])
                yield self.names[k], int(starts[k]), size, self.sequences, int(limits[0] - left[0])
                whole = size == needs[k, 0]
                left = left - (needs[k] if whole else (size, 1, size))
                starts[k] += size
                needs[k] -= (size, 0, needs[k, 2] if whole else size)
                waiting[k] = not whole
            self.sequences += 1
        at = np.flatnonzero(waiting).tolist()
        self.names = [self.names[k] for k in at]
        self.starts, self.needs = starts[at].tolist(), needs[at].tolist()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    limits: tuple[int, int, int] = (MAX_TOKENS, MAX_SEGMENTS, MAX_TOKENS),
    loss_tokens: str | None = None,
    cut: bool = True,
) -> DataFrame:
    """Every document (``doc_id``, ``text``) as pieces placed in sequences.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` closes each document,
    so a null or empty text is one token. ``limits`` are the most tokens, segments
    and loss-bearing tokens of a sequence. Returns ``doc_id``, ``start`` (tokens of
    the document before the piece), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token is
    in one piece, repeated rows included; other columns are ignored.

    ``loss_tokens`` names a column with the number of each document's tokens that
    bear loss, the closing one included (null, or without a column: all). Documents
    of which only a part bears loss are never cut, and none is without ``cut``; one
    that exceeds the limits is then an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, texts, count = Packer(limits, cut), {}, 0
        encode_all, end = encoder(tokenizer).packed_all, np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40

        def placed(pieces: Iterator[tuple[int, int, int, int, int]]) -> Iterator[tuple]:
            for name, start, size, sequence, offset in pieces:
                doc_id, ids, missing = texts[name]
                if missing == size:
                    del texts[name]
                else:
                    texts[name] = doc_id, ids, missing - size
                yield doc_id, start, ids[4 * start : 4 * (start + size)], len(ids) // 4, first + sequence, offset

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        rows: list[tuple] = []
        for batch in small(batches, 1000):
            losses = batch.column("loss").to_pylist() if loss_tokens else [None] * len(batch)
            for doc_id, ids, loss in zip(batch.column("doc_id").to_pylist(), encode_all(batch.column("text").to_pylist()), losses, strict=True):
                ids += end
                size = len(ids) // 4
                texts[count] = doc_id, ids, size
                rows += placed(packer.add(count, size, size if loss is None else min(loss, size)))
                count += 1
                if len(rows) >= WAITING:
                    yield batch_of(rows)
                    rows = []
        rows += placed(packer.fill())
        if rows:
            yield batch_of(rows)

    columns = ["doc_id", "text", *([F.col(loss_tokens).alias("loss")] if loss_tokens else [])]
    return docs.select(*columns).mapInArrow(run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
