"""Packing of documents into training sequences of several context sizes."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rigledger.llm.tokens import default_vocabulary, document_encoder

LONGEST = 1024
SHORTEST = 16
STEP_TOKENS = 16 * LONGEST

PIECES = (
    "doc_id {key}, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step long"
)

# A piece of a document: its place among the documents, its first id and its length.
Piece = tuple[int, int, int]


def fill_sequences(lengths: Iterable[int], longest: int = LONGEST, shortest: int = SHORTEST) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of documents of these ``lengths`` once.

    Whole windows of ``longest`` ids are cut off first.  What is left of a
    document goes to the tier of the smallest power of two that holds it.
    Each tier is packed from the longest down: a rest opens a sequence of its
    tier's size, whose gap takes rests of shorter tiers, whole where they fit
    and cut where they don't.  Only the last ids may find no partner; they
    are cut into powers of two down to ``shortest``, and less than that many
    ids stay in one short sequence.
    """
    sequences: list[list[Piece]] = []
    tiers: dict[int, deque[Piece]] = {}
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        sequences += [[(doc, at, longest)] for at in range(0, whole, longest)]
        if n > whole:
            tiers.setdefault(1 << (n - whole - 1).bit_length(), deque()).append((doc, whole, n - whole))
    sizes = sorted((1 << k for k in range(longest.bit_length())), reverse=True)

    def take(most: int) -> Piece | None:
        """The next rest of at most ``most`` ids, else the start of a longer one, from the shortest tier that has any."""
        for size in sizes:
            if size <= most and tiers.get(size):
                return tiers[size].popleft()
        for size in reversed(sizes):
            if tiers.get(size):
                doc, at, n = tiers[size].popleft()
                if n > most:
                    left = n - most
                    tiers.setdefault(1 << (left - 1).bit_length(), deque()).append((doc, at + most, left))
                return doc, at, min(n, most)
        return None

    for size in sizes:
        while tiers.get(size):
            sequence, gap = [tiers[size].popleft()], size
            gap -= sequence[0][2]
            while gap and (piece := take(gap)):
                sequence.append(piece)
                gap -= piece[2]
            sequences += [sequence] if not gap else _powers_of_two(sequence, shortest)
    return sequences


def _powers_of_two(sequence: list[Piece], shortest: int) -> list[list[Piece]]:
    """The pieces of a sequence with a gap, cut into sequences that are full at a smaller size."""
    out, left = [], sum(n for _, _, n in sequence)
    pieces = deque(sequence)
    while left:
        size = 1 << (left.bit_length() - 1) if left >= shortest else left
        part, room = [], size
        while room:
            doc, at, n = pieces.popleft()
            if n > room:
                pieces.appendleft((doc, at + room, n - room))
            part.append((doc, at, min(n, room)))
            room -= part[-1][2]
        out.append(part)
        left -= size
    return out


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, longest: int = LONGEST, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """Pieces of documents packed into sequences of at most ``longest`` token ids (a power of two).

    A document is its ids followed by one end id; a null text is an empty
    one, repeated rows are documents of their own, and an empty table gives no pieces.  Only
    ``doc_id`` and ``text`` are read, so further columns may have any name.
    One row per piece: ``start`` and ``length`` in the document of ``doc_tokens``
    ids, ``ids`` (little-endian unsigned 32-bit), its ``sequence_id`` and
    ``offset`` there, the ``context`` size (the power of two that holds the
    sequence) and the training ``step``: sequences of one context size that
    together have at most ``step_tokens`` ids, so that steps cost the same.

    Every batch of rows is packed where it is read: no shuffle, memory for one
    batch, and at most one sequence per batch with padding.
    """
    path = vocabulary or default_vocabulary()
    key = dict(docs.dtypes)["doc_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(path)
        sequence_id = step = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = batch.column("doc_id")
            ids = [x.tobytes() for x in encoder.documents(batch.column("text").to_pylist())]
            sequences = fill_sequences((len(x) // 4 for x in ids), longest)
            sequences.sort(key=lambda s: -sum(n for _, _, n in s))
            rows, context, used = [], 0, 0
            for sequence in sequences:
                n, offset = sum(n for _, _, n in sequence), 0
                size = 1 << (n - 1).bit_length()
                if size != context or used + size > step_tokens:
                    step, context, used = step + 1, size, 0
                used += size
                for doc, at, length in sequence:
                    cut = ids[doc][4 * at : 4 * (at + length)]
                    rows.append((doc, at, length, cut, len(ids[doc]) // 4, sequence_id, offset, size, step))
                    offset += length
                sequence_id += 1
            for at in range(0, len(rows), 20_000):
                doc, *columns = zip(*rows[at : at + 20_000], strict=True)
                kinds = [pa.int64()] * 2 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
                arrays = [keys.take(pa.array(doc)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES.format(key=key))
