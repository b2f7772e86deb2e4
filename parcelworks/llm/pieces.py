"""SentencePiece encoding and decoding through a table of distinct marked words.

No piece of a whitespace-splitting model runs across a word marker, so a word
with its leading marker is segmented the same way wherever it stands. Each task
segments every distinct marked word once and joins the ids of a text back by
position; decoding joins the words' decoded texts the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelworks.llm.words import WordNumbers, from_text, slices

MARKER = "▁"
#: What a word in the table takes besides its own text and the decoded one.
ENTRY_BYTES = 250
_MARKED = re.compile(" *[^ ]+| +")


class PieceTable:
    """Ids and decoded text of every distinct marked word met so far.

    A table whose words take ``max_bytes``, each counted with its entry, starts
    anew before the next texts, which bounds its memory and changes no result.
    """

    def __init__(self, model: bytes, max_bytes: int = 48 << 20):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.max_bytes = max_bytes
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("pieces of this model run across word markers")
        self._clear()

    def _clear(self) -> None:
        self.words = WordNumbers()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.decoded: list[str] = []
        self.held = 0

    def _segment(self) -> None:
        """Segments the words that are new to the table."""
        fresh, self.words.fresh = self.words.fresh, []
        if fresh:
            self.held += sum(map(len, fresh)) * 2 + ENTRY_BYTES * len(fresh)
            ids = self.processor.encode(fresh, num_threads=1)
            if "" in fresh:  # a marker that ends the text
                ids[fresh.index("")] = [self.processor.piece_to_id(MARKER)]
            self.decoded += self.processor.decode(ids, num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())])

    @staticmethod
    def marked_words(text: str) -> list[str]:
        """``text`` cut before each run of markers, without the marker that the encoder adds itself."""
        text = text.replace(MARKER, " ")
        words = text.split(" ")
        return words if text and "" not in words else [w[1:] for w in _MARKED.findall(f" {text}")] if text else []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids, the offsets of each text in them, and the decoded texts."""
        if self.held > self.max_bytes:
            self._clear()
        words = [self.marked_words(t or "") for t in texts]
        at = self.words.numbers([w for ws in words for w in ws])
        self._segment()
        sizes = (self.starts[1:] - self.starts[:-1])[at]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + sizes, sizes)
        upto = np.cumsum([0, *map(len, words)])
        decoded, numbers = self.decoded, at.tolist()
        return (
            self.ids[places],
            np.concatenate([[0], ends])[upto],
            [" ".join([decoded[i] for i in numbers[a:b]]) for a, b in zip(upto, upto[1:], strict=False)],
        )


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", slice_bytes: int = 1 << 20) -> DataFrame:
    """Per row: its id, the ``ids`` of its whole text, and the text ``decoded`` from them.

    Ids and decoded texts equal those of the sentencepiece library with
    neither begin nor end ids. A null or empty text has no ids and decodes to
    an empty text. Repeated rows and null ids are kept as they are; all other
    columns are left out. ``model_path`` is read once, by the driver.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        table = PieceTable(model.value)
        for batch in slices(batches, "text", slice_bytes):
            ids, offsets, decoded = table.encode(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    found = from_text(F.col("text"), encode, "ids array<int>, decoded string")
    return rows.select("doc_id", found.alias("found")).select("doc_id", "found.ids", "found.decoded")
