"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (of one to four bytes,
blended) present in both, over the geometric mean of their own numbers. A
Nyström approximation on landmark texts turns it into few features, on which
one kernel ridge regression per language separates it from the rest. As scores
are linear in the kernel values, and these in n-gram presence, the fitted model
is one weight per n-gram and language, and a block of texts is scored by one
matrix product of presence and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.storage import even_sample
from parcelworks.llm.words import from_text, utf8

#: N-grams are hashed to so many features.
FEATURES = 1 << 15
LONGEST = 4
#: Bytes of a text read at a time, and texts scored at a time.
PIECE, BLOCK = 1 << 20, 256

UNDETERMINED = "und"

# Letters keep their case-folded byte, bytes above ASCII are kept, all others count as a blank.
_SYMBOLS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], np.uint32)
_MULTIPLIER = np.uint32(0x9E3779B1)


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which n-grams each text holds: one row of ``FEATURES`` flags per text."""
    flags = np.zeros((len(bounds) - 1, FEATURES), bool)
    for row, first, last in zip(flags, bounds, bounds[1:], strict=False):
        for at in range(first, last, PIECE):  # pieces overlap by an n-gram less one byte
            symbols = _SYMBOLS[data[at : min(last, at + PIECE + LONGEST - 1)]]
            grams = symbols
            for n in range(1, min(LONGEST, len(symbols)) + 1):
                if n > 1:
                    grams = (grams[:-1] * np.uint32(257)) ^ symbols[n - 1 :]
                row[((grams + np.uint32(n)) * _MULTIPLIER) >> np.uint32(17)] = True
    return flags


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of every n-gram for each."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, flags: np.ndarray) -> np.ndarray:
        """One value per text and language; about 1 for its own and 0 for others."""
        held = flags.astype(np.float32)
        return held @ self.weights / np.sqrt(np.maximum(1, held.sum(axis=1, keepdims=True)))


def unit_vectors(packed: np.ndarray) -> np.ndarray:
    """Flags of n-grams, eight to a byte, as one vector of length 1 for each text."""
    held = np.unpackbits(packed, axis=1).astype(np.float32)
    held /= np.sqrt(np.maximum(1, held.sum(axis=1, keepdims=True)))
    return held


def fit(packed: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, on ``landmarks`` of the given texts."""
    names = sorted(set(languages))
    chosen = unit_vectors(packed[np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    large = values > 1e-6 * values[-1]
    whitening = vectors[:, large] / np.sqrt(values[large])
    # In blocks, to save memory: only the packed flags of all texts are held at once.
    kernel = np.concatenate([unit_vectors(packed[at : at + BLOCK]) @ chosen.T for at in range(0, len(packed), BLOCK)])
    features = kernel @ whitening
    targets = np.array([[float(x == name) for name in names] for x in languages])
    # Every language weighs the same, however many texts it has.
    balance = (1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None]
    gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (targets * balance))
    return LanguageModel(names, (chosen.T @ (whitening @ solved)).astype(np.float32))


def learn_languages(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", texts_per_language: int = 400) -> LanguageModel | None:
    """A model of the languages stated in ``docs`` where ``learn_from`` holds; None if there are none.

    It is fitted on at most ``texts_per_language`` whole texts of each
    language, chosen by a hash of their id. A text reaches the driver as its
    n-gram flags, so its length does not matter.
    """
    rows = docs.filter(learn_from).select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), docs[lang_column].alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    chosen = even_sample(rows, ["lang"], "doc_id", texts_per_language)

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                packed = np.packbits(presence(*utf8(part.column("text"))), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())], ["doc_id", "lang", "flags"])

    # The sample has at most texts_per_language rows of a language, so it is small enough to send everywhere.
    sample = rows.join(F.broadcast(chosen), ["doc_id", "lang"])
    kind = sample.schema["doc_id"].dataType.simpleString()
    sample = sample.select("doc_id", "lang", "text").mapInArrow(flagged, f"doc_id {kind}, lang string, flags binary")
    found = sorted((r["doc_id"], r["lang"], bytes(r["flags"])) for r in sample.dropDuplicates(["doc_id", "lang"]).collect())
    if not found:
        return None
    packed = np.frombuffer(b"".join(x[2] for x in found), np.uint8).reshape(len(found), -1)
    return fit(packed, [x[1] for x in found])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``lang_pred`` and a ``score`` from 0 to 1.

    The language is ``und`` with score 0 if the text is null, has no letter,
    or if nothing could be learned. Only the text decides. Equal texts get
    equal results; repeated rows and null ids are kept, other columns left out.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    rows = rows.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    fitted = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        known = fitted.value or LanguageModel([UNDETERMINED], np.zeros((FEATURES, 1), np.float32))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                scores = known.scores(presence(*utf8(batch.slice(at, BLOCK).column("text"))))
                names = np.array(known.languages, object)[scores.argmax(axis=1)]
                best = np.clip(scores.max(axis=1), 0, 1).astype(float)
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best)], ["lang_pred", "score"])

    found = rows.select("doc_id", "lettered", from_text(F.col("text"), predict, "lang_pred string, score double").alias("found"))
    named = F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNDETERMINED)
    return found.select("doc_id", named.alias("lang_pred"), F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"))
