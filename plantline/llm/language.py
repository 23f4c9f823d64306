"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent letter sequences (one to
three UTF-8 bytes of lower-cased text, with one space between words). A document
gets the language whose profile is nearest to its own list: the sum, over the
document's sequences, of how many places each stands from its place in the
profile; a sequence that the profile lacks counts as the whole length.
Sequences are counted in 2^16 hash slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes

PROFILE_LENGTH = 400

# ASCII letters and all bytes of other characters stay; the rest separates words.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def sequence_codes(text: str | None) -> np.ndarray:
    """Hash slots of all letter sequences of a text, in any order; none if it has no letter."""
    lower = (text or "").lower()
    raw = b" ".join(lower.encode().translate(_LETTERS).split())
    if not raw or not (raw[:1].isalpha() or any(map(str.isalpha, lower))):
        return np.empty(0, np.uint16)
    one = np.frombuffer(b" " + raw + b" ", np.uint8).astype(np.uint16)
    two = one[:-1] * np.uint16(0x6A4D) + one[1:] * np.uint16(0x0101)
    three = two[:-1] * np.uint16(0x2F35) + one[2:] * np.uint16(0x4D1B) + np.uint16(77)
    return np.concatenate([one[one != 32], two, three])


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots and how often each occurs."""
    codes = np.sort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes, prepend=codes[0] ^ np.uint16(1))) if len(codes) else np.empty(0, np.int64)
    return codes[first], np.diff(first, append=len(codes))


def language_profiles(
    docs: DataFrame, length: int = PROFILE_LENGTH, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, np.ndarray]:
    """Each language's ``length`` most frequent slots, counted over all of ``docs``.

    Rows without a language or letters add nothing. Only the profiles come to
    the driver: ``length`` numbers for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in by_bytes(batches):
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                slots, counts = counted(sequence_codes(text))
                if lang not in totals:
                    totals[lang] = np.zeros(1 << 16, np.int64)
                totals[lang][slots] += counts
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(total[slots])], ["lang", "slot", "n"]
            )

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = rows.mapInArrow(run, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot"))
    top = counts.withColumn("place", place).where(F.col("place") <= length)
    profiles: dict[str, list] = {}
    for row in top.collect():
        profiles.setdefault(row.lang, []).append((row.place, row.slot))
    return {lang: np.array([slot for _, slot in sorted(found)]) for lang, found in sorted(profiles.items())}


def identify_language(
    docs: DataFrame,
    profiles: Mapping[str, np.ndarray],
    length: int = PROFILE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Nearest profile of every whole text.

    One row per input row: ``doc_id``, ``lang_pred`` and ``score`` (1: same
    ranks as the profile, 0: nothing in common). Texts that are null or have no
    letter get ``und`` and 0, as does everything if there are no profiles. Of
    equally near languages the first by name is taken. Other columns are ignored.
    """
    names = list(profiles)
    # Slots that a profile lacks are as far out of place as can be.
    places = np.full((max(1, len(names)), 1 << 16), 2 * length, np.int32)
    for row, name in zip(places, names):
        row[profiles[name]] = np.arange(len(profiles[name]))
    sent = docs.sparkSession.sparkContext.broadcast(places)  # 256 KB a language

    def nearest(text: str | None) -> tuple[str, float]:
        slots, counts = counted(sequence_codes(text))
        if not len(slots) or not names:
            return "und", 0.0
        top = slots[np.argsort(-counts, kind="stable")[:length]]
        apart = np.minimum(np.abs(sent.value[:, top] - np.arange(len(top))), length).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1 - float(apart[best]) / (length * len(top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches):
            langs, scores = zip(*map(nearest, part.column("text").to_pylist()))
            columns = [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
