"""Groups rare spellings of a word with the common spelling next to them.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found without comparing all pairs. A word is cut into two
disjoint chunks, its halves. One edit touches only one of them, so the other one
still stands in the near word, at most one place away. Each word therefore sends
its two chunks, and also its own grams of the sizes and at the places at which
chunks of near words can stand: from the front for a first half, from the end for a
second half, as the difference in length fixes the shift. Words meet in a join on
chunk and gram, and each meeting is verified.

A word's form is its near word with the most occurrences, if it has ``MARGIN``
times as many. Forms lead from word to word, and their last one is the root. Counts
grow by ``MARGIN`` at each step, so chains are short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

MIN_LENGTH = 6
MIN_COUNT = 5
MARGIN = 5
PIECE = 1 << 20  # characters of one text handled at once
HELD = 300_000  # words a task holds before it sends their counts on

_RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, none of which ends inside a word."""
    first = 0
    while len(text) - first > size:
        edge = _OTHER.search(text, first + size)
        last = edge.start() if edge else len(text)
        yield text[first:last]
        first = last
    yield text[first:]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over all documents, for words long and common enough.

    A word is a longest run of Latin letters, A-Z in lower case. Null texts have no words.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for whole in batch.column(0):
                for piece in pieces(whole.as_py() or ""):
                    # Lower-casing bytes leaves all letters but A-Z alone.
                    counts.update(_RUN.findall(piece.encode().lower().decode()))
                if len(counts) > HELD:
                    yield rows()
        yield rows()

    found = docs.select(text).mapInArrow(partial, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each word with each near word (``near``, ``near_n``), in both directions and once each."""
    def part(size: Column, first: bool) -> Column:
        """Chunk of a word of length ``size`` in this word, at its place from the front or from the end."""
        half = F.floor(size / 2).cast("int")
        return F.substring("word", F.lit(1), half) if first else F.substring("word", half - size, size - half)

    length = F.length("word")
    chunks = words.select("word", F.explode(F.array(*[
        F.struct(length.alias("size"), F.lit(first).alias("first"), part(length, first).alias("chunk")) for first in (True, False)
    ])).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*[
        F.struct((length + shift).alias("size"), F.lit(first).alias("first"), part(length + shift, first).alias("chunk"))
        for shift in (-1, 0, 1) for first in (True, False)
    ])).alias("key"))
    half = F.floor(F.length("word") / 2).cast("int")
    # Where both halves stand, the pair counts with the first.
    once = F.col("key.first") | (F.substring("word", F.lit(1), half) != F.substring("near", F.lit(1), half))
    met = chunks.join(grams, "key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    return met.select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every word that has a form, by following forms to the last.

    Each round doubles the steps taken, and the rounds end when no root has a form.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", "root", "next"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """For each word of a table of ``word`` and ``n``: its ``form``, ``root``, near words and the form's count.

    ``words`` has each word once. Among near words with equal counts, the first in
    code-point order is the form. A word without near words is its own root, and an
    empty table gives an empty result.
    """
    words = checkpointed(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.order") >= MARGIN * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.order")).alias("form_n"),
    ))
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
