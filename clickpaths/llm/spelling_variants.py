"""Spelling variants: words that differ by one letter, and the usual form of each.

Comparing all words with each other is out of the question, and so are all one-letter
changes over a full alphabet. So letters are first replaced by a few symbols. All
one-symbol changes of such a reduced word are few; they are looked up among the
reduced words, and what is found is confirmed on the real letters.

Reduced words and their changes are never spelled out. Each is a 64-bit code that
follows from sums over the word, so a very long word takes no more than a few numbers
for each of its letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import arrow_schema, written
from clickpaths.llm.words import BASE, U64, Powers, mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SYMBOLS = 8
POWERS = Powers(BASE)
# Words counted in a task before they are passed on.
MOST_COUNTED = 200_000
FLUSH_CODES = 200_000


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`word` and `n`: how often each run of letters occurs, A-Z in lower case. Every
    task adds up its own words before they are shuffled."""
    schema = "word string, n bigint"
    out = arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lower = [word.translate(LOWER) for word in words]
            return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(list(words.values()), pa.int64())], schema=out)

        for batch in batches:
            for text in batch.column(0):
                words.update(LETTERS.findall(text.as_py()))
                if len(words) > MOST_COUNTED:
                    yield counted()
                    words.clear()
        yield counted()

    texts = docs.where(F.col(text_column).isNotNull()).select(text_column)
    return texts.mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))


def reduce_letters(word: str) -> np.ndarray:
    """The word with each letter replaced by one of a few symbols, numbered from 1."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mix(letters) % U64(SYMBOLS) + U64(1)


def code(symbols: np.ndarray) -> int:
    """The code of a reduced word: its symbols times powers of a number, added up."""
    return int((symbols * POWERS.upto(len(symbols))).sum())


def changed_codes(symbols: np.ndarray) -> np.ndarray:
    """The codes of a reduced word and of all that differ from it by one symbol
    deleted, replaced or inserted."""
    size = len(symbols)
    powers = POWERS.upto(size + 1)
    before = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers[:size], out=before[1:])
    after = before[-1] - before
    base, every = U64(BASE), np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    back = U64(pow(BASE, -1, 2**64))
    deleted = before[:-1] + after[1:] * back
    replaced = before[:-1] + after[1:] + every * powers[:size]
    inserted = before + after * base + every * powers
    return np.unique(np.concatenate([before[-1:], deleted, replaced.ravel(), inserted.ravel()]))


def with_codes(words: DataFrame, changed: bool) -> DataFrame:
    """`id` and `code` of each word: of the reduced word, or a row for each changed one."""
    schema = "id bigint, code bigint"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, codes, size = [], [], 0
            for row, word in enumerate(batch.column(1)):
                symbols = reduce_letters(word.as_py())
                codes.append(changed_codes(symbols) if changed else np.array([code(symbols)], np.uint64))
                rows.append(row)
                size += len(codes[-1])
                if size >= FLUSH_CODES or row == batch.num_rows - 1:
                    ids = batch.column(0).take(pa.array(np.repeat(rows, [len(c) for c in codes])))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(codes).view(np.int64))], schema=out)
                    rows, codes, size = [], [], 0

    return words.select("id", "word").mapInArrow(run, schema)


def differ_by_one(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other.
    Halving finds where they part, so long words are compared in large pieces."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) > len(a) + 1:
        return False
    same, end = 0, len(a)
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `near` and `near_n` for each two words that differ by exactly one
    inserted, deleted or replaced letter, in both directions. Takes distinct words with
    an `id` each; the words themselves are only fetched for pairs with matching codes."""
    pairs = with_codes(words, True).join(with_codes(words, False).withColumnRenamed("id", "near_id"), "code").where("id <> near_id")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.select("id", "near_id").join(words, "id").join(near, "near_id").select("word", "n", "near", "near_n")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(map(differ_by_one, batch.column(0).to_pylist(), batch.column(2).to_pylist()), pa.bool_()))

    return found.mapInArrow(confirm, found.schema)


def last_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root` for every word with a form: where its forms lead to. Each round
    doubles the steps taken; forms grow ever more frequent, so they never go round."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5,
                    text_column: str = "text") -> DataFrame:
    """One row per word of at least `least_letters` letters that occurs at least
    `least_count` times: `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `n_near` counts the words that differ by one letter. The most frequent of them is
    the word's `form` if it is at least `times` as frequent; of equally frequent ones
    the first in code-point order is taken. `root` is where the forms lead to, or the
    word itself. Words are runs of Latin letters with A-Z in lower case. A null text has
    none, repeated rows count again, and without words the result is empty. Only the
    text column is read."""
    counted = count_words(docs, text_column).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    words = written(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    forms = written(near.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"),
                                F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    roots = last_forms(forms.where("form is not null"))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
