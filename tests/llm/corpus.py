"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from rowtide.workspace import materialize

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc row digest node label pivot score class_id overlap spans secrets blob place rules start length offset ids "
    "partition slice side lines host payload original first owned copied cleaned n _salt"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ra ten su vo ne dil por ché üb an is the".split()


def random_prose(seed: int, words: int) -> str:
    """Generate text with `words` random words, split into sentences and lines."""
    rng = random.Random(seed)
    text = []
    is_sentence_start = True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        text.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(text).rstrip(" ,.\n") + "."


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate random strings of tokenizer edge cases: whitespace, contractions, marks and special tokens."""
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff..,,'<|7²ªµßéÿİΣς\u0301日😀\U0001e4d0",
        *[
            "'s",
            "'LL",
            "the",
            "Word",
            "a",
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "</w>",
        ],
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def count_shingles(text: str | None, shingle_size: int) -> Counter:
    words = words_of(text)
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


LONG_TEXT = random_prose(seed=99, words=170_000)

# Null and empty texts, null and duplicate ids, a duplicate row, unusual characters, and a text longer than a slice.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?!"),
    (9005, "one"),
    (None, random_prose(91, 30)),
    (None, None),
    (9006, random_prose(92, 30)),
    (9006, random_prose(92, 30)),
    (9007, random_prose(93, 30)),
    (9007, random_prose(94, 30)),
    (-9008, "Ünï 日本語のテキスト 😀 é ΟΔΟΣ İ x\x00y  <|endoftext|> it's\r\n"),
    (9009, LONG_TEXT),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, adding `n_chars` and columns that test for name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    return with_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("bigint"))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"my {name}") for name in CLASHING_COLUMNS}
    return materialize(
        df.withColumns(extra_columns | {"dotted.name": create_map(lit("a"), lit(1))})
    )


def collect_texts(docs: DataFrame) -> Counter:
    """Collect the (doc_id, text) pairs of a DataFrame as a multiset."""
    return Counter(map(tuple, docs.select("doc_id", "text").collect()))


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(result.select(*CLASHING_COLUMNS).distinct().collect()) <= {
        tuple(f"my {n}" for n in CLASHING_COLUMNS)
    }
