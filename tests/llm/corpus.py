"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridledger.operators.frames import literal_table
from tests.support import sample_folder

# Column names that the operators use internally.
CLASHING_NAMES = "text_key node root keep key line piece score features count row segment term pos col".split()


def generate_text(
    seed: int, num_words: int, vocab_size: int = 5000, words_per_line: int = 12
) -> str:
    """Generate lines of random synthetic words."""
    rng = random.Random(seed)
    words = [_word(int(vocab_size ** rng.random())) for _ in range(num_words)]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def _word(word_id: int) -> str:
    syllables = "a lo re min tu és kar po nei dra".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "\x00 İSTANBUL ÉCOLE\u00a0K\u212a \U0001f600\u2028x\x1cy"),
    (905, generate_text(905, 30_000)),
    (906, "z" * 50_000),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 40)),
    (None, generate_text(909, 40)),
    (None, None),
    (-(1 << 63), "one"),
    ((1 << 63) - 1, "One"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, plus columns to test name collisions."""
    docs = literal_table(spark, list(rows), "doc_id long, text string").repartition(3)
    return docs.select(
        *(lit(name).alias(name) for name in CLASHING_NAMES), "text", "doc_id"
    )


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        sample_folder(scale) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
