"""Small synthetic text corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung ein ich keit ü ge ver ß zu pf ä".split(),
    "fr": "eau ou é è ment ai eux que ç oi ê elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "two words",
    "12 34 ... !!!",
    "no\u00a0break\u2003 em\u3000 wide\u0085 next\u2028 line\x1c end\x00nul",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301 日本語 テキスト 🎵🎵 it's  we'll\n \n  x ",
    "a <|endoftext|> b\n\n <|endoftext|>\n<|startoftext|>c",
    "x" * 5000,
]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "carried cleaned count fingerprint first group host identity kept key mask matches n_words "
    "number prediction row scores section text_hash toxic votes"
).split()


def prose(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text of pseudo-words with punctuation and line breaks."""
    rng = Random(f"{seed} {lang}")
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        for _ in range(num_words)
    ).strip()


def make_documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return add_conflicting_columns(df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Build rows with regular and edge-case texts (one over 1 MB), null ids, and duplicate ids and rows."""
    regular_rows = [(100 + n, prose(n)) for n in range(30)]
    id_edge_cases = [
        regular_rows[0],
        (101, prose(99)),
        (None, prose(98)),
        (None, None),
        (-7, prose(97)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *regular_rows,
        *id_edge_cases,
        (1 << 40, prose(96, 200_000)),
    ]


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    """Sort rows in token stream order: by id with nulls first, then by UTF-8 text bytes."""
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
