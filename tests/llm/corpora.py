"""Small test corpora. All words, texts and sources are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabmeter.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ka lo mi nu pe sa ri to ke la mo".split(),
    "bb": "sch berg ung ein ver lich keit ach pf tz über".split(),
    "cc": "до ми ра ство ный ска пере ция жи ло".split(),
}

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row group bucket draw rank count key host path evidence blank quality kept score lang_pred fingerprint root "
    "component_id decided start end length ids piece offset sequence_id address cell node vector item_id"
).split()


def generate_text(words: int, seed: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language where short words are the most frequent."""
    rng = random.Random(f"{lang}{seed}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in generated_words
    ).capitalize()


LONG_TEXT = generate_text(60_000, seed=99)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\n",
    "1234 ... !!!",
    "ÄRGER İ ß Σ e\u0301 \u00a0x\u2028y\u0085z \x00\x1f 😀 漢字",
    "<|endoftext|> it's  \n\n  they'll 'tis",
    "echo " * 500,
    "x" * 3000,
    LONG_TEXT,
]

# Edge-case texts, plus null and boundary IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *((1000 + index, text, "aa", "odd") for index, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(40, 901), "aa", "odd"),
    (None, generate_text(40, 902), None, None),
    (-(2**63), generate_text(40, 903), "aa", None),
    (2**63 - 1, generate_text(40, 904), None, "odd"),
    *[(2000, generate_text(40, 905), "aa", "odd")] * 2,
    (2001, generate_text(40, 906), "aa", "odd"),
    (2001, generate_text(40, 907), "aa", "odd"),
]


def make_clean_documents(count: int, words: int = 80) -> list[tuple]:
    """Generate clean documents in three languages, skewed so that one source has at least half of them."""
    languages = list(SYLLABLES)
    return [
        (
            doc_id,
            generate_text(words, doc_id, languages[doc_id % 3]),
            languages[doc_id % 3],
            f"site{doc_id % 2 * doc_id % 5}",
        )
        for doc_id in range(count)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to check that operators handle name collisions and special characters in column names."""
    extra_columns = [
        name for name in (*CLASHING_COLUMNS, "odd.`name`") if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a document DataFrame from (doc_id, text, ...) tuples and add the clashing columns."""
    return with_clashing_columns(
        create_local_dataframe(
            spark, ((*row, None, None)[:4] for row in rows), DOCUMENT_SCHEMA
        )
    )


def to_sorted_tuples(
    rows: DataFrame | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=repr)
