"""Small document tables for tests. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names used by the operators themselves, for testing name collisions.
CLASHING_NAMES = """
    id row rows label fingerprint component_id prediction score lang_pred held_out counts found candidates sections
    gram occurrences word block ids carried sums row_id kept path value start end n_tokens document part turns replies
""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st wh ing".split(),
    "de": "sch ein ung keit ber ach ü ö ä ß pf tz zu ge lich ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ль при щи".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words from a language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12345 !?",
    "a",
    "It's  two\r\n\r\nLINES\u00a0with\x1c\x85\u2028odd\x00space  ",
    "\ufeffİstanbul ΟΔΟΣ 日本語のテキスト 👩\u200d👩\u200d👧 e\u0301 <|endoftext|>",
    "same line\nsame line\n \n \nsame line\r\n",
    "again " * 40,
    "x" * 50_000,
    "7" * 50_000,
    generate_text(60, 1),
    generate_text(60, 1),
    generate_text(30_000, 2),
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    langs: Sequence[str | None] = ("en",),
    awkward: bool = False,
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, assigning ``langs`` round-robin.

    If ``awkward`` is set, also add a duplicate row, a duplicate ID, rows with nulls, and colliding column names.
    """
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": langs[i % len(langs)],
            "source": "forum",
            "n_chars": len(text or ""),
        }
        for i, text in enumerate(texts)
    ]
    if awkward and rows:
        duplicate = {
            "doc_id": -1,
            "text": generate_text(50, 3),
            "lang": "en",
            "source": "forum",
        }
        rows += [
            duplicate,
            duplicate,
            duplicate | {"text": generate_text(50, 4)},
            {"text": generate_text(50, 5)},
            {},
        ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))
    return (
        df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra"))) if awkward else df
    )
