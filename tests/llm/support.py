"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñu".split()

# Null, empty, blank, one word, unusual whitespace and scripts, and one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé İ 😀 漢字 ▁x\x00y\x1f z",
    " ".join(f"w{i % 9973}" for i in range(40_000)),
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def create_text_df(
    spark: SparkSession, rows: Iterable[Sequence], id_col: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"{id_col} long, text string")


def numbered(
    spark: SparkSession, texts: Iterable[str | None], id_col: str = "doc_id"
) -> DataFrame:
    return create_text_df(spark, enumerate(texts), id_col)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
