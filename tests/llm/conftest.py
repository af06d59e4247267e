import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "ro", "mi", "tel", "su", "ven", "dor", "pa", "lin", "esh"]


def prose(seed: int, n: int) -> str:
    """``n`` invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented documents with near copies, shared passages and odd cases."""
    base, passage = prose(1, 120).split(), prose(2, 60)
    rows = {k: prose(100 + k, 30 + 7 * k) for k in range(20)}
    rows |= {20: " ".join(base), 21: " ".join(base), 22: " ".join(base[:110] + ["Other"] + base[111:]),
             23: "  ".join(base).upper(), 24: " ".join(base[:60]),
             30: f"{prose(3, 25)} {passage} {prose(4, 9)}", 31: f"{prose(5, 4)}\n{passage}",
             40: None, 41: "", 42: " \t\n ", 43: "one two", 44: "One  two", 45: "\x00   \x1c\u0085 é😀 <|endoftext|> 12",
             46: prose(6, 30_000), 47: "x" * 5_000, 48: "a b " * 400}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents as a table with a column that clashes with results, and nulls."""
    rows = [(k, t, None if k % 7 == 0 else "aa", None, None, "mine") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA + ", kept string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
