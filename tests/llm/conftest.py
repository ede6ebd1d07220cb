import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, n_words string"


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, repeated rows, nulls, empty and very long texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 6)))
    text = lambda n: "".join(word() + draw.choice([" "] * 9 + ["\n", " \t", " é "]) for _ in range(n))
    passage, first = text(40), text(120)
    texts = [first, first, first + " end", text(30) + passage, passage + text(25), text(3) + passage + text(60), text(4), "a b c d", "a b c d", "",
             None, "  \n\n ", "same same same same same same same", text(20_000), "x" * 200_000, text(200), passage, text(50) + "\n" + first]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "extra", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, first, "s1", None, "y"), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
