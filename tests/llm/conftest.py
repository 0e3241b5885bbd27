"""Small documents with everything that real tables hold now and then."""

import random

import pytest

SCHEMA = "doc_id long, text string, n long, ids string, word string, secrets string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: near and exact copies, shared passages, nulls, empty and very long ones, repeated rows."""
    rng = random.Random(3)
    passage, base = words(rng, 70), words(rng, 200)
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "one  TWO"), (5, "a b\nc d e"), (None, " ".join(base)), (7, " ".join(words(rng, 30_000)))]
    for i in range(10, 60):
        text = words(rng, rng.randint(1, 150))
        if i % 3 == 0:
            text[rng.randint(0, len(text)) :] = passage[rng.randint(0, 15) :]
        if i % 4 == 0:
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = "edited"
        rows.append((i, " ".join(text)))
    rows += [(60, "again " * 300), (61, "again " * 280), rows[20], rows[21]]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
