import random

import pytest

from reelstat.llm.jobs import share_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session", autouse=True)
def workers(spark):
    share_package(spark)


@pytest.fixture(scope="session")
def texts():
    """Invented texts: prose of made-up words, exact and near copies, shared lines, and odd ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgéü", k=rng.randint(1, 6))) for _ in range(300)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(n))

    out = [prose(rng.choice([3, 20, 60, 200])) for _ in range(60)]
    for base in list(out[:25]):
        parts = base.split(" ")
        for _ in range(rng.randint(1, 4)):
            changed = list(parts)
            for _ in range(rng.randint(0, max(1, len(parts) // 12))):
                changed[rng.randrange(len(parts))] = rng.choice(words)
            out.append(" ".join(changed))
    shared = "  This Line is Everywhere\t"
    out = [t + ("\n" + shared if i % 4 == 0 else "") for i, t in enumerate(out)]
    out += [None, "", " \n\t ", "one", "ONE ", "123 456", "-- !!", prose(20000), "x" * 50000, "\n\n", "a b c d e", "a b c d E\n"]
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i * 3, t, "en", f"s{i % 5}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
