import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, source STRING, component_id STRING, score STRING, n_tokens STRING, _copy INT"


@pytest.fixture(scope="session")
def texts():
    """Ids and texts made up for the tests: copies, near copies, shared
    passages, odd white space, letters of several scripts, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgilmnorstuéß") for _ in range(rng.randint(1, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    shared, base = sentence(80), [word() for _ in range(150)]
    rows = []
    for i in range(60):
        lines = [sentence(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if i % 5 == 0:
            lines.insert(rng.randint(0, len(lines)), shared)
        rows.append("\n".join(lines))
    for i in range(40):  # copies with up to six words replaced
        words = list(base)
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = word()
        rows.append(" ".join(words))
    rows += [rows[3], rows[3].upper(), None, "", " \n\t ", "one", "one two", "é" * 300, "x " * 3000, "  a  b 　"]
    rows.append(" ".join(rows[:40]) * 3)  # much longer than the others
    return [(3 * i + 1, x) for i, x in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with results and helpers."""
    rows = [(i, x, None if i % 11 == 0 else f"s{i % 3}", "c", "s", "n", 1) for i, x in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
