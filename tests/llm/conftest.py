import os
import random
from pathlib import Path

import pytest

# Workers that tests start must find the package.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages, odd white space, nulls and one long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    base, shared = prose(120), prose(60)
    near = base.split()
    near[60] = "changed"
    texts = [prose(rng.randint(1, 200)) for _ in range(25)]
    texts += [base, base, " ".join(near), f"{prose(40)} {shared} {prose(30)}", f"{shared}\n{prose(50)}", prose(9_000)]
    texts += [None, "", " \t\n", "one", "two words", "A b\x0bC d\x1ce", "x" * 450, "same line\nsame line\n\nsame line", "don't  stop!!! 123 漢字 😀"]
    return [(k * 3, t) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
