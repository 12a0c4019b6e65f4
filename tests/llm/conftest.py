import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, keep_id long"


def sentence(seed: int, words: int) -> str:
    """Invented prose; the same seed gives the same words."""
    chooser = random.Random(seed)
    return " ".join("".join(chooser.choices("abdeilmnorst", k=chooser.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def base_text():
    return sentence(1, 200)


@pytest.fixture(scope="session")
def odd_docs(spark, base_text):
    """Invented documents: copies, near copies, nulls, empty and long texts, repeated rows, clashing columns."""
    near = base_text.replace(base_text.split()[50], "changed", 1)
    texts = [base_text, base_text.upper(), near, None, "", "  \n ", "two words", "Two Words", sentence(2, 40_000),
             sentence(3, 120) + "\n" + "order 17 shipped to Anna Smith on friday by the usual carrier",
             sentence(4, 120) + "\n" + "order 993 shipped to Anna Smith on friday by the usual carrier"]
    rows = [(i, text, "en", None, None, "x", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
