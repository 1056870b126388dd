import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and very long texts, ties, repeated rows, clashing column names."""
    long_text = "A very long text. " * 30_000
    texts = ["Same text here", "same TEXT here", None, "", " \n ", "ÀB same", "Àb same", "àb same", long_text, "x", "x"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(9, "x"), (None, "no id")]
    clashing = "score double, body string, digest string, value bigint, statistics int, node int, low int, tokens int"
    frame = spark.createDataFrame([(*row, *[None] * 8) for row in rows], f"doc_id bigint, text string, {clashing}")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
