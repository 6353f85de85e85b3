import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts (ids from 0) or (id, text) pairs, all made up for the tests."""
    def make(texts, first=0):
        rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make
