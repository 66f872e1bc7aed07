import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; ids count from 0."""
    def make(texts, sources=None):
        rows = [(k, t, "en", (sources or ["web"] * len(texts))[k], len(t) if t is not None else None)
                for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_COLUMNS)
    return make
