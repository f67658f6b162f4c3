import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from {id: text} or [(id, text)]."""

    def build(texts, lang=None, source="s"):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, lang.get(i) if isinstance(lang, dict) else lang, source, None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENT)

    return build
