import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with an extra column named like internal ones."""
    def make(rows, partitions=3):
        full = [(i, t, "en", "web", None if t is None else len(t), "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, part string").repartition(partitions)
    return make
