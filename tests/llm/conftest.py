"""Documents that the tests build: odd rows, and columns whose names clash with the operators' own."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, rank string, component string, matches int"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table of (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "web", 0.5, "x", "y", 1) for r in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    return [(900, None, None), (901, "", "web"), (902, " \n\t", ""), (903, "One", "web"), (904, "one", "web"),
            (905, "long " * 30_000, "web"), (906, "é中😀 " * 20, "web")]
