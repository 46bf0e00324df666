from __future__ import annotations

import pytest

from gridcraft.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="gridcraft-llm-tests", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        shared_dir(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


#: Texts that any operator must take; made up for the tests.
ODD_TEXTS = [None, "", " \n\t", "one", "é 中文 😀 x", "a" * 5000, "same words again " * 40, "same words again " * 40, "x  y\r\n\x1cz "]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and repeated ids, repeated rows, and columns whose names operators use inside."""
    rows = [(i, t, "n", i) for i, t in enumerate(ODD_TEXTS)] + [(None, "one", None, None), (3, "one", "n", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fp string, counts bigint")
