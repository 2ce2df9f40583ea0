import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame with three partitions.

    Each input is a text or a tuple of leading column values. The remaining columns are null.
    """

    def build_documents(texts):
        rows = (
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(texts)
        )
        return frame(
            [(*row, None, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
        ).repartition(3)

    return build_documents
