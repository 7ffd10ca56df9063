import pytest

from riskloom.llm.queries import load_multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_multilingual_vocabulary()
