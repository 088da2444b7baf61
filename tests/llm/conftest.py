import os

import pytest


@pytest.fixture(autouse=True)
def few_tasks(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files.",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
