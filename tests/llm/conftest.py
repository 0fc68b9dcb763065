import os

import pytest

from candlemill.llm.queries import TOKENIZER


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
