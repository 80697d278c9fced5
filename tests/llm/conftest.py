import os

import pytest

#: Made-up rows with every kind of oddity: nulls, empty texts, repeats, odd characters.
ODD_TEXTS = [
    None, "", " ", "\n", "one", "One two", "a b c d e f g h i j k", "ÄÖ ß x 　y 😀 z", "\t tab\vfeed\f \r\n end",
    "same text here again", "same text here again", "x" * 5000, "word " * 3000, "0 " * 40 + "é" * 50,
]


@pytest.fixture(scope="session")
def odd_rows():
    return [(i if i != 3 else None, t) for i, t in enumerate(ODD_TEXTS)] + [(9, "same text here again")]


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
