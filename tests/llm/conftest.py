import os
import random
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, near copies, shared lines, very short, very long, empty and NULL ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared = [line(12) for _ in range(4)]
    texts = []
    for _ in range(25):
        body = "\n".join([line(rng.randint(1, 30)), rng.choice(shared), line(rng.randint(1, 30))])
        texts += [body, body] if rng.random() < 0.2 else [body]
        if rng.random() < 0.5:
            changed = body.split(" ")
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return [*texts, None, "", " \n\t ", "one", "ONE", "one two", "a b c d e", "A b c d e", "x" * 5000, line(4000)]


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """``odd_texts`` as a table with further columns whose names operators also use."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
