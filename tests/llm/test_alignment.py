"""Token alignment against a plain version that looks at every byte."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import alignment

TEXTS = [
    "Hello world, naïve café!", "hello  two  spaces ", " leading\n\nlines\tand tabs", "x" * 700, "日本語 text \U0001f600",
    "a<|endoftext|>b <s> </s>", "a▁b", "a ▁", "  odd 　 spaces", "1234567890 " * 30, "word",
    "".join(chr(65 + i * i % 57) for i in range(900)),
]


@pytest.fixture(scope="module")
def piece_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _plain(texts, tokenizer_json, piece_model):
    a_tok = Tokenizer.from_str(tokenizer_json)
    a_tok.encode_special_tokens = True
    b_tok = SentencePieceProcessor(model_proto=piece_model)
    letters = alignment.byte_letters()
    names = {i: t for t, i in a_tok.get_vocab().items()}

    def spans(tokens):
        out, at = [], 0
        for t in tokens:
            out.append(range(at, at := at + len(t)))
        return out

    docs = []
    for text in texts:
        plain = (" " + (text or "")).encode()
        a, b = (a_tok.encode(" " + text, add_special_tokens=False).ids, b_tok.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in names[i]) for i in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tok.id_to_piece(i)]]
        if not b"".join(bytes_a) == plain == b"".join(bytes_b):
            docs.append(([], [], [], []))
            continue
        sa, sb = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, x in zip(a, sa) for j, y in zip(b, sb) if x.start < y.stop and y.start < x.stop]
        cuts = sorted({x.stop for x in sa} & {y.stop for y in sb})
        groups = [
            ",".join(str(i) for i, x in zip(a, sa) if begin < x.stop <= end) + "|" + ",".join(str(i) for i, y in zip(b, sb) if begin < y.stop <= end)
            for begin, end in zip([0, *cuts], cuts)
        ]
        docs.append((a, b, groups, links))
    counts = Counter(x for *_, links in docs for x in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    return [
        (len(a), len(b), len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         sha256(";".join(g).encode()).hexdigest() if g else "")
        for a, b, g, links in docs
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignment_matches_plain_version(spark, odd_texts, tokenizer_json, piece_model, monkeypatch, broadcast_pairs):
    weigh = alignment.weigh_links
    monkeypatch.setattr(alignment, "weigh_links", lambda aligned: weigh(aligned, broadcast_pairs))
    texts = [*TEXTS, *odd_texts[:20], None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, row int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(docs, tokenizer_json, piece_model).collect()}
    assert [got[i] for i in range(len(texts))] == _plain(texts, tokenizer_json, piece_model)


def test_alignment_of_nothing(no_docs, tokenizer_json, piece_model):
    assert alignment.aligned_documents(no_docs, tokenizer_json, piece_model).count() == 0


def test_long_texts_are_aligned_in_pieces(odd_texts, tokenizer_json, piece_model, monkeypatch):
    aligner = alignment.Aligner(tokenizer_json, piece_model)
    text = odd_texts[-1]
    (whole,) = aligner.align([text])
    monkeypatch.setattr(alignment, "STEP_WORDS", 37)
    (pieces,) = aligner.align([text])
    assert pieces[:4] == whole[:4]
    assert pieces.links.sum() == whole.links.sum() == whole.n_a + whole.n_b - whole.n_groups


def test_cuts_are_found_however_far_from_the_middle():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 400))
        ends_a, ends_b = (np.union1d(rng.choice(n, rng.integers(0, n)) + 1, [n, *([n // 2] * (n > 2 and n % 3 == 0))]) for _ in range(2))
        cut_a, cut_b = alignment.shared_cuts(ends_a, ends_b, np.array([n]))
        both = np.intersect1d(ends_a, ends_b)
        assert (ends_a[cut_a] == both).all() and (ends_b[cut_b] == both).all()
