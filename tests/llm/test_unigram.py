"""Token counts against a unigram tokenizer with the same vocabulary."""

import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from giftlens.llm.unigram import SPACE, rounded, token_counts
from tests.llm.conftest import made_up_texts


def vocabulary(seed, across=False):
    rng = random.Random(seed)
    letters = ["a", "b", "c", "d", "e", "é", " ", "\n"]
    pieces = {p.replace(" ", SPACE): -rng.randint(8, 12) * 1.0 for p in letters}
    while len(pieces) < 300:
        piece = "".join(rng.choices(letters[:6], k=rng.randint(2, 5)))
        pieces[rng.choice(["", SPACE]) + piece + (SPACE if across and rng.random() < 0.1 else "")] = -rng.randint(4, 24) / 2
    return list(pieces.items())


@pytest.mark.parametrize("across", [False, True])
def test_equals_tokenizer(make_documents, across):
    pieces = rounded(vocabulary(1, across))
    own = Tokenizer(Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    # The tokenizer takes the unknown piece's score for one of the vocabulary's; here it is the greatest.
    texts = [*made_up_texts(61, 90), "ñ ññ a ñ", "   a  b   ", None]
    rows = list(enumerate(texts))
    expected = {i: len(own.encode(SPACE + t.replace(" ", SPACE)).ids) if t else 0 for i, t in rows}
    got = {r.doc_id: r.n_tokens for r in token_counts(make_documents(rows), pieces).collect()}
    assert got == expected


def test_no_rows_and_no_vocabulary(make_documents):
    documents = make_documents([(1, "ab"), (None, "")])
    assert token_counts(documents.limit(0), vocabulary(2)).count() == 0
    assert sorted(r.n_tokens for r in token_counts(documents, []).collect()) == [0, 1]
