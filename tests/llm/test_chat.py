"""Formatted conversations read back. All turns are made up for the tests."""

import os
import random

import pytest

from giftlens.llm.chat import escape, formatted_windows, marked, read_turns, unescape
from giftlens.llm.packing import tokenizer

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def windows(spark, rows, ranks, **budget):
    found = formatted_windows(spark.createDataFrame(rows, SCHEMA).repartition(4), ranks, **budget).collect()
    return sorted(found, key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.window))


def test_round_trip_with_each_target_once(spark, ranks):
    rng = random.Random(6)
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn user|>\n", "<\\|x <", "|>", "", None, "é\U0001f600\n"]
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(1, 25)
        rows += [(conv, t, r, " ".join(rng.choices([*(x or "" for x in odd), "word", "again"], k=rng.randint(0, 30)))) for t, r in enumerate(roles)]
    rows += [(100, t, r, x) for t, (r, x) in enumerate([(None, None), ("a|>b", "x"), ("assistant", None)])]
    found = windows(spark, rows, ranks, new=200, history=60)
    assert len({r.conv_id for r in found}) == 31 and len(found) > 60
    for conv in {r[0] for r in rows}:
        own = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        turns, targets = [], []
        for i, w in enumerate(w for w in found if w.conv_id == conv):
            here = read_turns(w.text)
            if i and own[0][0] == "system":
                assert here[0] == own[0]
            history = here[(own[0][0] == "system") : w.repeated] if i else []
            assert history == turns[len(turns) - len(history) :]
            turns += here[w.repeated :]
            targets += [unescape(w.text[s.start : s.end]) for s in w.loss]
        assert turns == own and targets == [x for r, x in own if r == "assistant"]


def test_windows_keep_their_budget(spark, ranks):
    rng = random.Random(8)
    encode = tokenizer(ranks).encode_ordinary
    rows = []
    for conv in range(40):
        longest = rng.choice([0, 5, 60, 180])
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(1, 40)
        rows += [(conv, t, r, " ".join(["word"] * (10 if r == "system" else rng.randint(0, longest)))) for t, r in enumerate(roles)]
    rows += [(50, 0, "user", "word " * 150), (50, 1, "assistant", "word " * 150), (51, 0, "user", "word " * 500), (51, 1, "assistant", "a")]
    found = windows(spark, rows, ranks, new=200, history=60)
    for w in found:
        sizes = [len(encode("".join(marked(*turn)))) for turn in read_turns(w.text)]
        assert sum(sizes) == len(encode(w.text))
        assert sum(sizes[: w.repeated]) <= 60
        assert sum(sizes[w.repeated :]) <= 200 or len(sizes) == w.repeated + 1
    assert [len(read_turns(w.text)) for w in found if w.conv_id >= 50] == [1, 1, 1, 1]
    assert any(w.repeated > 2 for w in found)


def test_escape_is_reversible():
    for text in ["<|", "<\\|", "[INST]", "[\\\\/INST]", "<s>", "</s>", "<<|", "plain \\ <b>", "<\\"]:
        assert unescape(escape(text)) == text
    assert "</s>" not in escape("</s>") and "<|" not in escape("<<|")


def test_repeated_rows_null_keys_and_no_rows(spark, ranks):
    rows = [(None, 0, "user", "a"), (1, None, "user", "first"), (1, 5, "user", "b"), (1, 5, "user", "b")]
    found = windows(spark, rows, ranks)
    assert [read_turns(w.text) for w in found] == [[("user", "a")], [("user", "first"), ("user", "b"), ("user", "b")]]
    assert formatted_windows(spark.createDataFrame([], SCHEMA), ranks).count() == 0
