from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxledger.llm.tokens import Vocabulary, tokenizer_file
from tests.llm.corpus import prose

_CHARACTERS = "  \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000\uffffaé1.'s東"
_EDGE_CASE_FRAGMENTS = [*_CHARACTERS, "'ll", "the", "<|endoftext|>"]


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_ids_match_reference_tokenizer(vocabulary, plain_ids, texts):
    assert encode(vocabulary, texts) == [plain_ids(text) for text in texts]


@pytest.mark.parametrize(
    "text",
    [
        prose(5000, 1),
        "a \n <|endoftext|> b",
        "a\uffff b",
        " " * 70_000 + "x",
        "ab" * 20_000,
    ],
    ids=["long", "special token", "separator", "long gap", "long word"],
)
def test_edge_case_texts(vocabulary, plain_ids, text):
    assert encode(vocabulary, ["", text, "end"]) == [
        [2],
        plain_ids(text),
        plain_ids("end"),
    ]


def test_supports_other_tokenizer_types():
    path = tokenizer_file("word_bpe_49k.json")
    text = prose(40, 2)
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert encode(Vocabulary.from_file(path, 49407), [text]) == [expected + [49407]]


def test_ids_use_smallest_sufficient_dtype(vocabulary):
    assert vocabulary.id_type == "<u2"
    assert Vocabulary(vocabulary.definition, 70_000).id_type == "<u4"
