import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playstar.llm.tokenizing import ID, encoder, tokenizer_path

ODD = [
    "", " ", "  ", "\n", "a", "a b", " a b", "a b ", "a  b", "a\nb", "a \nb", "a\n b", "a\n\nb c", "a\tb c", "a\r\nb c",
    "one, two. three.\nFour five!", "it's they'll 12,5 a.b.c...", "x <|endoftext|> y", "a\x07b c", "été ÉTÉ. é ́x",
    "中文 字符。 日本", "a b c", "\x1c a b", "word" * 500, "ß. ſ, ǅ; a,b, c,, d.. ,", "😀 👩‍👩‍👧 x", "﻿a b",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    path = tokenizer_path(name)
    whole, own = Tokenizer.from_file(path), encoder(path)

    def check(texts):
        want = [np.array(whole.encode(t, add_special_tokens=False).ids, dtype=ID).tobytes() for t in texts]
        assert [own.encode([t])[0] for t in texts] == want
        assert own.encode(texts) == want

    check(ODD)

    pieces = st.sampled_from([*"ab,.!?;:'", " ", "  ", "\n", "\r", "\x07", "é", "12", "the", "'s", "中", "́", "\t", "\x85"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=4))
    def random_texts(texts):
        check(texts)

    random_texts()
