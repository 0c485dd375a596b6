"""Work on many texts at once: the memory it takes, and that it equals plain Python."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tickwise.llm import arrays, byte_pair_tokens, quality_rules
from tests.llm.conftest import texts, words


def test_splitting_texts_into_words_takes_little_memory():
    draw = random.Random(3)
    known = words(5, 5000)
    column = pa.chunked_array([pa.array([" ".join(draw.choices(known, k=300)) for _ in range(2000)])])
    byte_pair_tokens._numbered(column[:10])  # tables that are made once
    tracemalloc.start()
    byte_pair_tokens._numbered(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * column.nbytes


def test_distinct_keys():
    for keys in (np.zeros(0, np.uint64), np.random.default_rng(1).integers(0, 500, 3000, np.uint64)):
        assert arrays.distinct(keys).tolist() == sorted(set(keys.tolist()))
        places = arrays.one_of_each(keys)
        assert places.tolist() == [keys.tolist().index(x) for x in sorted(set(keys.tolist()))]


def test_characters_and_symbols_are_counted_as_in_plain_python():
    rows = [*texts(), "#a* $é%\x0b&漢|\x00<>", "𝒳  #"]
    found = quality_rules.text_statistics(pa.chunked_array([pa.array(rows, pa.string())]))
    assert found["word_chars"].tolist() == [len(re.sub(r"[\x20\x09-\x0D]", "", x or "")) for x in rows]
    assert found["n_symbols"].tolist() == [len(re.findall(r"[#*$%&|<>]", x or "")) for x in rows]
