"""Places of the known forms against a plain search, in long texts too."""

from __future__ import annotations

import random
import re
import time

from tickwise.llm.secret_scans import FORMS, scan_secrets


def plain(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(x.start(), rank, x.end(), kind) for x in re.finditer(pattern, text) if len(x[group]) >= least]
    return sorted(found)


def keys(n, seed):
    """Made-up credentials among words."""
    draw = random.Random(seed)
    forms = [
        lambda: "password = " + "".join(draw.choices("abcXYZ019", k=draw.randint(3, 9))),
        lambda: "AKIA" + "".join(draw.choices("ABC123", k=draw.randint(10, 20))),
        lambda: "".join(draw.choices("0123456789abcdef", k=draw.randint(20, 40))),
        lambda: "tokén é",
    ]
    return " ".join(draw.choice(forms)() for _ in range(n))


def test_a_text_of_many_keys_ends_in_seconds(spark):
    texts = [keys(n, n) for n in (0, 1, 2, 3, 10, 300, 50_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scan_secrets(rows.filter("doc_id < 5")).collect()
    start = time.monotonic()
    found = {x.doc_id: x for x in scan_secrets(rows).collect()}
    assert time.monotonic() - start < 60
    for i, text in enumerate(texts):
        forms = [tuple(x)[:4] for x in found[i].forms]
        assert forms == plain(text)
        taken = {p for a, _, b, _ in forms for p in range(a, b)}
        assert not any(p in taken for x in found[i].random for p in range(x.start, x.end))
