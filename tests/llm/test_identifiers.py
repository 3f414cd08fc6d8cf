"""The search for identifiers: the same spans as its plain patterns, in time linear in the text. All values are made up."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple]:
    return [(k, m.start(), m.end()) for k, form in PLAIN.items() for m in re.finditer(form, text) if k == "email" or pii._holds(k, m[0])]


@settings(max_examples=2000, deadline=None)
@given(st.text("a_@@..1204 +-é", max_size=40))
def test_same_spans_as_plain_patterns(text):
    assert list(pii.seeds(text)) == plain(text)


def test_long_tokens_take_linear_time():
    begin = time.process_time()
    for text in ("a" * 1_000_000, "7" * 1_000_000, "a" * 500_000 + "@" + "b" * 500_000, "1." * 500_000, "a@b.cd " * 20_000 + "1234-5678 " * 20_000):
        pii.find_marks(text)
    assert time.process_time() - begin < 30
