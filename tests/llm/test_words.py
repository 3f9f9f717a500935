import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.arrays import run_offsets, text_slices
from ledgerlens.llm.words import WORD_PATTERN, shingle_sets


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


TEXT_FRAGMENTS = [
    "a",
    "A",
    "ä",
    "Ä",
    "\x00",
    "abcdefgh",
    "\u00a0",
    " ",
    " ",
    "\n",
    "\x0b",
]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.integers(1, 4),
)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    shingles = shingle_sets(pa.array(texts, pa.string()), width)
    offsets = run_offsets(shingles.counts)
    hashed = [
        set(shingles.values[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    reference = [reference_shingles(text, width) for text in texts]
    assert shingles.counts.tolist() == list(map(len, reference))
    overlaps = [len(left & right) for left in hashed for right in hashed]
    assert overlaps == [len(left & right) for left in reference for right in reference]


def test_slices_cover_every_text_once():
    texts = pa.array([None, "x" * 9000, "", *["y" * 100] * 50])
    slices = list(text_slices(texts, 4000))
    assert len(slices) > 5
    assert [row for part in slices for row in range(len(texts))[part]] == list(
        range(len(texts))
    )
